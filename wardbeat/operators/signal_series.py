"""Time series operations on monitor or patient readings: waveforms, rollups, interpolation and flatline detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    collect_list,
    explode,
    first,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)

from wardbeat.functions.signals import is_flat
from wardbeat.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    window_number,
    window_start,
)
from wardbeat.operators.joins import lookup_join
from wardbeat.operators.sequences import (
    IS_OWN,
    find_runs,
    slice_window,
    slice_with_overlap,
)

ROLLUP_LEVELS_S = (10, 60, 3_600, 86_400)


def minute_waveforms(readings: DataFrame) -> DataFrame:
    """Collect readings into parallel arrays per patient, lead and minute, sorted by time and signal."""
    sample = struct(
        pmod("event_ms", lit(MINUTE_MS)).cast("int").alias("offset"), "ecg_signal"
    )
    waveforms = (
        readings.where(col("lead").isNotNull())
        .groupBy(
            window_start("event_ms", MINUTE_MS).alias("minute_ms"), "patient_id", "lead"
        )
        .agg(sort_array(collect_list(sample)).alias("trace"))
    )
    return waveforms.select(
        "patient_id",
        "lead",
        "minute_ms",
        size("trace").cast("bigint").alias("samples"),
        col("trace.offset").alias("offsets_ms"),
        col("trace.ecg_signal").alias("signals"),
    )


def rollups(
    readings: DataFrame, levels_s: Sequence[int] = ROLLUP_LEVELS_S
) -> DataFrame:
    """Compute each monitor's signal statistics at several window lengths, which must all nest.

    Readings are aggregated once at the finest level, and these partial aggregates are merged into every level in
    one additional shuffle. The merged variance is the within-group variance plus the between-group variance.
    """
    finest_s = min(levels_s)
    coarsest_s = max(levels_s)
    if any(level % finest_s or coarsest_s % level for level in levels_s):
        raise ValueError(
            f"each level must be a multiple of the finest and divide the coarsest: {levels_s}"
        )
    sample = struct("event_ms", "ecg_signal")
    partial_aggs = readings.groupBy(
        window_start("event_ms", finest_s * SECOND_MS).alias("part_ms"), "monitor_id"
    ).agg(
        F.count("*").alias("size"),
        F.min("ecg_signal").alias("low"),
        F.max("ecg_signal").alias("high"),
        avg("ecg_signal").alias("mean"),
        var_pop("ecg_signal").alias("variance"),
        F.min(sample)["ecg_signal"].alias("opening"),
        F.max(sample)["ecg_signal"].alias("closing"),
    )
    windowed = (
        partial_aggs.withColumn(
            "period", window_number("part_ms", coarsest_s * SECOND_MS)
        )
        .repartition("period", "monitor_id")
        .withColumn("window_s", explode(lit(list(levels_s))))
        .withColumn(
            "start_ms",
            window_start("part_ms", col("window_s").cast("bigint") * SECOND_MS),
        )
    )
    group_cols = ("start_ms", "window_s", "monitor_id", "period")
    count = col("size")
    mean = col("mean")
    group_window = Window.partitionBy(*group_cols)
    sum_squares = count * (col("variance") + (mean - col("mean_signal")) ** 2)
    aggregates = {
        "readings": F.sum(count),
        "min_signal": F.min("low"),
        "max_signal": F.max("high"),
        "mean_signal": first("mean_signal"),
        "stddev_signal": sqrt(F.sum(sum_squares) / F.sum(count)),
        "first_signal": min_by("opening", "part_ms"),
        "last_signal": max_by("closing", "part_ms"),
    }
    return (
        windowed.withColumn(
            "mean_signal",
            F.sum(count * mean).over(group_window) / F.sum(count).over(group_window),
        )
        .groupBy(*group_cols)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .select("window_s", "monitor_id", "start_ms", *aggregates)
    )


def interpolate_gaps(
    readings: DataFrame, max_gap_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Resample each monitor's signal to per-second means, linearly interpolating gaps of up to `max_gap_ms`."""
    time, signal = col("second_ms"), col("signal")
    resampled = readings.groupBy(
        "monitor_id", window_start("event_ms", SECOND_MS).alias("second_ms")
    ).agg(avg("ecg_signal").alias("signal"), F.count("*").alias("readings"))
    window = slice_window(["monitor_id"], "second_ms")
    segments = slice_with_overlap(
        resampled, "second_ms", HOUR_MS, after=max_gap_ms
    ).withColumns(
        {
            "gap": lead(time).over(window) - time,
            "rise": lead(signal).over(window) - signal,
        }
    )
    gap, step = col("gap"), col("step")
    last_step = when(gap <= max_gap_ms, gap - SECOND_MS).otherwise(0)
    grid = segments.where(IS_OWN).withColumn(
        "step", explode(sequence(lit(0), last_step, lit(SECOND_MS)))
    )
    return grid.select(
        "monitor_id",
        (time + step).alias("second_ms"),
        when(step == 0, signal)
        .otherwise(signal + col("rise") * step / gap)
        .alias("signal"),
        when(step == 0, col("readings")).otherwise(0).alias("readings"),
    )


def flat_runs(
    readings: DataFrame,
    max_gap_ms: int = 5 * SECOND_MS,
    min_duration_ms: int = 4 * SECOND_MS,
) -> DataFrame:
    """Find runs of consecutive timestamps at which a monitor reported only zeros.

    Readings are grouped into time buckets of `max_gap_ms`. Any reading between two consecutive timestamps of a run
    shares a bucket with one of them, so only buckets containing a zero (a small fraction of the lake) are sorted.
    """
    bucketed = readings.withColumn("span", window_number("event_ms", max_gap_ms))
    candidate_buckets = (
        bucketed.where(is_flat()).select("span", "monitor_id").distinct()
    )
    events = (
        lookup_join(bucketed, candidate_buckets, ["span", "monitor_id"], "left_semi")
        .groupBy("event_ms", "monitor_id")
        .agg(
            bool_and(is_flat()).alias("is_flat"),
            F.min("patient_id").alias("patient_id"),
        )
    )
    runs = find_runs(events, "monitor_id", "is_flat", max_gap_ms, firsts=["patient_id"])
    return runs.where(
        col("is_flat") & (col("last_ms") - col("first_ms") >= min_duration_ms)
    ).drop("is_flat")
