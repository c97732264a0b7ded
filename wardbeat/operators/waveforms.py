"""Signal processing on full-rate waveforms: baseline removal, beat detection, heart rate and mains interference.

A sample is the maximum signal at one timestamp, so a time slice holds at most one sample per millisecond regardless
of duplicate readings.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    greatest,
    hypot,
    lag,
    lead,
    lit,
    pmod,
    sin,
    spark_partition_id,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from wardbeat.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS, window_start
from wardbeat.operators.sequences import (
    IS_OWN,
    SLICE,
    find_runs,
    slice_window,
    with_preceding_max,
    slice_with_overlap,
)
from wardbeat.storage import materialize
from wardbeat.task_sizes import estimate_task_count

MONITOR = ("monitor_id",)
SLICE_MS = 2 * MINUTE_MS

# A beat is the maximum of at least 40 samples within 200 ms, and is at least 0.5 mV above their mean.
BEAT_RADIUS_MS = 200
BEAT_MIN_SAMPLES = 40
BEAT_MIN_HEIGHT_MV = 0.5
MAX_RR_MS = 2 * SECOND_MS

MAINS_HZ = (50, 60)

# Running sums are kept per magnitude band, so an extreme outlier can't cause precision loss for later values.
_MAGNITUDE_BANDS = (0.0, 1e3, 1e12, 1e21, 1e30, math.inf)


def slice_samples(
    readings: DataFrame,
    keys: Sequence[str] = MONITOR,
    slice_ms: int = SLICE_MS,
    before_ms: int = 0,
    after_ms: int = 0,
) -> DataFrame:
    """Return the maximum `signal` per key and timestamp, with each `slice_with_overlap` slice in a single partition.

    The readings are counted to scale the number of partitions and keep their size bounded. Timestamps are mostly
    unique, so rows are repartitioned before aggregation; otherwise a scan task would hold its whole input split in a
    hash table. The split ID salts the grouping key, which prevents skew when a stuck clock repeats one timestamp.

    A scan that shuffles to many partitions buffers its whole split, so read large tables with `read_in_small_splits`.
    """
    num_partitions = max(
        estimate_task_count(readings),
        readings.sparkSession.sparkContext.defaultParallelism,
    )
    salted_keys = [*keys, "event_ms", "_split"]
    salted = readings.select(*keys, "event_ms", "ecg_signal").withColumn(
        "_split", spark_partition_id()
    )
    partial_max = (
        salted.repartition(num_partitions, *salted_keys)
        .groupBy(*salted_keys)
        .agg(F.max("ecg_signal").alias("signal"))
        .drop("_split")
    )
    sliced = slice_with_overlap(
        partial_max, "event_ms", slice_ms, before_ms, after_ms
    ).repartition(num_partitions, SLICE, *keys)
    return sliced.groupBy(SLICE, *keys, "event_ms", IS_OWN).agg(
        F.max("signal").alias("signal")
    )


def _neighbourhood_stats(
    window_spec: WindowSpec, radius_ms: int
) -> tuple[Column, Column]:
    """Return the rolling count and mean of the samples within `radius_ms`.

    Spark recomputes a sliding frame for every row. Subtracting running totals costs the same per row at any sample rate.
    """

    def rolling_total(aggregate: Column) -> Column:
        upper_total = aggregate.over(
            window_spec.rangeBetween(Window.unboundedPreceding, radius_ms)
        )
        lower_total = aggregate.over(
            window_spec.rangeBetween(Window.unboundedPreceding, -radius_ms - 1)
        )
        return coalesce(upper_total, lit(0)) - coalesce(lower_total, lit(0))

    signal = col("signal")
    magnitude = F.abs("signal")
    band_sums = [
        rolling_total(F.sum(when((magnitude >= low) & (magnitude < high), signal)))
        for low, high in pairwise(_MAGNITUDE_BANDS)
    ]
    count = rolling_total(F.count("*"))
    return count, sum(band_sums) / count


def remove_baseline(
    readings: DataFrame, radius_ms: int = 500, min_samples: int = 50
) -> DataFrame:
    """Subtract the rolling mean from each sample, dropping those with fewer than `min_samples` within the radius."""
    sliced = slice_samples(readings, before_ms=radius_ms, after_ms=radius_ms)
    count, mean = _neighbourhood_stats(slice_window(MONITOR, "event_ms"), radius_ms)
    corrected = col("signal") - col("baseline")
    return (
        sliced.withColumns({"neighbours": count, "baseline": mean})
        .where(col(IS_OWN) & (col("neighbours") >= min_samples))
        .select(
            *MONITOR,
            "event_ms",
            "signal",
            "neighbours",
            "baseline",
            corrected.alias("corrected"),
        )
    )


def mark_candidates(
    readings: DataFrame, keys: Sequence[str], before_ms: int, after_ms: int = 0
) -> DataFrame:
    """Return sliced samples with a `neighbours` count and a `stands_out` flag that marks beat candidates.

    The overlap is padded by the beat radius, so peak detection is exact up to `before_ms` and `after_ms` outside a slice.
    """
    sliced = slice_samples(
        readings, keys, SLICE_MS, before_ms + BEAT_RADIUS_MS, after_ms + BEAT_RADIUS_MS
    )
    count, mean = _neighbourhood_stats(slice_window(keys, "event_ms"), BEAT_RADIUS_MS)
    is_candidate = (count >= BEAT_MIN_SAMPLES) & (
        col("signal") - mean >= BEAT_MIN_HEIGHT_MV
    )
    return sliced.withColumns({"neighbours": count, "stands_out": is_candidate})


def _find_local_maxima(samples: DataFrame) -> DataFrame:
    """Return the beat candidates that are local maxima, breaking ties by earliest timestamp.

    A sliding maximum is expensive, so first drop samples below the slice's lowest candidate. This prunes most rows.
    """
    signal = col("signal")
    window_spec = slice_window(MONITOR, "event_ms")
    whole_slice = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_candidate_signal = F.min(when(col("stands_out"), signal)).over(whole_slice)
    pruned = samples.withColumn("is_rival", signal >= min_candidate_signal).where(
        "is_rival"
    )
    neg_inf = lit(-math.inf)
    max_before = coalesce(
        F.max(signal).over(window_spec.rangeBetween(-BEAT_RADIUS_MS, -1)), neg_inf
    )
    max_after = coalesce(
        F.max(signal).over(window_spec.rangeBetween(1, BEAT_RADIUS_MS)), neg_inf
    )
    return pruned.withColumn(
        "is_beat", col("stands_out") & (signal > max_before) & (signal >= max_after)
    ).where("is_beat")


def heartbeats(readings: DataFrame) -> DataFrame:
    """Detect each monitor's beats, with the RR interval (rr_ms) and its change from the previous one (rr_change_ms).

    Both are null after a gap of more than two seconds.
    """
    window_spec = slice_window(MONITOR, "event_ms")
    interval = col("event_ms") - lag("event_ms").over(window_spec)
    return (
        _find_local_maxima(mark_candidates(readings, MONITOR, before_ms=2 * MAX_RR_MS))
        .withColumn("rr_ms", when(interval <= MAX_RR_MS, interval))
        .withColumn("rr_change_ms", col("rr_ms") - lag("rr_ms").over(window_spec))
        .where(IS_OWN)
        .select(*MONITOR, "event_ms", "signal", "rr_ms", "rr_change_ms")
        .withColumnsRenamed({"event_ms": "beat_ms", "signal": "amplitude"})
    )


def rate_variability(beats: DataFrame, window_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Compute heart rate and heart rate variability metrics (SDNN, RMSSD and pNN50) per monitor and window."""
    rr_change = col("rr_change_ms")
    return (
        beats.dropna(subset="rr_ms")
        .groupBy(*MONITOR, window_start("beat_ms", window_ms).alias("start_ms"))
        .agg(
            F.count("*").alias("intervals"),
            (MINUTE_MS / avg("rr_ms")).alias("heart_rate_bpm"),
            stddev_samp("rr_ms").alias("sdnn_ms"),
            sqrt(avg(rr_change * rr_change)).alias("rmssd_ms"),
            avg((F.abs(rr_change) > 50).cast("int")).alias("pnn50"),
        )
    )


def _uncapped_rr_intervals(readings: DataFrame) -> DataFrame:
    """Return each monitor's beats with uncapped rr_ms, which is null only for the first beat of a continuous segment."""
    samples = mark_candidates(readings, MONITOR, before_ms=0)
    time = col("event_ms")
    window_spec = slice_window(MONITOR, "event_ms")
    # Only the end of a densely sampled segment is flagged, so sparse readings add no events.
    gaps = time - lag(time).over(window_spec), lead(time).over(window_spec) - time
    has_previous, has_next = ((gap <= BEAT_RADIUS_MS).eqNullSafe(True) for gap in gaps)
    segment_ends = samples.withColumn("ends", has_previous & ~has_next).where(
        col("ends") & col(IS_OWN)
    )
    beats = (
        _find_local_maxima(samples)
        .where(IS_OWN)
        .select(*MONITOR, time, lit(True).alias("is_beat"))
    )
    events = materialize(
        beats.union(segment_ends.select(*MONITOR, time + 1, lit(False)))
    )
    with_previous = with_preceding_max(
        events, MONITOR, "event_ms", HOUR_MS, struct(time, "is_beat"), "previous"
    )
    interval = when(col("previous.is_beat"), time - col("previous.event_ms"))
    return with_previous.where("is_beat").select(
        *MONITOR, time, interval.alias("rr_ms")
    )


def rate_episodes(
    readings: DataFrame, slow_bpm: int = 60, fast_bpm: int = 100, min_beats: int = 5
) -> DataFrame:
    """Find runs of at least `min_beats` beats above `fast_bpm` (tachycardia) or below `slow_bpm` (bradycardia).

    There is no lower bound on the rate, provided the recording has no gap longer than 200 ms.
    """
    bpm = MINUTE_MS / col("rr_ms")
    rhythm = (
        when(bpm > fast_bpm, "tachycardia")
        .when(bpm < slow_bpm, "bradycardia")
        .otherwise("normal")
    )
    classified_beats = _uncapped_rr_intervals(readings).select(
        *MONITOR, "event_ms", rhythm.alias("rhythm")
    )
    runs = find_runs(classified_beats, "monitor_id", "rhythm").withColumnRenamed(
        "instants", "beats"
    )
    rate = try_divide(MINUTE_MS * (col("beats") - 1), col("last_ms") - col("first_ms"))
    return runs.where(
        (col("rhythm") != "normal") & (col("beats") >= min_beats)
    ).withColumn("heart_rate_bpm", rate)


def mains_hum(
    readings: DataFrame,
    window_ms: int = 10 * SECOND_MS,
    min_samples: int = 250,
    limit_mv: float = 0.03,
) -> DataFrame:
    """Estimate the 50 and 60 Hz amplitudes per monitor and window, using a Fourier sum over the available samples.

    The window mean is subtracted afterwards, as sum(x * basis) - mean * sum(basis), so one aggregation is enough.
    """
    signal = col("signal")
    seconds = pmod("event_ms", lit(window_ms)) / SECOND_MS

    def compute_amplitude(hertz: int) -> Column:
        angle = 2 * math.pi * hertz * seconds
        components = [
            F.sum(signal * basis) - avg(signal) * F.sum(basis)
            for basis in (cos(angle), sin(angle))
        ]
        return 2 * hypot(*components) / F.count("*")

    amplitudes = {
        f"amplitude_{hertz}hz": compute_amplitude(hertz) for hertz in MAINS_HZ
    }
    return (
        slice_samples(readings, slice_ms=window_ms)
        .groupBy(SLICE, *MONITOR, window_start("event_ms", window_ms).alias("start_ms"))
        .agg(
            F.count("*").alias("samples"),
            *[value.alias(name) for name, value in amplitudes.items()],
        )
        .drop(SLICE)
        .where(col("samples") >= min_samples)
        .withColumn("interference", greatest(*amplitudes) > limit_mv)
    )
