"""Out-of-order event analysis: late readings, their impact on windowed results, and monitor clock drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, regr_slope, when

from wardbeat.functions.columns import sum_or_zero
from wardbeat.functions.signals import is_spike
from wardbeat.functions.times import (
    HOUR_MS,
    SECOND_MS,
    arrival_ms,
    window_end,
    window_number,
    window_start,
)
from wardbeat.operators.medians import exact_median
from wardbeat.operators.sequences import with_preceding_max
from wardbeat.schemas import PARTITION_COLUMNS, POSITION_COLUMNS
from wardbeat.settings import ALERT_WINDOW_MS, ARCHIVE_WINDOW_MS
from wardbeat.storage import materialize

OFFSETS_PER_SLICE = 1 << 14

# An absolute delay above this threshold indicates a clock reset rather than drift.
RESET_DELAY_MS = HOUR_MS


def with_watermarks(readings: DataFrame) -> DataFrame:
    """Add the watermark `mark_ms` to each decoded reading: the max event time at earlier offsets in its partition."""
    projected = materialize(
        readings.select(*POSITION_COLUMNS, "monitor_id", "event_ms", "ecg_signal")
    )
    return with_preceding_max(
        projected,
        PARTITION_COLUMNS,
        "msg_offset",
        OFFSETS_PER_SLICE,
        "event_ms",
        "mark_ms",
    )


def _misses_window(window_ms: int, delay_ms: int = 0) -> Column:
    return (window_end("event_ms", window_ms) + delay_ms <= col("mark_ms")).eqNullSafe(
        True
    )


def late_arrivals(watermarked: DataFrame) -> DataFrame:
    """Return readings behind the watermark, flagging whether their alert and archive windows had already closed."""
    return watermarked.where(col("event_ms") < col("mark_ms")).select(
        *POSITION_COLUMNS,
        "monitor_id",
        "event_ms",
        (col("mark_ms") - col("event_ms")).alias("behind_ms"),
        _misses_window(ALERT_WINDOW_MS).alias("misses_alert_window"),
        _misses_window(ARCHIVE_WINDOW_MS).alias("misses_archive_window"),
    )


def tolerance_sweep(
    watermarked: DataFrame, windows_s: Sequence[int], delays_s: Sequence[int]
) -> DataFrame:
    """Count the readings and spikes that would be dropped per topic, window length and allowed lateness."""
    settings = [(window_s, delay_s) for window_s in windows_s for delay_s in delays_s]
    # Pre-aggregate by the drop flags for all settings at once, since there are few distinct combinations.
    drop_flags = array(
        *[
            _misses_window(window_s * SECOND_MS, delay_s * SECOND_MS)
            for window_s, delay_s in settings
        ]
    )
    counts = watermarked.groupBy(
        "topic", is_spike().alias("is_spike"), drop_flags.alias("fates")
    ).count()
    outcomes = counts.select("*", posexplode("fates").alias("setting", "is_dropped"))
    setting = lit([list(pair) for pair in settings])[col("setting")]
    is_dropped = col("is_dropped")
    totals = outcomes.groupBy(
        "topic", setting[0].alias("window_s"), setting[1].alias("delay_s")
    ).agg(
        F.sum("count").alias("readings"),
        sum_or_zero(when(is_dropped, col("count"))).alias("dropped"),
        sum_or_zero(when(is_dropped & col("is_spike"), col("count"))).alias(
            "dropped_spikes"
        ),
    )
    return totals.withColumn("dropped_share", col("dropped") / col("readings"))


def alert_outcomes(watermarked: DataFrame) -> DataFrame:
    """Compare alerts from all readings with alerts from on-time readings, for windows that alert in either case."""
    signal = col("ecg_signal").cast("double")
    windows = watermarked.groupBy(
        "monitor_id", window_start("event_ms", ALERT_WINDOW_MS).alias("start_ms")
    ).agg(
        F.max(signal).alias("max_all"),
        F.max(when(~_misses_window(ALERT_WINDOW_MS), signal)).alias("max_timely"),
    )
    has_alert = is_spike("max_all")
    has_timely_alert = is_spike("max_timely").eqNullSafe(True)
    outcome = (
        when(~has_timely_alert, "lost")
        .when(~has_alert, "spurious")
        .when(col("max_all") == col("max_timely"), "same")
        .otherwise("changed")
    )
    return windows.where(has_alert | has_timely_alert).withColumn("outcome", outcome)


def clock_drift(readings: DataFrame) -> DataFrame:
    """Compute each monitor's count of clock-reset readings, median delay, and slope of hourly minimum delay.

    The hourly minimum is the delay least affected by network latency, so its trend estimates clock drift.
    """
    delay = arrival_ms() - col("event_ms")
    valid_delay = when(F.abs(delay) <= RESET_DELAY_MS, delay).alias("delay")
    delays = materialize(
        readings.groupBy(
            "monitor_id",
            window_number(arrival_ms(), HOUR_MS).alias("hour"),
            valid_delay,
        ).count()
    )
    hourly_stats = delays.groupBy("monitor_id", "hour").agg(
        F.sum("count").alias("readings"),
        sum_or_zero(when(col("delay").isNull(), col("count"))).alias("resets"),
        F.min("delay").alias("least"),
    )
    monitor_stats = hourly_stats.groupBy("monitor_id").agg(
        F.sum("readings").alias("readings"),
        F.sum("resets").alias("reset_readings"),
        count("least").alias("hours"),
        regr_slope("least", "hour").alias("drift_ms_per_hour"),
    )
    histogram = (
        delays.dropna(subset="delay")
        .groupBy("monitor_id", "delay")
        .agg(F.sum("count").alias("count"))
    )
    medians = exact_median(histogram, ["monitor_id"], "delay", "median_delay_ms")
    return monitor_stats.join(medians, "monitor_id", "left").select(
        "monitor_id",
        "readings",
        "reset_readings",
        "median_delay_ms",
        "hours",
        "drift_ms_per_hour",
    )
