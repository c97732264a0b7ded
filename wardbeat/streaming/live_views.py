"""Streaming views over readings. Rows are emitted once and never updated, so any append-mode sink is supported."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    session_window,
    sort_array,
    struct,
)

from wardbeat.functions.signals import is_flat, is_spike
from wardbeat.functions.times import MINUTE_MS, SECOND_MS, window_number
from wardbeat.operators.joins import lookup_join
from wardbeat.schemas import POSITION_COLUMNS
from wardbeat.settings import DEFAULT_SETTINGS, WardSettings
from wardbeat.streaming.event_time import (
    WATERMARK_COLUMN,
    format_duration,
    to_event_ms,
    event_window,
    with_watermark,
    with_window_bounds,
)


def _aggregate_monitor_windows(
    readings: DataFrame, settings: WardSettings, *aggregates: Column
) -> DataFrame:
    watermarked = with_watermark(readings, settings.lateness_ms)
    return with_window_bounds(
        watermarked.groupBy(event_window(settings.alert_window_ms), "monitor_id").agg(
            *aggregates
        )
    )


def magnitude_alerts(
    readings: DataFrame, settings: WardSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Emit alerts for positive and negative spikes, flagging those that the signed-maximum rule misses."""
    windows = _aggregate_monitor_windows(
        readings,
        settings,
        F.max(F.abs("ecg_signal")).cast("double").alias("peak_magnitude"),
        count_if(is_spike(threshold=settings.threshold)).alias("spike_readings"),
        (~is_spike(F.max("ecg_signal"), settings.threshold)).alias(
            "missed_by_signed_rule"
        ),
    )
    return windows.where(col("spike_readings") > 0).select(
        "monitor_id",
        "start_ms",
        "end_ms",
        "peak_magnitude",
        "spike_readings",
        "missed_by_signed_rule",
    )


def deviation_alerts(
    readings: DataFrame,
    baselines: DataFrame,
    max_score: float = 6.0,
    settings: WardSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return windows whose mean deviates from the monitor's baseline by more than `max_score` times its spread."""
    windows = _aggregate_monitor_windows(
        readings, settings, avg("ecg_signal").alias("mean_signal")
    )
    scored = lookup_join(windows, baselines, ["monitor_id"]).withColumn(
        "score", (col("mean_signal") - col("baseline")) / col("spread")
    )
    return scored.where(F.abs("score") > max_score).select(
        "monitor_id", "start_ms", "mean_signal", "baseline", "spread", "score"
    )


def sliding_stats(
    readings: DataFrame,
    length_ms: int = MINUTE_MS,
    slide_ms: int = 10 * SECOND_MS,
    lateness_ms: int = 0,
) -> DataFrame:
    """Compute each patient's signal statistics over sliding windows."""
    aggregates = {
        "readings": count("*"),
        "min_signal": F.min("ecg_signal"),
        "max_signal": F.max("ecg_signal"),
        "mean_signal": avg("ecg_signal"),
        "spike_readings": count_if(is_spike()),
        "flat_readings": count_if(is_flat()),
    }
    grouped = with_watermark(readings, lateness_ms).groupBy(
        event_window(length_ms, slide_ms), "patient_id"
    )
    windows = grouped.agg(*[expr.alias(name) for name, expr in aggregates.items()])
    return with_window_bounds(windows).select(
        "patient_id", "start_ms", "end_ms", *aggregates
    )


def monitoring_sessions(
    readings: DataFrame, max_pause_ms: int = MINUTE_MS, lateness_ms: int = 0
) -> DataFrame:
    """Sessionize each patient's readings across monitors, using `max_pause_ms` as the session gap."""
    return (
        with_watermark(readings, lateness_ms)
        .groupBy(
            "patient_id",
            session_window(WATERMARK_COLUMN, format_duration(max_pause_ms)),
        )
        .agg(
            F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"),
            count("*").alias("readings"),
            sort_array(collect_set("monitor_id")).alias("monitor_ids"),
            F.max(F.abs("ecg_signal")).alias("peak_magnitude"),
        )
        .drop("session_window")
    )


def silence_alerts(
    readings: DataFrame, limit_ms: int = 30 * SECOND_MS, lateness_ms: int = 0
) -> DataFrame:
    """Emit an alert whenever a monitor sends no readings for `limit_ms`, whether or not it later resumes.

    An alert fires when the monitor's session window closes, which relies on readings from other monitors to advance
    the watermark. The watermark lags by an extra millisecond, since a reading exactly at the limit is still on time.
    """
    last_reading = F.max(
        struct("event_ms", *POSITION_COLUMNS, "patient_id", "ecg_signal")
    ).alias("last")
    watermarked = with_watermark(readings, lateness_ms + 1)
    sessions = watermarked.groupBy(
        "monitor_id", session_window(WATERMARK_COLUMN, format_duration(limit_ms))
    )
    return sessions.agg(last_reading).select(
        "monitor_id",
        col("last.event_ms").alias("last_ms"),
        (col("last.event_ms") + limit_ms).alias("alert_ms"),
        "last.patient_id",
        col("last.ecg_signal").alias("last_signal"),
    )


def detached_electrodes(
    readings: DataFrame, within_ms: int = 10 * SECOND_MS, lateness_ms: int = 0
) -> DataFrame:
    """Join each spike to every flat reading that follows it on the same monitor within `within_ms`.

    Both sides are deduplicated first and joined on monitor and time bucket, so that neither redelivered messages nor
    a high-volume monitor inflate the number of rows per join key.
    """
    spikes = with_watermark(readings.where(is_spike()), lateness_ms).dropDuplicates(
        ["monitor_id", WATERMARK_COLUMN, "ecg_signal"]
    )
    flat_readings = with_watermark(
        readings.where(is_flat()), lateness_ms
    ).dropDuplicates(["monitor_id", WATERMARK_COLUMN])
    time_bucket = window_number("event_ms", within_ms)
    spikes = spikes.select(
        "monitor_id",
        WATERMARK_COLUMN,
        "ecg_signal",
        explode(array(time_bucket, time_bucket + 1)).alias("span"),
    )
    flat_readings = flat_readings.select(
        "monitor_id", WATERMARK_COLUMN, time_bucket
    ).toDF("flat_monitor", "flat_clock", "flat_span")

    spike_ts = col(WATERMARK_COLUMN)
    flat_ts = col("flat_clock")
    matches = spikes.join(
        flat_readings,
        (col("monitor_id") == col("flat_monitor"))
        & (col("span") == col("flat_span"))
        & (flat_ts > spike_ts)
        & (flat_ts <= spike_ts + F.expr(f"INTERVAL {format_duration(within_ms)}")),
    )
    spike_ms = to_event_ms(spike_ts)
    flat_ms = to_event_ms(flat_ts)
    return matches.select(
        "monitor_id",
        spike_ms.alias("spike_ms"),
        col("ecg_signal").alias("spike_signal"),
        flat_ms.alias("flat_ms"),
        (flat_ms - spike_ms).alias("gap_ms"),
    )
