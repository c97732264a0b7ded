"""Voltage-spike detection, shared by the streaming job and the batch queries over historical data.

A window raises an alert if the absolute value of its maximum signal exceeds the threshold. The maximum is signed,
so a negative spike in the same window as a normal reading does not raise an alert.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from wardbeat.functions.columns import sum_or_zero
from wardbeat.functions.signals import SPIKE_MV, is_spike, normalize_negative_zero
from wardbeat.functions.times import SECOND_MS, utc_day, window_start
from wardbeat.operators.joins import lookup_join
from wardbeat.settings import ALERT_WINDOW_MS, DEFAULT_SETTINGS, WardSettings
from wardbeat.storage import single_row_df

ALERT_TYPE = "VOLTAGE_SPIKE"
ALERT_COLUMNS = (
    "monitor_id",
    "start_ms",
    "end_ms",
    "patient_id",
    "room",
    "alert_type",
    "max_ecg_signal",
)
ALERT_SCHEMA = (
    "monitor_id string, start_ms bigint, end_ms bigint, patient_id string, room string, "
    "alert_type string, max_ecg_signal double"
)


def message_order() -> Column:
    """Return a sort key of event time, partition and offset. A window's first message sets the patient and room."""
    return struct("event_ms", "partition_id", "msg_offset", "patient_id", "room")


def _lake_order() -> Column:
    """Return the `message_order` equivalent for lake rows, which have no offsets: time, patient, room, nulls last."""
    return struct(
        "event_ms",
        col("patient_id").isNull(),
        "patient_id",
        col("room").isNull(),
        "room",
    )


def _describe(windows: DataFrame) -> DataFrame:
    return windows.withColumns(
        {
            "patient_id": col("first.patient_id"),
            "room": col("first.room"),
            "alert_type": lit(ALERT_TYPE),
            "max_ecg_signal": col("peak").cast("double"),
        }
    )


def build_alerts(
    windows: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    """Build alerts from window aggregates with monitor_id, start_ms, end_ms, `peak` signal and `first` reading."""
    return _describe(windows.where(is_spike("peak", threshold))).select(
        *ALERT_COLUMNS, *extra_columns
    )


def _lake_windows(readings: DataFrame, window_ms: int) -> DataFrame:
    return (
        readings.groupBy(
            window_start("event_ms", window_ms).alias("start_ms"), "monitor_id"
        )
        .agg(
            F.max("ecg_signal").alias("peak"),
            F.min(_lake_order()).alias("first"),
            count("*").alias("readings"),
        )
        .withColumn("end_ms", col("start_ms") + window_ms)
    )


def historical_alerts(
    readings: DataFrame, settings: WardSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute alerts from valid lake readings, including each window's reading count."""
    return build_alerts(
        _lake_windows(readings, settings.alert_window_ms),
        settings.threshold,
        "readings",
    )


def alerts_by_day(
    readings: DataFrame, settings: WardSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `historical_alerts` as `alert` structs by day. A day's non-alerting windows yield one null `alert`."""
    alert = when(
        is_spike("peak", settings.threshold), struct(*ALERT_COLUMNS, "readings")
    )
    windows = _describe(_lake_windows(readings, settings.alert_window_ms))
    return windows.select(
        utc_day("start_ms").alias("day"), alert.alias("alert")
    ).distinct()


def window_peaks(readings: DataFrame, window_ms: int) -> DataFrame:
    """Compute the maximum signal (`peak`) and maximum absolute signal (`magnitude`) per monitor and window."""
    return readings.groupBy(
        "monitor_id", window_start("event_ms", window_ms).alias("start_ms")
    ).agg(
        F.max("ecg_signal").alias("peak"), F.max(F.abs("ecg_signal")).alias("magnitude")
    )


def threshold_sweep(
    readings: DataFrame, windows_s: Sequence[int], thresholds: Sequence[float]
) -> DataFrame:
    """Count alerts for each window length and threshold, under both the signed and the magnitude rule.

    Readings are aggregated once, at the GCD of the window lengths, and rolled up for each parameter combination.
    """
    exploded_lengths = explode(lit(list(windows_s)))
    base_windows = window_peaks(readings, gcd(*windows_s) * SECOND_MS).withColumn(
        "window_s", exploded_lengths
    )
    start = window_start("start_ms", col("window_s").cast("bigint") * SECOND_MS)
    windows = base_windows.groupBy(
        "window_s", "monitor_id", start.alias("start_ms")
    ).agg(F.max("peak").alias("peak"), F.max("magnitude").alias("magnitude"))
    exploded_thresholds = explode(lit([float(threshold) for threshold in thresholds]))
    per_monitor = (
        windows.withColumn("threshold", exploded_thresholds)
        .groupBy("window_s", "threshold", "monitor_id")
        .agg(
            count("*").alias("windows"),
            count_if(is_spike("peak", col("threshold"))).alias("signed"),
            count_if(is_spike("magnitude", col("threshold"))).alias("by_magnitude"),
        )
    )
    # Emit a row for every parameter combination, even if the input is empty.
    param_grid = single_row_df(readings.sparkSession).withColumn(
        "window_s", exploded_lengths
    )
    return (
        per_monitor.unionByName(
            param_grid.withColumn("threshold", exploded_thresholds),
            allowMissingColumns=True,
        )
        .groupBy("window_s", "threshold")
        .agg(
            sum_or_zero("windows").alias("windows"),
            sum_or_zero("signed").alias("signed_alerts"),
            sum_or_zero("by_magnitude").alias("magnitude_alerts"),
            count_if(col("signed") > 0).alias("monitors_alerted"),
        )
    )


def context_strips(
    readings: DataFrame, windows_around: int = 3, threshold: float = SPIKE_MV
) -> DataFrame:
    """Return each alert with its monitor's distinct readings, including `windows_around` windows on either side.

    Each alert is exploded into the start times of those windows, which turns a range join into an equi-join.
    """
    alerts = window_peaks(readings, ALERT_WINDOW_MS).where(is_spike("peak", threshold))
    start = col("start_ms")
    context_ms = windows_around * ALERT_WINDOW_MS
    context_windows = explode(
        sequence(start - context_ms, start + context_ms, lit(ALERT_WINDOW_MS))
    )
    joined = lookup_join(
        readings.withColumn("window_ms", window_start("event_ms", ALERT_WINDOW_MS)),
        alerts.select("monitor_id", "start_ms", context_windows.alias("window_ms")),
        ["window_ms", "monitor_id"],
    )
    sample = struct(
        (col("event_ms") - start).cast("int").alias("offset"),
        normalize_negative_zero().alias("signal"),
    )
    strips = joined.groupBy("start_ms", "monitor_id").agg(
        sort_array(collect_set(sample)).alias("strip")
    )
    offsets = col("strip.offset")
    return strips.select(
        "monitor_id",
        "start_ms",
        offsets.alias("offsets_ms"),
        col("strip.signal").alias("signals"),
        size(F.filter(offsets, lambda offset: offset < 0))
        .cast("bigint")
        .alias("samples_before"),
        size(F.filter(offsets, lambda offset: offset >= ALERT_WINDOW_MS))
        .cast("bigint")
        .alias("samples_after"),
    )
