"""Downsample old readings to per-minute summaries, keeping raw data for recent minutes and those with a spike."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from wardbeat.functions.columns import sum_or_zero
from wardbeat.functions.signals import is_spike
from wardbeat.functions.times import MINUTE_MS, utc_day, window_start
from wardbeat.operators.joins import lookup_join
from wardbeat.operators.readings import unusable_reason, with_event_time
from wardbeat.schemas import LAKE_COLUMNS
from wardbeat.storage import materialize, store

_MINUTE_KEY = ["minute_ms", "monitor_id"]


def _summary_aggregates() -> list[Column]:
    return [
        count("*").alias("readings"),
        F.min("ecg_signal").alias("min_signal"),
        F.max("ecg_signal").alias("max_signal"),
        F.sum("ecg_signal").alias("signal_sum"),
    ]


def apply_retention(lake: DataFrame, cutoff_ms: int, output: str) -> DataFrame:
    """Write `raw`, `summaries` and `quarantine`, and return statistics for the first two per monitor and day."""
    minute = window_start("event_ms", MINUTE_MS)
    readings = with_event_time(lake).withColumns(
        {"reason": unusable_reason(), "minute_ms": minute}
    )
    store(
        readings.dropna(subset="reason").select(*LAKE_COLUMNS, "reason"),
        f"{output}/quarantine",
    )

    valid = readings.where(col("reason").isNull())
    is_old = col("minute_ms") < cutoff_ms
    old_minutes = materialize(
        valid.where(is_old).groupBy(*_MINUTE_KEY).agg(*_summary_aggregates())
    )
    has_spike = is_spike("min_signal") | is_spike("max_signal")
    summaries = store(old_minutes.where(~has_spike), f"{output}/summaries")

    spike_minutes = old_minutes.where(has_spike).select(
        *_MINUTE_KEY, lit(True).alias("is_eventful")
    )
    retained = lookup_join(valid, spike_minutes, _MINUTE_KEY, "left").where(
        ~is_old | col("is_eventful")
    )
    raw = store(retained.select(*LAKE_COLUMNS, "event_ms"), f"{output}/raw")
    return _describe(raw, summaries)


def _describe(raw: DataFrame, summaries: DataFrame) -> DataFrame:
    raw_daily_stats = raw.groupBy("monitor_id", utc_day("event_ms").alias("day")).agg(
        *_summary_aggregates()
    )
    combined = raw_daily_stats.unionByName(
        summaries.withColumn("day", utc_day("minute_ms")), allowMissingColumns=True
    )
    is_summary = col("minute_ms").isNotNull()
    reading_count = col("readings")
    return combined.groupBy("monitor_id", "day").agg(
        sum_or_zero(when(~is_summary, reading_count)).alias("raw_readings"),
        count_if(is_summary).alias("summaries"),
        sum_or_zero(when(is_summary, reading_count)).alias("summarised_readings"),
        F.min("min_signal").alias("min_signal"),
        F.max("max_signal").alias("max_signal"),
        (F.sum("signal_sum") / F.sum(reading_count)).alias("mean_signal"),
    )
