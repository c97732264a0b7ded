"""Queries on late data, partitions, consumer groups and device clock drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardbeat.operators import lateness, partitions
from wardbeat.operators.decode import decode_readings
from wardbeat.plans.inputs import room_messages, room_topics, topic_readings
from wardbeat.schemas import ICU_TOPIC
from wardbeat.sources.tables import read_table


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that arrive behind their partition's watermark, and the windows that they miss."""
    return lateness.late_arrivals(
        lateness.with_watermarks(topic_readings(spark, data_dir))
    )


def lateness_tolerance_sweep(
    spark: SparkSession,
    data_dir: str,
    windows_s: Sequence[int] = (10, 60),
    delays_s: Sequence[int] = (0, 1, 5, 10, 30, 60, 300, 1800),
) -> DataFrame:
    """Count the readings that each watermark delay would drop, to help tune the streaming jobs' allowed lateness."""
    return lateness.tolerance_sweep(
        lateness.with_watermarks(topic_readings(spark, data_dir)), windows_s, delays_s
    )


def alerts_changed_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ICU alerts that would be missed, changed or falsely raised if late readings were dropped."""
    readings = decode_readings(room_topics(spark, data_dir).read([ICU_TOPIC]))
    return lateness.alert_outcomes(lateness.with_watermarks(readings))


def idle_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each partition was idle for over 30 seconds, and whether the rest of its topic stayed active."""
    return partitions.idle_periods(room_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag per partition, and whether it rewound or fell behind retention."""
    return partitions.group_lag(
        room_messages(spark, data_dir), read_table(spark, data_dir, "consumer_commits")
    )


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's offset range, offset gaps, volume and successfully processed messages."""
    return partitions.offset_ranges(room_messages(spark, data_dir))


def monitor_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monitor's clock offset, drift and resets. These clocks determine when windows close."""
    return lateness.clock_drift(topic_readings(spark, data_dir))
