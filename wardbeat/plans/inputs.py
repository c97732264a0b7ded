"""Input readers shared by multiple queries."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from wardbeat.operators.alert_history import current_alerts
from wardbeat.operators.alert_messages import select_accepted_alerts, decode_alerts
from wardbeat.operators.decode import decode_readings
from wardbeat.operators.readings import usable_readings
from wardbeat.sources.replay import replay
from wardbeat.sources.tables import read_in_small_splits, read_table
from wardbeat.sources.topics import TopicFolder


def room_topics(spark: SparkSession, data_dir: str) -> TopicFolder:
    """Return the recorded room topics."""
    return TopicFolder.of_table(spark, data_dir, "ecg_messages")


def room_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages from the room topics."""
    return read_table(spark, data_dir, "ecg_messages")


def topic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the readings from the room topics."""
    return decode_readings(room_messages(spark, data_dir))


def lake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lake rows, including invalid ones."""
    return read_table(spark, data_dir, "lake_readings")


def lake_readings(
    spark: SparkSession, data_dir: str, key: str = "monitor_id"
) -> DataFrame:
    """Read the lake rows that have a `key` value, an event time and a finite signal."""
    return usable_readings(lake_rows(spark, data_dir), key)


def waveform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `lake_readings` in small input splits for the waveform operators, which shuffle every row they scan."""
    return usable_readings(read_in_small_splits(spark, data_dir, "lake_readings"))


def sent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid alert message on the alert topic."""
    return select_accepted_alerts(
        decode_alerts(read_table(spark, data_dir, "alert_messages"))
    )


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each alert on the alert topic."""
    return current_alerts(read_table(spark, data_dir, "alert_messages"))


def replayed_messages(
    spark: SparkSession, data_dir: str, table: str, output: str
) -> Iterator[DataFrame]:
    """Replay a message table as a stream in three increments, in arrival order."""
    return replay(read_table(spark, data_dir, table), "broker_ts", f"{output}/replay")
