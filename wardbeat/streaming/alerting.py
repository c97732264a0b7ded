"""Alerting stage: window each monitor's readings by event time and publish alerts for voltage spikes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbeat.operators.alert_messages import encode_alerts
from wardbeat.operators.spikes import ALERT_SCHEMA, message_order, build_alerts
from wardbeat.settings import DEFAULT_SETTINGS, WardSettings
from wardbeat.sources.batch_tables import BatchTable
from wardbeat.sources.topics import TopicFolder, Topics
from wardbeat.streaming.event_time import (
    event_window,
    with_watermark,
    with_window_bounds,
)
from wardbeat.streaming.runner import StreamingJob


def spike_alerts(
    readings: DataFrame, settings: WardSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Emit each window's alert once, when the watermark passes its end. State is one small row per open window."""
    windows = (
        with_watermark(readings, settings.lateness_ms)
        .groupBy(event_window(settings.alert_window_ms), "monitor_id")
        .agg(F.max("ecg_signal").alias("peak"), F.min(message_order()).alias("first"))
    )
    return build_alerts(with_window_bounds(windows), settings.threshold)


def alert_log(spark: SparkSession, output: str) -> BatchTable:
    """Return the alert log table under `output`. Unlike the wire format, it includes both patient and room."""
    return BatchTable(spark, f"{output}/alerts", ALERT_SCHEMA)


def alert_topic_folder(spark: SparkSession, output: str) -> TopicFolder:
    """Return the default alert destination under `output`."""
    return TopicFolder.create(spark, f"{output}/alert_topic")


def log_and_publish_alerts(
    alerts: DataFrame, batch_id: int, log_table: BatchTable, destination: Topics
) -> None:
    """Write a batch of alerts to the log table and publish from there, so that only persisted alerts are sent."""
    if log_table.write(alerts, batch_id):
        destination.publish(
            encode_alerts(log_table.read_batch(batch_id)), log_table.path, batch_id
        )


def start_alerting(
    job: StreamingJob,
    readings: DataFrame,
    settings: WardSettings = DEFAULT_SETTINGS,
    destination: Topics | None = None,
) -> None:
    """Start the query that raises alerts from a stream of readings."""
    log_table = alert_log(job.spark, job.output)
    destination = destination or alert_topic_folder(job.spark, job.output)
    writer = spike_alerts(readings, settings).writeStream
    job.start(
        "alerts",
        writer.foreachBatch(
            lambda alerts, batch_id: log_and_publish_alerts(
                alerts, batch_id, log_table, destination
            )
        ),
    )
