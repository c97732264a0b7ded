"""Streaming views of all room topics."""

from pyspark.sql import DataFrame, SparkSession

from wardbeat.operators.decode import decode_readings
from wardbeat.operators.signal_levels import monitor_baselines
from wardbeat.plans.inputs import lake_readings, replayed_messages, room_topics
from wardbeat.sources.batch_tables import BatchTable
from wardbeat.storage import resolve_output_folder
from wardbeat.streaming import dashboards, live_views
from wardbeat.streaming.deduplicating import distinct_readings, start_deduplication
from wardbeat.streaming.ingest import start_ingest
from wardbeat.streaming.runner import StreamingJob, drain_to_table


def _read_live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_readings(room_topics(spark, data_dir).stream())


def spike_alerts_magnitude(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on positive and negative spikes in every room, and flag those that the signed-maximum rule misses."""
    alerts = live_views.magnitude_alerts(_read_live_readings(spark, data_dir))
    return drain_to_table(
        alerts, resolve_output_folder(spark, output, "live"), "magnitude_alerts"
    )


def stream_deduplicate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stream of readings, regardless of how often or how late duplicates arrive."""
    output = resolve_output_folder(spark, output, "live")
    for messages in replayed_messages(spark, data_dir, "ecg_messages", output):
        with StreamingJob(spark, output) as job:
            start_deduplication(job, decode_readings(messages))
    return distinct_readings(spark, output).read().drop("batch_id")


def sliding_signal_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each patient's signal statistics over a one-minute window that slides every ten seconds."""
    windows = live_views.sliding_stats(_read_live_readings(spark, data_dir))
    return drain_to_table(
        windows, resolve_output_folder(spark, output, "live"), "sliding_stats"
    )


def patient_monitoring_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each patient's readings; a gap of more than one minute ends a session."""
    sessions = live_views.monitoring_sessions(_read_live_readings(spark, data_dir))
    return drain_to_table(
        sessions, resolve_output_folder(spark, output, "live"), "sessions"
    )


def monitor_silence_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when a monitor has sent no valid reading for 30 seconds, without waiting for it to resume."""
    alerts = live_views.silence_alerts(_read_live_readings(spark, data_dir))
    return drain_to_table(
        alerts, resolve_output_folder(spark, output, "live"), "silences"
    )


def spike_then_flatline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect spikes followed by a flatline within ten seconds, which indicates a detached electrode."""
    output = resolve_output_folder(spark, output, "live")
    # Decode the stream up front because both sides of the self-join read it.
    with StreamingJob(spark, output) as job:
        readings = start_ingest(job, room_topics(spark, data_dir).stream())
    return drain_to_table(
        live_views.detached_electrodes(readings), output, "detached_electrodes"
    )


def baseline_deviation_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each monitor's baseline from the lake, and alert on live windows that deviate from it."""
    output = resolve_output_folder(spark, output, "live")
    baselines = BatchTable(
        spark,
        f"{output}/baselines",
        "monitor_id string, baseline double, spread double",
    )
    batch_id = baselines.next_batch_id()
    baselines.write(monitor_baselines(lake_readings(spark, data_dir)), batch_id)
    alerts = live_views.deviation_alerts(
        _read_live_readings(spark, data_dir), baselines.read_batch(batch_id)
    )
    return drain_to_table(alerts, output, "deviation_alerts")


def latest_reading_board(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a dashboard of each monitor's latest reading and spike; late messages never overwrite newer data."""
    output = resolve_output_folder(spark, output, "live")
    for messages in replayed_messages(spark, data_dir, "ecg_messages", output):
        with StreamingJob(spark, output) as job:
            dashboards.start_board(job, decode_readings(messages))
    return dashboards.read_board(spark, output)


def ingest_delay_quantiles_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track hourly percentiles of device-to-broker latency."""
    output = resolve_output_folder(spark, output, "live")
    with StreamingJob(spark, output) as job:
        dashboards.start_delay_percentiles(job, _read_live_readings(spark, data_dir))
    return dashboards.read_delay_percentiles(spark, output)
