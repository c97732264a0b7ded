"""Production jobs, each run over the recorded tables as a single backlog."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardbeat.functions.times import utc_ms
from wardbeat.maintenance import alert_offload
from wardbeat.maintenance.export import file_path
from wardbeat.operators.bucket_checks import inspect_files
from wardbeat.operators.envelopes import published_readings
from wardbeat.operators.partitions import sample_idle_timestamps
from wardbeat.operators.spikes import ALERT_COLUMNS
from wardbeat.plans.inputs import replayed_messages, room_topics
from wardbeat.schemas import ARCHIVE_COLUMNS, ICU_TOPIC, POSITION_COLUMNS
from wardbeat.settings import DEFAULT_SETTINGS, WardSettings
from wardbeat.sources.archive import (
    BY_MONITOR,
    BY_PATIENT,
    ArchiveLayout,
    WindowArchive,
)
from wardbeat.sources.bucket import read_bucket
from wardbeat.sources.database import AlertTable, open_trial_alert_table
from wardbeat.sources.tables import read_table, stream_table
from wardbeat.sources.topics import TopicFolder, Topics
from wardbeat.storage import materialize, resolve_output_folder
from wardbeat.streaming.alerting import alert_log, alert_topic_folder, start_alerting
from wardbeat.streaming.archiving import emit_names, start_archiving, window_archive
from wardbeat.streaming.group_commits import (
    COMMIT_INTERVAL_MS,
    GroupCommits,
    commit_table,
)
from wardbeat.streaming.idle_aware_alerting import (
    start_idle_aware_alerting,
    timed_alert_log,
)
from wardbeat.streaming.ingest import start_ingest
from wardbeat.streaming.publishing import room_topic_folder, start_publishing
from wardbeat.streaming.runner import StreamingJob
from wardbeat.streaming.schema_driven_loading import SchemaDrivenTable
from wardbeat.streaming.validating import start_validation, violations
from wardbeat.streaming.ward import run_ward


def _publish(spark: SparkSession, data_dir: str, output: str) -> TopicFolder:
    with StreamingJob(spark, output) as job:
        readings = stream_table(spark, data_dir, "gateway_readings")
        start_publishing(job, readings, read_table(spark, data_dir, "schema_files"))
    return room_topic_folder(spark, output)


def _run_alert_job(spark: SparkSession, source: Topics, output: str) -> TopicFolder:
    with StreamingJob(spark, output) as job:
        start_alerting(job, start_ingest(job, source.stream([ICU_TOPIC])))
    return alert_topic_folder(spark, output)


def _run_archive_job(
    spark: SparkSession, data_dir: str, output: str, layout: ArchiveLayout
) -> WindowArchive:
    with StreamingJob(spark, output) as job:
        start_archiving(
            job,
            start_ingest(job, room_topics(spark, data_dir).stream([ICU_TOPIC])),
            layout=layout,
        )
    return window_archive(spark, output, layout)


def voltage_spike_alert_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the ICU topic and publish an alert for each closed 10-second window with a voltage spike."""
    output = resolve_output_folder(spark, output, "alert-job")
    _run_alert_job(spark, room_topics(spark, data_dir), output)
    return alert_log(spark, output).read().select(*ALERT_COLUMNS)


def patient_archive_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive each ICU patient's closed one-minute windows with checksums and tags, and return the manifest."""
    archive = _run_archive_job(
        spark,
        data_dir,
        resolve_output_folder(spark, output, "patient-archive"),
        BY_PATIENT,
    )
    return archive.objects().select(
        "object_name",
        "tags.patient_id",
        "window_end",
        "sidecar_name",
        "row_count",
        "min_signal",
        "max_signal",
        "tags.data_type",
        "md5",
    )


def archive_bucket_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Archive each patient's closed one-minute windows to a bucket as files with sidecars, and verify them."""
    output = resolve_output_folder(spark, output, "bucket-export")
    bucket = bucket or f"{output}/bucket"
    with StreamingJob(spark, output) as job:
        readings = start_ingest(job, room_topics(spark, data_dir).stream([ICU_TOPIC]))
        start_archiving(job, readings, on_archived=emit_names, bucket=bucket)
    manifest = (
        window_archive(spark, output)
        .objects()
        .withColumnRenamed("object_key", "patient_id")
    )
    path = file_path(BY_PATIENT, "patient_id").alias("file_path")
    manifest = manifest.select("object_name", "patient_id", "window_end", path)
    bucket_files = inspect_files(
        materialize(read_bucket(spark, bucket))
    ).withColumnRenamed("object_name", "file_path")
    report = manifest.join(bucket_files, "file_path", "full").fillna(
        {"status": "MISSING"}
    )
    return report.select(*manifest.columns, *bucket_files.columns[1:])


def monitor_archive_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive each ICU monitor's closed one-minute windows in the flat layout, and return the archived readings."""
    archive = _run_archive_job(
        spark,
        data_dir,
        resolve_output_folder(spark, output, "monitor-archive"),
        BY_MONITOR,
    )
    return archive.readings().select("object_name", *ARCHIVE_COLUMNS)


def envelope_validation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every ICU message against its embedded schema, and return the violations."""
    output = resolve_output_folder(spark, output, "validation")
    with StreamingJob(spark, output) as job:
        start_validation(job, room_topics(spark, data_dir).stream([ICU_TOPIC]))
    return violations(spark, output).select(
        *POSITION_COLUMNS, "rule", "field_name", "severity"
    )


def schema_driven_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all messages into a table using their embedded schemas, with schema evolution, and profile each column."""
    output = resolve_output_folder(spark, output, "schema-driven")
    table = SchemaDrivenTable(spark, output)
    for messages in replayed_messages(spark, data_dir, "ecg_messages", output):
        with StreamingJob(spark, output) as job:
            table.start(job, messages)
    return table.profile()


def envelope_publish_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Wrap gateway readings in envelopes, publish them to their room topics, and read them back."""
    return published_readings(
        _publish(
            spark, data_dir, resolve_output_folder(spark, output, "publisher")
        ).read()
    )


def all_jobs_entry_point(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: Sequence[str] | None = None,
    settings: WardSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run validation, alerting and archiving on every room topic, and return a message reconciliation report."""
    return run_ward(
        spark,
        room_topics(spark, data_dir),
        resolve_output_folder(spark, output, "ward"),
        topics,
        settings,
    )
