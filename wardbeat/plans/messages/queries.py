"""Decoding, schemas and message quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from wardbeat.operators import decode, schema_usage
from wardbeat.operators.envelopes import repair_envelopes
from wardbeat.operators.lake_quality import routing_audit
from wardbeat.operators.validation import unreadable_samples
from wardbeat.plans.inputs import room_messages, room_topics, topic_readings
from wardbeat.schemas import POSITION_COLUMNS
from wardbeat.sources.tables import read_table
from wardbeat.sources.topics import TopicFolder
from wardbeat.storage import resolve_output_folder, next_run_folder, store
from wardbeat.streaming.dashboards import start_quality_summary, read_quality_summary
from wardbeat.streaming.runner import StreamingJob


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successfully decoded messages as typed readings with an event time."""
    return topic_readings(spark, data_dir).drop("broker_ts")


def decode_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine undecodable messages with their raw bytes, and list them with the failure reason."""
    failures = decode.select_quarantined(
        decode.decode_messages(room_messages(spark, data_dir))
    )
    quarantined = store(
        failures, f"{next_run_folder(spark, output, 'decoding')}/quarantine"
    )
    value_bytes = octet_length("msg_value").cast("bigint")
    return quarantined.select(
        *POSITION_COLUMNS, "reason", "field_name", value_bytes.alias("value_bytes")
    )


def strict_decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset where a fail-fast job would stop in each partition, and the backlog it would block."""
    return decode.first_failures(room_messages(spark, data_dir))


def schema_file_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each schema file's compatibility with current payloads before rollout."""
    return schema_usage.file_compatibility(
        read_table(spark, data_dir, "schema_files"), room_messages(spark, data_dir)
    )


def unreadable_message_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prefix of each message with invalid UTF-8 or JSON, to help identify its producer."""
    return unreadable_samples(room_messages(spark, data_dir))


def validation_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain counts of violations and affected messages per topic, hour and rule."""
    output = resolve_output_folder(spark, output, "message-quality")
    with StreamingJob(spark, output) as job:
        start_quality_summary(job, room_topics(spark, data_dir).stream())
    return read_quality_summary(spark, output)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile observed payload keys and value types, including how often they are undeclared and since when."""
    return schema_usage.payload_profile(room_messages(spark, data_dir))


def schema_versions_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schema versions each monitor sends over time, with the matching schema files."""
    return schema_usage.versions_in_use(
        room_messages(spark, data_dir), read_table(spark, data_dir, "schema_files")
    )


def envelope_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair envelopes that break a schema-aware sink, and publish them to a replay folder per topic."""
    output = next_run_folder(spark, output, "repair")
    field_list = schema_usage.load_field_list(
        read_table(spark, data_dir, "schema_files")
    )
    repairs = store(
        repair_envelopes(room_messages(spark, data_dir), field_list),
        f"{output}/repairs",
    )
    messages = repairs.select(
        "topic", "msg_key", col("repaired_value").cast("binary").alias("msg_value")
    )
    TopicFolder.create(spark, f"{output}/replay_topics").publish(
        messages, "repair", batch_id=0
    )
    return repairs.drop("msg_key")


def topic_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that readings are routed to their room's topic, and count spikes on unmonitored topics."""
    return routing_audit(topic_readings(spark, data_dir))
