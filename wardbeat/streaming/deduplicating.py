"""Deduplication stage: emit each reading once, even if it is delivered multiple times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from wardbeat.functions.signals import normalize_negative_zero
from wardbeat.schemas import READING_FIELDS, reading_schema
from wardbeat.sources.batch_tables import BatchTable
from wardbeat.streaming.event_time import format_duration
from wardbeat.streaming.runner import StreamingJob

_STAGE = "distinct_readings"
_COLUMNS = [*READING_FIELDS, "event_ms"]


def distinct_readings(spark: SparkSession, output: str) -> BatchTable:
    """Return the table of deduplicated readings under `output`."""
    return BatchTable(
        spark, f"{output}/{_STAGE}", f"{reading_schema('created')}, event_ms bigint"
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings using an aggregation, which merges duplicates before the shuffle.

    `dropDuplicates` would send all duplicates of a reading to one task. In a stream, `current_timestamp` is the batch
    timestamp and is stable across retries, so a reading is new if it has been seen at only one such timestamp.
    """
    grouped = readings.withColumn("batch", current_timestamp()).groupBy(*_COLUMNS)
    return grouped.agg((F.min("batch") == F.max("batch")).alias("is_new")).where(
        "is_new"
    )


def start_deduplication(
    job: StreamingJob, readings: DataFrame, state_ttl_ms: int | None = None
) -> None:
    """Start appending each new reading to `distinct_readings`.

    By default, deduplication state is kept on disk indefinitely. `state_ttl_ms` bounds that state for a long-running
    job with small batches: a duplicate is then detected if it reaches the broker within that time of the original.
    Neither mode uses an event-time watermark, so late readings and device clock resets are safe.
    """
    readings = readings.withColumn("ecg_signal", normalize_negative_zero())
    if state_ttl_ms is None:
        deduplicated = _deduplicate_readings(readings)
    else:
        deduplicated = readings.withWatermark(
            "broker_ts", format_duration(state_ttl_ms)
        ).dropDuplicatesWithinWatermark(_COLUMNS)
    table = distinct_readings(job.spark, job.output)
    job.start(
        _STAGE,
        deduplicated.select(*_COLUMNS)
        .writeStream.outputMode("update")
        .foreachBatch(table.write),
    )
