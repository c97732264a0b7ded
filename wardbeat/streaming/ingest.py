"""Ingestion stage of the alert and archive jobs: decode each message once and quarantine those that fail.

JSON parsing is by far the largest cost in these jobs, so its result is written to a compact table,
`<output>/decoded`, which any number of downstream stages can stream from. This is only a staging table: rejected
messages must be retained, so they are copied to `<output>/quarantine`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardbeat.operators.decode import (
    QUARANTINE_COLUMNS,
    QUARANTINE_SCHEMA,
    READING_COLUMNS,
    decode_messages,
)
from wardbeat.schemas import reading_schema
from wardbeat.streaming.group_commits import GroupCommits
from wardbeat.streaming.runner import StreamingJob

_TABLE = "decoded"
_QUARANTINE_TABLE = "quarantine"
_SCHEMA = (
    f"{QUARANTINE_SCHEMA}, {reading_schema('created')}, event_ms bigint, outcome string"
)
_READING, _QUARANTINED = "reading", "quarantined"


def start_ingest(
    job: StreamingJob, messages: DataFrame, commits: GroupCommits | None = None
) -> DataFrame:
    """Start decoding a stream of messages and return the stream of decoded readings.

    If set, `commits` records a message's offset once its reading or rejection reason is persisted.
    """
    outcome = when(col("reason").isNull(), _READING).otherwise(_QUARANTINED)
    job.append(
        _TABLE, decode_messages(messages).withColumn("outcome", outcome), "outcome"
    )
    job.finish_backlog()
    decoded = job.spark.readStream.schema(_SCHEMA).parquet(f"{job.output}/{_TABLE}")
    job.append(
        _QUARANTINE_TABLE,
        decoded.where(col("outcome") == _QUARANTINED).select(*QUARANTINE_COLUMNS),
    )
    if commits:
        job.start("commits", decoded.writeStream.foreachBatch(commits.record))
    return decoded.where(col("outcome") == _READING).select(*READING_COLUMNS)


def read_quarantined_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read all quarantined messages under `output`, with their rejection reason and raw bytes."""
    return (
        spark.read.schema(QUARANTINE_SCHEMA)
        .parquet(f"{output}/{_QUARANTINE_TABLE}")
        .select(*QUARANTINE_COLUMNS)
    )
