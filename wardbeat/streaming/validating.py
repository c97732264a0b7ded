"""Run validation as a streaming stage or as a batch consumer that resumes from committed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from wardbeat.operators.joins import lookup_join
from wardbeat.operators.partitions import committed_offsets
from wardbeat.operators.validation import FINDING_SCHEMA, validate
from wardbeat.schemas import PARTITION_COLUMNS, POSITION_COLUMNS
from wardbeat.sources.batch_tables import BatchTable
from wardbeat.streaming.group_commits import GroupCommits
from wardbeat.streaming.runner import StreamingJob

VALIDATION_GROUP = "validation"

_TABLE = "violations"
_POSITIONS_SCHEMA = "topic string, partition_id bigint, next_offset bigint"
_RANGES_SCHEMA = f"{_POSITIONS_SCHEMA}, resumed_from bigint, messages bigint"


def _findings_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/{_TABLE}", FINDING_SCHEMA)


def start_validation(
    job: StreamingJob, messages: DataFrame, commits: GroupCommits | None = None
) -> None:
    """Start validating a message stream, writing findings to the violations table before recording any `commits`."""
    findings = _findings_table(job.spark, job.output)

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        findings.write(validate(batch_df), batch_id)
        if commits:
            commits.record(batch_df, batch_id)

    job.start(_TABLE, messages.writeStream.foreachBatch(validate_batch))


def violations(spark: SparkSession, output: str) -> DataFrame:
    """Read the validation findings written by the job at `output`."""
    return _findings_table(spark, output).read().drop("batch_id")


def _unread_ranges(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    offset = col("msg_offset")
    start_offset = col("resumed_from")
    unread_offset = when(start_offset.isNull() | (offset >= start_offset), offset)
    return (
        lookup_join(
            messages.select(*POSITION_COLUMNS),
            start_offsets,
            PARTITION_COLUMNS,
            how="left",
        )
        .groupBy(*PARTITION_COLUMNS, "resumed_from")
        .agg(
            count(unread_offset).alias("messages"),
            coalesce(F.max(unread_offset) + 1, start_offset).alias("next_offset"),
        )
    )


def resume_validation(
    messages: DataFrame, commits: DataFrame, output: str, group: str = VALIDATION_GROUP
) -> DataFrame:
    """Validate a consumer group's unread messages and return a per-partition report.

    The first run starts from the group's `commits`; later runs resume from the offsets saved under `output`. Each run
    writes its offset ranges, then its findings, and only then the new offsets. After a crash the same ranges are
    therefore replayed, and no finding is lost or duplicated.
    """
    spark = messages.sparkSession
    ranges = BatchTable(spark, f"{output}/ranges", _RANGES_SCHEMA)
    findings = _findings_table(spark, output)
    positions = BatchTable(spark, f"{output}/positions", _POSITIONS_SCHEMA)
    batch_id = positions.next_batch_id()

    if not ranges.has(batch_id):
        committed = committed_offsets(commits.where(col("consumer_group") == group))
        start_offsets = committed.join(
            positions.read_batch(batch_id - 1), list(PARTITION_COLUMNS), "full"
        ).select(
            *PARTITION_COLUMNS,
            coalesce("next_offset", "committed_offset").alias("resumed_from"),
        )
        ranges.write(_unread_ranges(messages, start_offsets), batch_id)
    batch_ranges = ranges.read_batch(batch_id)

    offset = col("msg_offset")
    in_range = (offset >= coalesce("resumed_from", offset)) & (
        offset < col("next_offset")
    )
    findings.write(
        validate(
            lookup_join(messages, batch_ranges, PARTITION_COLUMNS).where(in_range)
        ),
        batch_id,
    )
    positions.write(batch_ranges, batch_id)

    counts = findings.read_batch(batch_id).groupBy(*PARTITION_COLUMNS)
    counts = counts.agg(
        count_distinct(offset).alias("flagged"), count("*").alias("findings")
    )
    report = batch_ranges.join(counts, list(PARTITION_COLUMNS), "left").fillna(
        0, ["flagged", "findings"]
    )
    return report.select(
        *PARTITION_COLUMNS,
        "resumed_from",
        "messages",
        "flagged",
        "findings",
        "next_offset",
    )
