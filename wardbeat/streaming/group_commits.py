"""Publish a job's read progress as consumer group offset commits, so that lag reports can monitor it."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, greatest, lit, max_by, timestamp_millis

from wardbeat.functions.times import DAY_MS, SECOND_MS, arrival_ms, window_end
from wardbeat.operators.sequences import with_preceding_max
from wardbeat.schemas import PARTITION_COLUMNS, TABLE_SCHEMAS
from wardbeat.sources.batch_tables import BatchTable, SnapshotStore
from wardbeat.storage import cached
from wardbeat.streaming.runner import StreamingJob

COMMIT_INTERVAL_MS = 5 * SECOND_MS

# The latest commit interval for each partition.
_LATEST_SCHEMA = "topic string, partition_id bigint, due_ms bigint, next_offset bigint, is_published boolean"


def commit_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table of offset commits under `output`, which uses the consumer_commits schema."""
    return BatchTable(
        spark, f"{output}/consumer_commits", TABLE_SCHEMAS["consumer_commits"]
    )


class GroupCommits:
    """Commits each partition's offset at the end of every interval in which it received messages.

    Intervals are based on arrival time, so commits are independent of micro-batch boundaries. An interval is
    committed once a message from a later interval arrives, or when the job shuts down.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        group: str,
        interval_ms: int = COMMIT_INTERVAL_MS,
    ) -> None:
        if not group or interval_ms < 1:
            raise ValueError("commits need a group's name and a positive interval")
        self._group = group
        self._interval_ms = interval_ms
        # Batch n writes table entry 2n; a shutdown after batch n writes entry 2n + 1.
        self._table = commit_table(spark, output)
        self._latest = SnapshotStore(
            spark, f"{output}/latest_positions", _LATEST_SCHEMA
        )

    @classmethod
    def of_job(
        cls, job: StreamingJob, group: str, interval_ms: int = COMMIT_INTERVAL_MS
    ) -> Self:
        """Create an instance for one stage of `job` and register `close` to run on clean shutdown."""
        commits = cls(job.spark, job.output, group, interval_ms)
        job.on_closing.append(commits.close)
        return commits

    def record(self, messages: DataFrame, batch_id: int) -> None:
        """Record a batch's offsets idempotently. Call this for every batch, after its results are persisted."""
        due_ms = col("due_ms")
        next_offset = col("next_offset")
        incoming = messages.select(
            *PARTITION_COLUMNS,
            window_end(arrival_ms(), self._interval_ms),
            col("msg_offset") + 1,
            lit(False),
        )
        previous_state = self._latest.before(batch_id)
        if self._table.has(2 * batch_id - 1):
            previous_state = previous_state.withColumn("is_published", lit(True))
        intervals = previous_state.union(incoming).groupBy(*PARTITION_COLUMNS, due_ms)
        intervals = intervals.agg(
            F.max(next_offset).alias("next_offset"),
            bool_and("is_published").alias("is_published"),
        )
        with cached(intervals):
            is_closed = due_ms < lit(intervals.agg(F.max(due_ms)).first()[0])
            running_max = with_preceding_max(
                intervals,
                PARTITION_COLUMNS,
                "due_ms",
                DAY_MS,
                next_offset,
                "earlier_offset",
            )
            running_max = running_max.withColumn(
                "next_offset", greatest(next_offset, "earlier_offset")
            )
            self._publish(running_max.where(is_closed), 2 * batch_id)
            latest_aggs = (
                F.max(due_ms),
                F.max(next_offset),
                max_by(col("is_published") | is_closed, due_ms),
            )
            self._latest.save(
                intervals.groupBy(*PARTITION_COLUMNS)
                .agg(*latest_aggs)
                .toDF(*intervals.columns),
                batch_id,
            )

    def close(self) -> None:
        """Commit the final interval, using its scheduled end as the commit timestamp."""
        self._publish(self._latest.before(), 2 * self._latest.table.next_batch_id() - 1)

    def _publish(self, intervals: DataFrame, entry_id: int) -> None:
        columns = {
            "consumer_group": lit(self._group),
            "committed_ts": timestamp_millis("due_ms"),
        }
        self._table.write(
            intervals.where(~col("is_published")).withColumns(columns), entry_id
        )
