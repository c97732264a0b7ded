"""Compact small, checksum-verified per-minute files into a few files per day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, md5, octet_length, when

from wardbeat.functions import object_names as names
from wardbeat.functions.columns import evaluate_once, sum_or_zero
from wardbeat.functions.times import utc_day
from wardbeat.operators.bucket_checks import data_name, latest_sidecar
from wardbeat.operators.joins import attach, size_in_bytes
from wardbeat.operators.parquet_objects import (
    EMPTY_FILE,
    READING,
    is_reading,
    unpack_objects,
)
from wardbeat.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA
from wardbeat.settings import ARCHIVE_WINDOW_MS
from wardbeat.sources.batch_tables import BatchTable
from wardbeat.sources.checksums import (
    CHECKSUM_SCHEMA,
    MAX_ROWS_PER_FILE,
    file_checksums,
)
from wardbeat.storage import materialize
from wardbeat.task_sizes import SHUFFLE_BYTES, small_tasks

_DAILY_SCHEMA = f"content string, archive_day date, object_name string, file_rows bigint, {ARCHIVE_SCHEMA}"
_PARTITION_COLUMNS = ["content", "archive_day"]

# A daily file's path relative to the table root has four components: batch, content, day and file name.
_FILE_DEPTH = 4


class CompactedArchive:
    """The output tables of the compaction job.

    `daily` stores readings under `content=reading`, partitioned by archive_day. An object that yields no readings gets
    a single row whose `content` gives the reason, so each run commits atomically. The other tables are derived from
    `daily`: `checksums` covers its files, `held_back` lists each run's rejected objects, and `ledger` tracks processed
    objects so they aren't read again.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.daily = BatchTable(
            spark,
            f"{output}/daily",
            _DAILY_SCHEMA,
            _PARTITION_COLUMNS,
            MAX_ROWS_PER_FILE,
        )
        self.checksums = BatchTable(
            spark, f"{output}/checksums", CHECKSUM_SCHEMA, keeps_empty=True
        )
        self.held_back = BatchTable(
            spark,
            f"{output}/held_back",
            "object_name string, reason string",
            keeps_empty=True,
        )
        self.ledger = BatchTable(
            spark, f"{output}/ledger", "object_name string", keeps_empty=True
        )

    def readings(self) -> DataFrame:
        """Return all compacted readings."""
        return (
            self.daily.read()
            .where(is_reading())
            .select("archive_day", "object_name", *ARCHIVE_COLUMNS)
        )

    def compact(self, objects: DataFrame) -> None:
        """Incrementally compact verified patient files. Only files not yet compacted are hashed and opened.

        Raises without committing if any object's output row count differs from its source row count.
        """
        self._describe_new_runs()
        pending = materialize(self._pending(objects))
        files = attach(
            objects, pending, ["object_name"], "inner", size_in_bytes(pending)
        )
        reason = col("reason")
        files = evaluate_once(files, "reason", _rejection_reason()).withColumns(
            {
                "object_bytes": when(reason.isNull(), col("object_bytes")).otherwise(
                    lit(b"")
                ),
                "archive_day": when(reason.isNull(), col("archive_day")),
            }
        )
        rows = unpack_objects(files, "archive_day", "reason", counted=True)
        rows = rows.withColumn("content", coalesce(reason, "content")).hint(
            "rebalance", *_PARTITION_COLUMNS
        )
        rows = rows.sortWithinPartitions(
            *_PARTITION_COLUMNS, "object_name", "timestamp"
        )
        pending_bytes = pending.agg(sum_or_zero("size")).first()[0]
        with small_tasks(objects.sparkSession, pending_bytes // SHUFFLE_BYTES):
            staged = self.daily.stage(rows, self.daily.next_batch_id())

        verified = (
            staged.rows()
            .groupBy("object_name", "file_rows")
            .count()
            .where(col("count") == col("file_rows"))
        )
        if mismatch := pending.join(verified, "object_name", "left_anti").first():
            staged.discard()
            raise RuntimeError(
                f"the new daily files don't hold the rows of {mismatch.object_name}"
            )
        staged.commit()
        self._describe_new_runs()

    def _pending(self, objects: DataFrame) -> DataFrame:
        """Return data objects not yet in the ledger, with their size, archive day and latest sidecar digest."""
        metadata = objects.groupBy(data_name().alias("name")).agg(
            latest_sidecar().alias("sidecar"),
            bool_or(names.is_data_object()).alias("exists"),
            F.sum(when(names.is_data_object(), octet_length("object_bytes"))).alias(
                "size"
            ),
        )
        existing = metadata.where(col("exists")).withColumnRenamed(
            "name", "object_name"
        )
        return existing.join(self.ledger.read(), "object_name", "left_anti").select(
            "object_name",
            "size",
            col("sidecar").isNotNull().alias("has_sidecar"),
            "sidecar.digest",
            utc_day(names.parse_object_window()["end_ms"] - ARCHIVE_WINDOW_MS).alias(
                "archive_day"
            ),
        )

    def _describe_new_runs(self) -> None:
        """Sync the derived tables with `daily`, including after a crash. The ledger is written last."""
        for batch_id in range(self.ledger.next_batch_id(), self.daily.next_batch_id()):
            self.checksums.write(
                file_checksums(
                    self.daily.spark, [self.daily.batch_path(batch_id)], _FILE_DEPTH
                ),
                batch_id,
            )
            rows = self.daily.read_batch(batch_id)
            is_processed = col("content").isin(READING, EMPTY_FILE)
            self.held_back.write(
                rows.where(~is_processed).withColumnRenamed("content", "reason"),
                batch_id,
            )
            self.ledger.write(
                rows.where(is_processed).select("object_name").distinct(), batch_id
            )


def _rejection_reason() -> Column:
    """Return the reason a data object fails name or checksum validation, or null if it passes."""
    return (
        when(~names.is_in_patient_folder(), "flat_layout")
        .when(col("archive_day").isNull(), "irregular_name")
        .when(~col("has_sidecar"), "no_checksum")
        .when(~md5("object_bytes").eqNullSafe(col("digest")), "checksum_mismatch")
    )
