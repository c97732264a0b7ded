"""Archive of closed windows of readings, stored as Snappy Parquet with a manifest.

Writing one file per patient and minute would cause a small files problem, so archived objects are logical:
many share a file, sorted by key and window, and the manifest maps each object to its file. The manifest
is computed from the files after they are published, so it never lists a failed write.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit

from wardbeat import storage
from wardbeat.functions import object_names as names
from wardbeat.functions.columns import ColumnOrName, repeat_rows
from wardbeat.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA
from wardbeat.sources.batch_tables import BatchTable
from wardbeat.sources.checksums import (
    MAX_ROWS_PER_FILE,
    file_checksums,
    relative_file_path,
    streamed_checksums,
)

_DATA_SCHEMA = f"{ARCHIVE_SCHEMA}, window_end string, archive_day date"
_LISTING_SCHEMA = (
    "object_name string, object_key string, window_end string, file string, "
    "row_count bigint, min_signal float, max_signal float"
)
TAGS_TYPE = "struct<patient_id: string, timestamp: string, data_type: string>"
_INTEGRITY_METADATA_SCHEMA = f"md5 string, md5_line string, sidecar_name string, tags {TAGS_TYPE}, sidecar_tags {TAGS_TYPE}"

# A data file's relative path has three components: batch, day and file name.
_FILE_DEPTH = 3

# Batches are repartitioned across all cores, subject to this minimum and (average) maximum row count per file.
_SMALL_FILE_ROWS = 20_000
_LARGE_FILE_ROWS = MAX_ROWS_PER_FILE // 4


@dataclass(frozen=True)
class ArchiveLayout:
    """The key column and naming scheme for archived objects, and whether they have checksums and tags.

    Objects with the same name are treated as distinct if they differ in any of the string columns in `scope`.
    """

    key: str
    object_name: Callable[[ColumnOrName, ColumnOrName], Column]
    protected: bool
    scope: tuple[str, ...] = ()


BY_PATIENT = ArchiveLayout("patient_id", names.nested_name, protected=True)
BY_MONITOR = ArchiveLayout("monitor_id", names.flat_name, protected=False)


def _repartition_large_windows(
    readings: DataFrame, window_keys: list[str], n_windows: int
) -> DataFrame:
    """Repartition oversized windows so they rarely share a task, shuffling duplicate readings as one counted row."""
    # Grouping would normalize -0.0 to 0.0, so cast the signal to a string first.
    counts = (
        readings.withColumn("ecg_signal", col("ecg_signal").cast("string"))
        .groupBy(*readings.columns)
        .count()
    )
    repartitioned = counts.withColumn(
        "ecg_signal", col("ecg_signal").cast("float")
    ).repartition(8 * n_windows, *window_keys)
    return repeat_rows(repartitioned, "count")


class WindowArchive:
    """An archive folder, created if it does not exist."""

    def __init__(
        self, spark: SparkSession, path: str, layout: ArchiveLayout = BY_PATIENT
    ) -> None:
        self.spark = spark
        self.layout = layout
        scope_ddl = "".join(f", {name} string" for name in layout.scope)
        manifest_schema = (
            f"{_LISTING_SCHEMA}, {_INTEGRITY_METADATA_SCHEMA}"
            if layout.protected
            else _LISTING_SCHEMA
        )
        self.manifest = BatchTable(
            spark, f"{path}/manifest", manifest_schema + scope_ddl, keeps_empty=True
        )
        self.data = BatchTable(
            spark, f"{path}/data", _DATA_SCHEMA + scope_ddl, ["archive_day"]
        )
        storage.make_folder(spark, self.data.path)

    def write(self, readings: DataFrame, batch_id: int) -> int:
        """Idempotently write closed windows, then their manifest entries, and return the number of readings.

        `readings` must have the archive columns, window_end and archive_day. An object is never split across files.
        """
        window_keys = ["archive_day", *self.layout.scope, self.layout.key, "window_end"]
        readings = readings.select(*dict.fromkeys([*window_keys, *ARCHIVE_COLUMNS]))
        window_counts = readings.groupBy(*window_keys).count()
        is_skewed = col("count") > _LARGE_FILE_ROWS
        row_count, n_skewed = window_counts.agg(
            F.sum("count"), count_if(is_skewed)
        ).first()
        if not row_count:
            return 0
        n_partitions = self._tasks_for(row_count)
        repartitioned = readings.repartition(n_partitions, *window_keys)
        if n_skewed:
            # A stuck clock has caused data skew. There are fewer skewed windows than files, so broadcasting is safe.
            skewed_keys = broadcast(window_counts.where(is_skewed))
            repartitioned = readings.join(
                skewed_keys, window_keys, "left_anti"
            ).repartition(n_partitions, *window_keys)
            repartitioned = repartitioned.union(
                _repartition_large_windows(
                    readings.join(skewed_keys, window_keys, "left_semi"),
                    window_keys,
                    n_skewed,
                )
            )
        self.data.write(repartitioned.sortWithinPartitions(*window_keys), batch_id)
        self.manifest.write(
            self._describe(
                batch_id, streamed_checksums if n_skewed else file_checksums
            ),
            batch_id,
        )
        return row_count

    def objects(self) -> DataFrame:
        """Return the manifest, with one row per object."""
        return self.manifest.read()

    def readings(self) -> DataFrame:
        """Return every archived reading with its object_name and window_end."""
        return self.data.read().withColumn(
            "object_name", self.layout.object_name(self.layout.key, "window_end")
        )

    def fetch(self, key: str, window_end: str) -> DataFrame:
        """Look up an object's file in the manifest and return the object's readings."""
        entries = self.manifest.read().where(
            (col("object_key") == key) & (col("window_end") == window_end)
        )
        files = [
            f"{self.data.path}/{row.file}" for row in entries.select("file").collect()
        ]
        if not files:
            raise KeyError(f"no object for {key!r} ends at {window_end}")
        readings = self.spark.read.parquet(*files)
        return readings.where(
            (col(self.layout.key) == key) & (col("window_end") == window_end)
        ).select(*ARCHIVE_COLUMNS)

    def verify(self) -> DataFrame:
        """Compare recomputed checksums with the manifest, returning file, status, objects, expected_md5, actual_md5."""
        expected = (
            self.manifest.read()
            .groupBy("file", col("md5").alias("expected_md5"))
            .count()
        )
        actual = streamed_checksums(self.spark, self.data.folders(), _FILE_DEPTH)
        actual = actual.withColumnRenamed("md5", "actual_md5")
        status = names.checksum_status(
            col("expected_md5"), col("actual_md5"), col("count").isNotNull()
        )
        return expected.join(actual, "file", "full").select(
            "file",
            status.alias("status"),
            coalesce("count", lit(0)).alias("objects"),
            "expected_md5",
            "actual_md5",
        )

    def _tasks_for(self, row_count: int) -> int:
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, row_count // _SMALL_FILE_ROWS
        )
        return max(1, parallelism, math.ceil(row_count / _LARGE_FILE_ROWS))

    def _describe(
        self, batch_id: int, checksum_func: Callable[..., DataFrame]
    ) -> DataFrame:
        folder = self.data.batch_path(batch_id)
        objects = (
            self.spark.read.schema(self.data.schema)
            .parquet(folder)
            .withColumn("file", relative_file_path(_FILE_DEPTH))
            .groupBy(
                col(self.layout.key).alias("object_key"),
                "window_end",
                "file",
                *self.layout.scope,
            )
            .agg(
                count("*").alias("row_count"),
                F.min("ecg_signal").alias("min_signal"),
                F.max("ecg_signal").alias("max_signal"),
            )
            .withColumn(
                "object_name", self.layout.object_name("object_key", "window_end")
            )
        )
        if not self.layout.protected:
            return objects
        return objects.join(
            checksum_func(self.spark, [folder], _FILE_DEPTH), "file"
        ).withColumns(
            {
                "sidecar_name": names.sidecar_name(),
                "tags": names.object_tags(
                    "object_key", "window_end", names.SIGNAL_TAG
                ).cast(TAGS_TYPE),
                "sidecar_tags": names.object_tags(
                    "object_key", "window_end", names.CHECKSUM_TAG
                ).cast(TAGS_TYPE),
            }
        )
