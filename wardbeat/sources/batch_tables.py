"""Batch-oriented Parquet tables with idempotent writes that are safe on object stores.

Each write attempt goes directly to a new directory, `batch=<n>-<random>`, and is committed by a small marker file,
`_commits/<n>`, that points to it. Commits are atomic and need no directory renames. A batch that Spark replays after
a crash is detected by its commit marker, and committed data is never overwritten.
"""

import json
from collections import Counter, deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, spark_partition_id
from pyspark.sql.types import StructType

from wardbeat import storage
from wardbeat.functions.columns import ColumnOrName
from wardbeat.functions.times import DAY_MS, window_number

DAY_BUCKETS = 1024

_FOLDER_PREFIX = "batch="

# With FileOutputCommitter v2, each task moves its own files into place, whereas v1 renames whole directories.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "compression": "snappy",
}


def day_bucket(epoch_ms: ColumnOrName) -> Column:
    """Return the epoch day modulo `DAY_BUCKETS`, which bounds the partition count even for invalid timestamps."""
    return pmod(window_number(epoch_ms, DAY_MS), lit(DAY_BUCKETS)).cast("int")


@dataclass(frozen=True)
class BatchTable:
    """An append-only, single-writer table.

    Empty batches are discarded unless `keeps_empty` is set, which commits them to record that a run completed.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    rows_per_file: int = 0
    keeps_empty: bool = False

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return storage.exists(self.spark, self.marker_path(batch_id))

    def marker_path(self, batch_id: int) -> str:
        """Return the path of a batch's commit marker."""
        return f"{self.path}/_commits/{batch_id}"

    def batch_path(self, batch_id: int) -> str:
        """Return the data directory of a committed batch."""
        return f"{self.path}/{self._marker(batch_id)['folder']}"

    def note(self, batch_id: int) -> Any:
        """Return the metadata stored in a batch's commit marker, or None if the batch is not committed."""
        return self._marker(batch_id)["note"] if self.has(batch_id) else None

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name)
            for name in storage.list_names(self.spark, f"{self.path}/_commits")
            if name.isdigit()
        )

    def next_batch_id(self) -> int:
        """Return the latest committed batch ID plus one, or 0 for a new table."""
        return max(self.batch_ids(), default=-1) + 1

    def folders(self) -> list[str]:
        """List the committed batch directories. A marker is read only if a crash left multiple write attempts."""
        committed_ids = set(self.batch_ids())
        names = [
            name
            for name in storage.list_names(self.spark, self.path)
            if name.startswith(_FOLDER_PREFIX)
        ]
        batch_id_by_folder = {
            name: int(name.removeprefix(_FOLDER_PREFIX).partition("-")[0])
            for name in names
        }
        attempt_counts = Counter(batch_id_by_folder.values())
        return [
            f"{self.path}/{name}"
            for name, batch_id in batch_id_by_folder.items()
            if batch_id in committed_ids
            and (
                attempt_counts[batch_id] == 1
                or self._marker(batch_id)["folder"] == name
            )
        ]

    def stage(self, df: DataFrame, batch_id: int) -> "Attempt":
        """Write a batch's data files without committing them."""
        attempt = Attempt(self, batch_id)
        writer = df.select(*self._columns).write.options(
            **_WRITE_OPTIONS, maxRecordsPerFile=self.rows_per_file
        )
        try:
            writer.parquet(attempt.path, partitionBy=list(self.partition_by))
        except Exception:
            attempt.discard()
            raise
        return attempt

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write and commit a batch idempotently, and return whether it exists afterwards."""
        if self._is_repeat(df, batch_id):
            return True
        attempt = self.stage(df, batch_id)
        if not self.keeps_empty and attempt.is_empty():
            attempt.discard()
            return False
        attempt.commit()
        return True

    def read(self) -> DataFrame:
        """Read all committed rows, adding a `batch_id` column."""
        return self.read_folders(self.folders())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self.read_folders(
            [self.batch_path(batch_id)] if self.has(batch_id) else []
        ).drop("batch_id")

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given table directories, adding a `batch_id` column."""
        if not folders:
            return storage.empty_table(self.spark, f"{self.schema}, batch_id bigint")
        df = (
            self.spark.read.schema(f"{self.schema}, batch string")
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.selectExpr(
            *self._columns, "bigint(substring_index(batch, '-', 1)) AS batch_id"
        )

    @property
    def _columns(self) -> list[str]:
        return [f"`{name}`" for name in StructType.fromDDL(self.schema).names]

    def _marker(self, batch_id: int) -> dict[str, Any]:
        return json.loads(storage.read_text(self.spark, self.marker_path(batch_id)))

    def _is_repeat(self, df: DataFrame, batch_id: int) -> bool:
        """Detect a replayed batch and evaluate it, as stateful streams require. Raise on a row count mismatch."""
        if not self.has(batch_id):
            return False
        replay_count = df.count()
        stored_count = self.read_batch(batch_id).count()
        if replay_count != stored_count:
            raise RuntimeError(
                f"{self.batch_path(batch_id)} holds {stored_count} rows, but its repeat has {replay_count}"
            )
        return True


class Attempt:
    """A single write attempt for a batch, invisible to readers until it is committed."""

    def __init__(self, table: BatchTable, batch_id: int) -> None:
        self._table, self._batch_id = table, batch_id
        self._made = [
            storage.new_temp_path(
                table.spark, table.path, f"{_FOLDER_PREFIX}{batch_id}"
            )
        ]
        self.path = self._made[0].path
        self.name = self.path.rpartition("/")[2]

    def rows(self) -> DataFrame:
        """Read the rows written by this attempt."""
        return self._table.read_folders([self.path]).drop("batch_id")

    def parts(self) -> list[str]:
        """List the names of the data files or partition directories written by this attempt."""
        return [
            name
            for name in storage.list_names(self._table.spark, self.path)
            if not name.startswith(("_", "."))
        ]

    def is_empty(self) -> bool:
        """Return whether no rows were written. Only the first task writes a file when it has no rows."""
        return (
            all(name.startswith("part-00000-") for name in self.parts())
            and self.rows().isEmpty()
        )

    def commit(self, metadata: Any = None) -> None:
        """Commit the batch, storing small, JSON-serializable `metadata` in its marker."""
        marker = json.dumps({"folder": self.name, "note": metadata})
        self._made.append(
            storage.publish_text(
                self._table.spark, self._table.marker_path(self._batch_id), marker
            )
        )

    def discard(self) -> None:
        """Delete everything this attempt created, starting with its commit marker."""
        for created_path in reversed(self._made):
            created_path.discard()


@dataclass(frozen=True)
class VersionedTable(BatchTable):
    """A table with one partition column, where each batch supersedes only the partitions it writes.

    Each commit marker lists the current version of every partition, so lookup cost does not grow with table history.
    Each partition is salted into up to `lanes` parts for parallel writes, and Spark splits any that are still large.
    """

    lanes: int = 1

    def current(
        self, partitions: Collection[object] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest version of `partitions` (default: all), optionally as of the start of batch `before`."""
        versions = self._versions(self.next_batch_id() if before is None else before)
        selected = (
            versions.keys()
            if partitions is None
            else versions.keys() & self._folder_names(partitions)
        )
        return self.read_folders(
            [f"{self.path}/{versions[name]}/{name}" for name in sorted(selected)]
        ).drop("batch_id")

    def upsert(
        self,
        updates_df: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame], DataFrame],
    ) -> list[object]:
        """Rewrite the partitions affected by `updates_df` and return their partition values.

        `merge` receives the union of their existing rows and the updates, and must return one row per key.
        """
        with storage.cached(updates_df):
            partitions = self.partitions_of(updates_df)
            existing_df = self.current(partitions, before=batch_id)
            self.write(
                merge(existing_df.unionByName(updates_df, allowMissingColumns=True)),
                batch_id,
                partitions,
            )
        return partitions

    def write(
        self, df: DataFrame, batch_id: int, partitions: Collection[object] = ()
    ) -> bool:
        """Commit new partition versions, rebalanced into few files. `partitions` are superseded even if empty."""
        salted_df = df.withColumn("_lane", spark_partition_id() % self.lanes)
        return self.write_unshuffled(
            salted_df.hint("rebalance", *self.partition_by, "_lane"),
            batch_id,
            partitions,
        )

    def write_unshuffled(
        self, df: DataFrame, batch_id: int, partitions: Collection[object] = ()
    ) -> bool:
        """Write without a shuffle, for rows already clustered by partition, such as the output of `current`."""
        if not self._is_repeat(df, batch_id):
            attempt = self.stage(df, batch_id)
            superseded = self._folder_names(partitions)
            retained = {
                name: folder
                for name, folder in self._versions(batch_id).items()
                if name not in superseded
            }
            attempt.commit(retained | dict.fromkeys(attempt.parts(), attempt.name))
        return True

    def partitions_of(self, df: DataFrame) -> list[object]:
        """Return the distinct partition values in `df`."""
        return [row[0] for row in df.select(*self.partition_by).distinct().collect()]

    def superseded_folders(self) -> list[str]:
        """List old partition versions for cleanup, excluding any that readers or a replay of the last batch need."""
        next_id = self.next_batch_id()
        versions = [
            *self._versions(next_id - 1).items(),
            *self._versions(next_id).items(),
        ]
        referenced = {f"{self.path}/{folder}/{name}" for name, folder in versions}
        existing = [
            f"{folder}/{name}"
            for folder in self.folders()
            for name in storage.list_names(self.spark, folder)
        ]
        return sorted(set(existing) - referenced)

    def _folder_names(self, partitions: Collection[object]) -> set[str]:
        return {f"{self.partition_by[0]}={value}" for value in partitions}

    def _versions(self, before: int) -> dict[str, str]:
        if self.has(before - 1):
            return self.note(before - 1)
        return (
            self.note(
                max(
                    (batch_id for batch_id in self.batch_ids() if batch_id < before),
                    default=-1,
                )
            )
            or {}
        )


class SnapshotStore:
    """State snapshots, made up of rows and metadata, that carry over from one micro-batch to the next.

    A replayed batch needs the previous snapshot, so each instance retains the last two snapshots it saved.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.table = BatchTable(spark, path, schema)
        self._saved: deque[Attempt] = deque()

    def save(self, df: DataFrame, batch_id: int, metadata: Any = None) -> DataFrame:
        """Save a batch's snapshot unless it already exists, and return the stored rows."""
        if not self.table.has(batch_id):
            self._saved.append(self.table.stage(df, batch_id))
            self._saved[-1].commit(metadata)
            if len(self._saved) > 2:
                self._saved.popleft().discard()
        return self.table.read_batch(batch_id)

    def before(self, batch_id: int | None = None) -> DataFrame:
        """Read the snapshot preceding `batch_id`, or the latest snapshot by default."""
        return self.table.read_batch(
            (self.table.next_batch_id() if batch_id is None else batch_id) - 1
        )
