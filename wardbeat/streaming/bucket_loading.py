"""Stream files from a bucket and load each into the data lake once its checksum is verified against a sidecar."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, md5, pmod, struct, when

from wardbeat.functions import object_names as names
from wardbeat.functions.columns import sum_or_zero
from wardbeat.functions.signals import is_finite
from wardbeat.functions.times import HOUR_MS, window_number
from wardbeat.operators.bucket_checks import data_name
from wardbeat.operators.parquet_objects import is_broken, is_reading, unpack_objects
from wardbeat.schemas import ARCHIVE_SCHEMA
from wardbeat.sources.batch_tables import BatchTable, VersionedTable
from wardbeat.storage import cached
from wardbeat.streaming.runner import StreamingJob

# One row per object name and checksum: the batch in which the file arrived, whether a sidecar has that checksum, and
# the batch that unpacked it.
_INDEX_SCHEMA = "object_name string, md5 string, arrived_in bigint, vouched boolean, opened_in bigint, slot int"
_INDEX_PARTITION_MS = 6 * HOUR_MS
_INDEX_PARTITIONS = 4096
_FALLBACK_PARTITIONS = 16


def _index_partition() -> Column:
    """Derive the index partition from the timestamp in the object name, falling back to a hash of the name.

    This limits a batch's lookups to a few hours of index entries.
    """
    time_bucket = pmod(
        window_number(names.parse_object_window()["end_ms"], _INDEX_PARTITION_MS),
        _INDEX_PARTITIONS,
    )
    return coalesce(
        time_bucket,
        _INDEX_PARTITIONS + pmod(F.hash("object_name"), _FALLBACK_PARTITIONS),
    ).cast("int")


def _merge_index_entries(entries: DataFrame, batch_id: int) -> DataFrame:
    """Merge index entries and assign the first verified file of each unprocessed object name to this batch."""
    merged = entries.repartition("object_name").groupBy("object_name", "md5", "slot")
    merged = merged.agg(
        F.min("arrived_in").alias("arrived_in"),
        F.max("vouched").alias("vouched"),
        F.min("opened_in").alias("opened_in"),
    )
    opened_in = coalesce(
        "opened_in", when(col("vouched") & col("arrived_in").isNotNull(), batch_id)
    )
    candidate = when(opened_in.isNotNull(), struct(opened_in, "arrived_in", "md5"))
    first_verified = F.min(candidate).over(Window.partitionBy("object_name"))
    resolved = merged.withColumns({"winner": first_verified, "opened_in": opened_in})
    return resolved.where(col("winner").isNull() | (col("winner.md5") == col("md5")))


class BucketLoader:
    """Loads verified files into the lake table, with a ledger of processed files, a name index and pending files.

    Pending files are stored in the `parked` table rather than in join state, because they are large and some never
    get a sidecar. A batch of pending files is reread only when one of them is verified.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.lake = BatchTable(
            spark, f"{output}/lake", f"object_name string, {ARCHIVE_SCHEMA}"
        )
        self.ledger = BatchTable(
            spark, f"{output}/ledger", "object_name string, loaded boolean"
        )
        self.index = VersionedTable(spark, f"{output}/index", _INDEX_SCHEMA, ["slot"])
        self.parked = BatchTable(
            spark,
            f"{output}/parked",
            "object_name string, md5 string, object_bytes binary",
        )

    def start(self, job: StreamingJob, objects: DataFrame) -> None:
        """Start loading a stream of objects. A file and its sidecar may arrive in any order and in different batches."""
        is_data_file = names.is_data_object()
        incoming = objects.select(
            data_name().alias("object_name"),
            when(is_data_file, md5("object_bytes"))
            .otherwise(names.sidecar_digest())
            .alias("md5"),
            when(is_data_file, col("object_bytes")).alias("object_bytes"),
            is_data_file.alias("is_file"),
        )
        job.start(
            "bucket_load",
            incoming.dropna(subset=["object_name", "md5"]).writeStream.foreachBatch(
                self._load
            ),
        )

    def summary(self) -> DataFrame:
        """Return the row count and the sum of finite signal values in the lake table for each loaded object."""
        stats = self.lake.read().groupBy("object_name")
        stats = stats.agg(
            count("*").alias("row_count"),
            sum_or_zero(when(is_finite(), col("ecg_signal"))).alias("signal_sum"),
        )
        return (
            self.ledger.read()
            .where("loaded")
            .select("object_name")
            .join(stats, "object_name", "left")
            .fillna(0)
        )

    def _confirmed_files(
        self, new_files: DataFrame, ready_entries: DataFrame
    ) -> DataFrame:
        """Return the new and pending files that match `ready_entries`, deduplicated by object name."""
        batch_ids = [
            batch_id
            for (batch_id,) in ready_entries.select("arrived_in").distinct().collect()
        ]
        pending_files = self.parked.read_folders(
            list(map(self.parked.batch_path, filter(self.parked.has, batch_ids)))
        )
        verified = new_files.union(pending_files.drop("batch_id")).join(
            ready_entries, ["object_name", "md5"], "left_semi"
        )
        # Set the partition count explicitly, because unpacking small files costs more than their size suggests.
        num_partitions = int(
            new_files.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return verified.repartition(num_partitions, "object_name").dropDuplicates(
            ["object_name"]
        )

    def _load(self, incoming: DataFrame, batch_id: int) -> None:
        is_data_file = col("is_file")
        with cached(incoming):
            index_columns = {
                "arrived_in": when(is_data_file, batch_id),
                "vouched": ~is_data_file,
                "slot": _index_partition(),
            }
            entries = incoming.withColumns(index_columns).select(
                "object_name", "md5", *index_columns
            )
            self.index.upsert(
                entries,
                batch_id,
                lambda combined: _merge_index_entries(combined, batch_id),
            )
            index = self.index.read_batch(batch_id)
            new_files = incoming.where(is_data_file).drop("is_file")

            ready_entries = index.where(col("opened_in") == batch_id)
            with cached(
                unpack_objects(self._confirmed_files(new_files, ready_entries))
            ) as unpacked:
                self.lake.write(unpacked.where(is_reading()), batch_id)
                self.ledger.write(
                    unpacked.select(
                        "object_name", (~is_broken()).alias("loaded")
                    ).distinct(),
                    batch_id,
                )
            pending_entries = index.where(
                (col("arrived_in") == batch_id) & col("opened_in").isNull()
            )
            self.parked.write(
                new_files.join(pending_entries, ["object_name", "md5"], "left_semi"),
                batch_id,
            )
