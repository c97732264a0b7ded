"""Export data for external tools: a patient's trace in time order, or an archive as individual files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from wardbeat.functions.columns import ColumnOrName
from wardbeat.functions.object_names import to_path_safe_key, sidecar_name
from wardbeat.operators.bucket_checks import as_patient_objects
from wardbeat.operators.joins import lookup_join
from wardbeat.operators.parquet_objects import pack_objects
from wardbeat.operators.readings import usable_readings
from wardbeat.sources.archive import ArchiveLayout, WindowArchive
from wardbeat.sources.bucket import list_bucket, null_tags, upload
from wardbeat.sources.checksums import MAX_ROWS_PER_FILE, file_checksums
from wardbeat.storage import make_folder, materialize, store

_SAMPLE_COLUMNS = ("event_ms", "monitor_id", "lead", "ecg_signal", "sampling_rate")


def number_rows(rows: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add 1-based row numbers in the given order, avoiding a single-partition sort.

    Rows are numbered within each range partition, then offset by the row counts of the preceding partitions. The input
    partition ID is the last sort key, so even identical rows can be spread across partitions.
    """
    sorted_df = rows.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    sorted_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = {
        partition_id: stats
        for partition_id, *stats in sorted_df.groupBy("_range")
        .agg(F.min("_id"), F.count("*"))
        .collect()
    }
    offsets, next_row_number = [], 1
    for partition_id in range(max(partition_stats, default=0) + 1):
        first_id, count = partition_stats.get(partition_id, (0, 0))
        offsets.append(next_row_number - first_id)
        next_row_number += count
    return sorted_df.select(
        (col("_id") + lit(offsets)[col("_range")]).alias(name), *rows.columns
    )


def export_trace(
    lake: DataFrame, patient_id: str, start_ms: int, end_ms: int, output: str
) -> DataFrame:
    """Write the patient's readings in [start_ms, end_ms) to `samples`, with `checksums`, and return the stored rows.

    Both the file names and the rows within each file are ordered by sample_no.
    """
    readings = usable_readings(
        lake.where(col("patient_id") == patient_id), "patient_id"
    )
    samples = readings.where(
        (col("event_ms") >= start_ms) & (col("event_ms") < end_ms)
    ).select(*_SAMPLE_COLUMNS)
    # A range sort reads its input twice, so materialize the patient's rows to avoid rescanning the lake.
    numbered = number_rows(
        materialize(samples),
        [asc_nulls_last(name) for name in _SAMPLE_COLUMNS],
        "sample_no",
    )
    exported = store(
        numbered.orderBy("sample_no"),
        f"{output}/samples",
        rows_per_file=MAX_ROWS_PER_FILE,
    )
    store(
        file_checksums(lake.sparkSession, [f"{output}/samples"]), f"{output}/checksums"
    )
    return exported


def file_path(layout: ArchiveLayout, key: ColumnOrName) -> Column:
    """Return an object's path in the bucket: its object name, with the key replaced if it isn't path-safe."""
    return layout.object_name(to_path_safe_key(key), "window_end")


def upload_readings(
    readings: DataFrame, layout: ArchiveLayout, bucket: str
) -> DataFrame:
    """Return a lazy DataFrame that packs readings into one file per object and uploads each before its sidecar."""
    readings = readings.withColumn("object_key", to_path_safe_key(layout.key))
    if layout.protected:
        return upload(as_patient_objects(readings), bucket)
    name = layout.object_name("object_key", "window_end").alias("object_name")
    return upload(
        pack_objects(readings, "window_end", "object_key").select(
            name, "object_bytes", null_tags()
        ),
        bucket,
    )


def export_archive(archive: WindowArchive, bucket: str, day: date | None = None) -> int:
    """Upload archive objects missing from the bucket, optionally for a single day, and return the number of new files.

    Intended for consumers that fetch `<patient>/<patient>_<end>.parquet` and its `.md5` by name. A key that isn't
    path-safe is replaced by its digest in names and tags, but not in the readings.
    """
    layout, spark = archive.layout, archive.spark
    make_folder(spark, bucket)
    path = file_path(layout, "object_key")
    missing = archive.objects().withColumn(
        "object_name", sidecar_name(path) if layout.protected else path
    )
    missing = missing.join(list_bucket(spark, bucket), "object_name", "left_anti")
    missing_keys = missing.select(col("object_key").alias(layout.key), "window_end")
    readings = (
        archive.readings().where(col("archive_day") == day)
        if day
        else archive.readings()
    )
    uploaded = upload_readings(
        lookup_join(readings, missing_keys, missing_keys.columns, "left_semi"),
        layout,
        bucket,
    )
    return uploaded.where("is_new").count()
