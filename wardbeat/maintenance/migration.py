"""Migrate flat per-monitor files to the per-patient layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from wardbeat.functions import object_names as names
from wardbeat.functions.text import has_text
from wardbeat.functions.times import format_stamp, window_end
from wardbeat.operators.bucket_checks import as_patient_objects
from wardbeat.operators.parquet_objects import EMPTY_FILE, is_reading, unpack_objects
from wardbeat.operators.readings import with_event_time
from wardbeat.schemas import ARCHIVE_COLUMNS
from wardbeat.settings import ARCHIVE_WINDOW_MS
from wardbeat.storage import materialize, store

_TARGET_KEY = ("object_name", "object_key", "window_end")


def migrate_flat_files(objects: DataFrame, output: str) -> DataFrame:
    """Merge readings from flat files into one file per patient and minute, and return row counts per target file.

    Writes `objects` (the merged files with sidecars and tags, ready to overwrite the same object names in the bucket)
    and `quarantine`. A row present in both source and target keeps the larger of its two occurrence counts, which
    makes the migration idempotent.
    """
    rejection_reason = (
        when(~is_reading(), col("content"))
        .when(~has_text("patient_id"), "no_patient")
        .when(col("event_ms").isNull(), "bad_time")
    )
    flat_rows = with_event_time(
        unpack_objects(objects.where(~names.is_in_patient_folder())), "timestamp"
    )
    flat_rows = materialize(flat_rows.withColumn("reason", rejection_reason))
    store(
        flat_rows.where(col("reason") != EMPTY_FILE).drop("content", "event_ms"),
        f"{output}/quarantine",
    )

    window_stamp = format_stamp(window_end("event_ms", ARCHIVE_WINDOW_MS))
    source_rows = flat_rows.where(col("reason").isNull()).withColumns(
        {
            "object_name": names.nested_name("patient_id", window_stamp),
            "object_key": col("patient_id"),
            "window_end": window_stamp,
        }
    )
    targets = objects.join(source_rows.select(*_TARGET_KEY).distinct(), "object_name")
    existing_rows = unpack_objects(targets, "object_key", "window_end").where(
        is_reading()
    )
    combined = source_rows.select(
        *_TARGET_KEY, *ARCHIVE_COLUMNS, lit(True).alias("is_source")
    ).union(existing_rows.select(*_TARGET_KEY, *ARCHIVE_COLUMNS, lit(False)))
    row_counts = materialize(
        combined.groupBy(*_TARGET_KEY, *ARCHIVE_COLUMNS).agg(
            count_if("is_source").alias("source_rows"),
            count_if(~col("is_source")).alias("existing_rows"),
        )
    )
    merged = row_counts.withColumn("copies", greatest("source_rows", "existing_rows"))
    written = store(as_patient_objects(merged), f"{output}/objects")

    written_counts = (
        unpack_objects(written)
        .groupBy("object_name")
        .agg(count_if(is_reading()).alias("row_count"))
    )
    totals = [F.sum(name).alias(name) for name in ("source_rows", "existing_rows")]
    return (
        row_counts.groupBy("object_name")
        .agg(*totals)
        .join(written_counts, "object_name")
    )
