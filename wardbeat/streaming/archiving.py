"""Archiving stage: buffer readings until their window closes, then write the window as one object."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, struct, xxhash64

from wardbeat.functions.times import format_stamp, utc_day, window_number
from wardbeat.maintenance.export import upload_readings
from wardbeat.schemas import ARCHIVE_COLUMNS, PARTITION_COLUMNS
from wardbeat.settings import DEFAULT_SETTINGS, WardSettings
from wardbeat.sources.archive import BY_PATIENT, TAGS_TYPE, ArchiveLayout, WindowArchive
from wardbeat.sources.batch_tables import BatchTable
from wardbeat.storage import cached, make_folder
from wardbeat.streaming.event_time import (
    event_window,
    with_watermark,
    with_window_bounds,
)
from wardbeat.streaming.runner import StreamingJob

log = logging.getLogger(__name__)

# Open windows are buffered in chunks, one per partition and offset range. This bounds the size of a state row even
# if a stuck device clock puts a day's readings into one minute.
OFFSETS_PER_CHUNK = 1 << 16


def window_archive(
    spark: SparkSession, output: str, layout: ArchiveLayout = BY_PATIENT
) -> WindowArchive:
    """Return the window archive under `output`."""
    return WindowArchive(spark, f"{output}/{_stage_name(layout)}", layout)


def uploaded_objects(
    spark: SparkSession, output: str, layout: ArchiveLayout = BY_PATIENT
) -> BatchTable:
    """Return the table of uploaded objects under `output`, with their tags, which not every object store retains."""
    return BatchTable(
        spark,
        f"{output}/{_stage_name(layout)}/uploads",
        f"object_name string, tags {TAGS_TYPE}",
    )


def with_object_columns(readings: DataFrame) -> DataFrame:
    """Derive the archive's window_end and archive_day from end_ms and start_ms, and rename created to timestamp."""
    object_columns = {
        "window_end": format_stamp("end_ms"),
        "archive_day": utc_day("start_ms"),
    }
    return readings.withColumns(object_columns).withColumnRenamed(
        "created", "timestamp"
    )


def closed_windows(
    readings: DataFrame, key: str, settings: WardSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group `readings` into chunks per key and window, emitting all of a window's chunks in the batch that closes it."""
    reading = struct(*[name for name in ARCHIVE_COLUMNS if name != key])
    chunk_id = xxhash64(
        *PARTITION_COLUMNS, window_number("msg_offset", OFFSETS_PER_CHUNK)
    ).alias("chunk")
    chunks = (
        with_watermark(
            readings.withColumnRenamed("created", "timestamp"), settings.lateness_ms
        )
        .groupBy(event_window(settings.archive_window_ms), key, chunk_id)
        .agg(collect_list(reading).alias("readings"))
    )
    return with_object_columns(with_window_bounds(chunks)).select(
        key, "window_end", "archive_day", "readings"
    )


def start_archiving(
    job: StreamingJob,
    readings: DataFrame,
    settings: WardSettings = DEFAULT_SETTINGS,
    layout: ArchiveLayout = BY_PATIENT,
    on_archived: Callable[[DataFrame], None] | None = None,
    bucket: str | None = None,
) -> None:
    """Start archiving a stream of readings.

    If `bucket` is set, it is created if missing and each batch also uploads its objects there as individual files.
    `on_archived` is called last with the batch's manifest rows, before the batch is committed.
    """
    archive = window_archive(job.spark, job.output, layout)
    uploads = uploaded_objects(job.spark, job.output, layout)
    if bucket:
        make_folder(job.spark, bucket)

    def write_batch(chunks: DataFrame, batch_id: int) -> None:
        with cached(chunks):
            row_count = archive.write(chunks.select("*", inline("readings")), batch_id)
        if not row_count:
            return
        if bucket and not uploads.has(batch_id):
            uploaded = upload_readings(
                archive.data.read_batch(batch_id), layout, bucket
            )
            uploads.write(
                uploaded.withColumn("tags", col("tags").cast(TAGS_TYPE)), batch_id
            )
        log.info(
            "archived %d readings, listed in %s",
            row_count,
            archive.manifest.batch_path(batch_id),
        )
        if on_archived:
            on_archived(archive.manifest.read_batch(batch_id))

    job.start(
        _stage_name(layout),
        closed_windows(readings, layout.key, settings).writeStream.foreachBatch(
            write_batch
        ),
    )


def emit_names(objects: DataFrame, emit: Callable[[str], None] = log.info) -> None:
    """Call `emit` with each object name, fetching one partition at a time. Use as an `on_archived` callback."""
    for (name,) in objects.select("object_name").toLocalIterator():
        emit(name)


def _stage_name(layout: ArchiveLayout) -> str:
    return f"archive_by_{layout.key}"
