"""Validate, query, compact and migrate the archive bucket."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardbeat.maintenance import catalog
from wardbeat.maintenance.compaction import CompactedArchive
from wardbeat.maintenance.migration import migrate_flat_files
from wardbeat.operators import bucket_checks
from wardbeat.sources.bucket import read_archive_objects
from wardbeat.sources.tables import read_table
from wardbeat.storage import materialize, resolve_output_folder, next_run_folder, store
from wardbeat.streaming.bucket_loading import BucketLoader
from wardbeat.streaming.runner import StreamingJob


def lake_sql_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Register the bucket's readings as a catalog table, and query it with SQL for daily per-patient summaries.

    The table is dropped from the catalog afterwards unless `table` is given.
    """
    table_name = table or f"ecg_lake_{uuid4().hex}"
    catalog.register_lake(
        read_archive_objects(spark, data_dir),
        next_run_folder(spark, output, "sql-lake"),
        table_name,
    )
    summary = materialize(catalog.patient_days(spark, table_name))
    if not table:
        catalog.unregister_lake(spark, table_name)
    return summary


def checksum_verify_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Verify each archived file's checksum against its sidecar, and report it as OK, CHANGED, MISSING or NEW."""
    report = bucket_checks.verify_checksums(
        read_table(spark, data_dir, "archive_objects")
    )
    return store(report, f"{next_run_folder(spark, output, 'verification')}/report")


def archive_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a bucket manifest with each object's kind, key, minute, size, checksum line and tag validity."""
    manifest = bucket_checks.manifest(read_table(spark, data_dir, "archive_objects"))
    return store(manifest, f"{next_run_folder(spark, output, 'bucket')}/manifest")


def sidecar_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing sidecars for archived files, restoring misplaced sidecars unchanged."""
    sidecars = materialize(
        bucket_checks.missing_sidecars(read_table(spark, data_dir, "archive_objects"))
    )
    store(
        bucket_checks.as_sidecar_objects(sidecars),
        f"{next_run_folder(spark, output, 'sidecars')}/objects",
    )
    return sidecars


def archive_content_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archived file contains only readings for the key and minute in its file name."""
    return bucket_checks.audit_contents(read_archive_objects(spark, data_dir))


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between consecutive files of a recording, and missing files indicated by orphaned sidecars."""
    return bucket_checks.missing_windows(read_table(spark, data_dir, "archive_objects"))


def archive_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the verified per-minute files into a few daily files, and return their readings."""
    archive = CompactedArchive(
        spark, resolve_output_folder(spark, output, "compaction")
    )
    archive.compact(read_archive_objects(spark, data_dir))
    return archive.readings()


def archive_layout_migration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the flat per-monitor files to the per-patient layout, merging with existing per-minute files."""
    return migrate_flat_files(
        read_archive_objects(spark, data_dir),
        next_run_folder(spark, output, "migration"),
    )
