"""Data lake maintenance, data quality checks, and reports on rooms, monitors and patients."""

from pyspark.sql import DataFrame, SparkSession

from wardbeat.functions.times import utc_ms
from wardbeat.maintenance import lake_merge
from wardbeat.maintenance.deduplication import deduplicate_lake
from wardbeat.maintenance.erasure import erase_patient
from wardbeat.maintenance.export import export_trace
from wardbeat.maintenance.retention import apply_retention
from wardbeat.operators import assignments, coverage, lake_quality
from wardbeat.plans.inputs import lake_readings, lake_rows, sent_alerts, topic_readings
from wardbeat.sources.bucket import read_archive_objects
from wardbeat.sources.tables import read_table
from wardbeat.storage import resolve_output_folder, next_run_folder, store


def lake_backfill_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lake partitioned by day and merge late and corrected gateway readings into it."""
    output = resolve_output_folder(spark, output, "lake-merge")
    lake_merge.import_lake(lake_rows(spark, data_dir), output)
    counts = lake_merge.merge_gateway_readings(
        read_table(spark, data_dir, "gateway_readings"), output
    )
    return lake_merge.describe_merge(counts, output)


def lake_deduplicate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the lake, and count the timestamps that still have conflicting readings."""
    return deduplicate_lake(
        lake_rows(spark, data_dir), next_run_folder(spark, output, "deduplication")
    )


def lake_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: str = "2024-03-05",
) -> DataFrame:
    """Write a copy of the lake with uneventful minutes before `cut_off` downsampled to summaries."""
    return apply_retention(
        lake_rows(spark, data_dir),
        utc_ms(cut_off),
        next_run_folder(spark, output, "retention"),
    )


def patient_erasure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patient_id: str = "P0000077",
) -> DataFrame:
    """Write copies of the lake, alert table and bucket without one patient's data, and report what was removed."""
    alerts = sent_alerts(spark, data_dir).drop("broker_ts")
    output = next_run_folder(spark, output, "erasure")
    return erase_patient(
        patient_id,
        lake_rows(spark, data_dir),
        alerts,
        read_archive_objects(spark, data_dir),
        output,
    )


def patient_range_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patient_id: str = "P0000077",
    since: str = "2024-03-02",
    until: str = "2024-03-06",
) -> DataFrame:
    """Export one patient's ECG trace for a time range as numbered samples in checksummed files."""
    output = next_run_folder(spark, output, "export")
    return export_trace(
        lake_rows(spark, data_dir), patient_id, utc_ms(since), utc_ms(until), output
    )


def topic_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic readings that are missing from the lake, per monitor and minute."""
    return lake_quality.reconcile(
        topic_readings(spark, data_dir), lake_readings(spark, data_dir)
    )


def lake_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, invalid and duplicate values per monitor."""
    return lake_quality.quality_profile(lake_rows(spark, data_dir))


def sampling_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monitor's hourly reading count with its declared sampling rate."""
    return lake_quality.sampling_report(lake_readings(spark, data_dir))


def room_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active patients and monitors per room and hour, with the peak per-minute load."""
    return assignments.hourly_room_census(lake_rows(spark, data_dir))


def monitor_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of patient-to-monitor assignments as validity intervals."""
    return assignments.assignment_history(lake_rows(spark, data_dir))


def patient_monitor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients reported by two monitors at once, a sign of readings attributed to the wrong patient."""
    return assignments.monitor_conflicts(lake_rows(spark, data_dir))


def shared_monitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients transitively linked by shared monitors, to scope a mix-up or an equipment-borne infection."""
    return assignments.group_linked_patients(lake_rows(spark, data_dir))


def monitored_coverage_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each room's distinct patients and patient-minutes over a trailing week from stored daily sketches."""
    sketches = coverage.daily_sketches(lake_rows(spark, data_dir))
    return coverage.weekly_coverage(
        store(sketches, f"{next_run_folder(spark, output, 'coverage')}/sketches")
    )
