"""Recovery drills that stop or crash a job and show that it resumes without data loss or duplicates."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardbeat.functions.times import parse_time_ms, utc_ms
from wardbeat.maintenance.lake_loading import GatewayLake
from wardbeat.plans.inputs import room_messages, room_topics
from wardbeat.schemas import ICU_TOPIC
from wardbeat.sources.replay import replay_at
from wardbeat.sources.tables import read_table
from wardbeat.storage import materialize, resolve_output_folder, next_run_folder
from wardbeat.streaming.alerting import alert_log, start_alerting
from wardbeat.streaming.archiving import start_archiving, window_archive
from wardbeat.streaming.ingest import start_ingest
from wardbeat.streaming.runner import JobFailedError, StreamingJob
from wardbeat.streaming.validating import resume_validation

STOP_AT = "2024-03-08 06:00:05"

_CRASH_MESSAGE = "drill: stopping after the write and before its commit"


def _replay_split_at(
    spark: SparkSession, data_dir: str, output: str, stop_at: str
) -> Iterator[DataFrame]:
    messages = room_topics(spark, data_dir).read([ICU_TOPIC])
    return replay_at(messages, "broker_ts", f"{output}/replay", [utc_ms(stop_at)])


def _run_no(restart_batch_id: int) -> Column:
    return when(col("batch_id") < restart_batch_id, 1).otherwise(2).alias("run_no")


def _simulate_crash(_objects: DataFrame) -> None:
    raise InterruptedError(_CRASH_MESSAGE)


def alert_job_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_at: str = STOP_AT,
) -> DataFrame:
    """Stop the alert job at `stop_at`, resume it, and return each alert with the run that published it.

    Open window state is restored. Readings for windows closed by the first run are dropped and reported by the job.
    """
    output = resolve_output_folder(spark, output, "alert-restart")
    alerts = alert_log(spark, output)
    first_batch_ids = []
    for messages in _replay_split_at(spark, data_dir, output, stop_at):
        first_batch_ids.append(alerts.next_batch_id())
        with StreamingJob(spark, output) as job:
            start_alerting(job, start_ingest(job, messages))
    run_no = _run_no(first_batch_ids[-1])
    return alerts.read().select(
        "monitor_id", "start_ms", "end_ms", "patient_id", "max_ecg_signal", run_no
    )


def archive_job_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_at: str = STOP_AT,
) -> DataFrame:
    """Crash the patient archive job between write and commit, resume it, verify it, and count rows per object."""
    output = resolve_output_folder(spark, output, "archive-restart")
    archive = window_archive(spark, output)
    replay_steps = _replay_split_at(spark, data_dir, output, stop_at)
    try:
        with StreamingJob(spark, output) as job:
            start_archiving(
                job, start_ingest(job, next(replay_steps)), on_archived=_simulate_crash
            )
    except JobFailedError as error:
        if _CRASH_MESSAGE not in str(error.__cause__):
            raise
    run_no = _run_no(archive.data.next_batch_id())

    with StreamingJob(spark, output) as job:
        start_archiving(job, start_ingest(job, next(replay_steps)))
    if failed_check := archive.verify().where(col("status") != "OK").first():
        raise RuntimeError(
            f"after the restart, {failed_check.file} is {failed_check.status}"
        )
    objects = (
        archive.readings()
        .groupBy("object_name", "patient_id", "window_end", "batch_id")
        .count()
    )
    return objects.select(
        "object_name",
        "patient_id",
        "window_end",
        col("count").alias("row_count"),
        run_no,
    )


def object_store_lake_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_load_from: str = "2024-03-04 12:00:00",
) -> DataFrame:
    """Load gateway readings in two batches, crash the second, and return a new reader's snapshot at each stage."""
    path = f"{next_run_folder(spark, output, 'lake-load')}/lake"
    readings = read_table(spark, data_dir, "gateway_readings")
    is_before_cutoff = (parse_time_ms("created") < utc_ms(second_load_from)).eqNullSafe(
        True
    )
    first_batch = readings.where(is_before_cutoff)
    second_batch = readings.where(~is_before_cutoff)

    def take_snapshot(stage: str) -> DataFrame:
        return materialize(
            GatewayLake(spark, path).days().select(lit(stage).alias("stage"), "*")
        )

    writer = GatewayLake(spark, path)
    writer.load(first_batch, 1)
    snapshots = take_snapshot("first")
    writer.stage(second_batch, 2)
    snapshots = snapshots.union(take_snapshot("crashed"))

    restarted_writer = GatewayLake(spark, path)
    restarted_writer.load(second_batch, 2)
    snapshots = snapshots.union(take_snapshot("recovered"))
    restarted_writer.load(first_batch, 1)
    restarted_writer.load(second_batch, 2)
    return snapshots.union(take_snapshot("repeated"))


def validation_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume the validator from its consumer group's committed offsets, and report what it read per partition."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return resume_validation(
        room_messages(spark, data_dir),
        commits,
        resolve_output_folder(spark, output, "validation-resume"),
    )
