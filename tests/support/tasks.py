"""Helpers for inspecting Spark task parallelism."""

from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.comparing import rows_of
from tests.support.records import arrow_table
from wardbeat.schemas import TABLE_SCHEMAS
from wardbeat.sources.tables import table_path


def write_splittable(data_dir: Path, name: str, rows: Iterable[Sequence]) -> str:
    """Write an input table with small row groups and return its data directory."""
    pq.write_table(
        arrow_table(rows, TABLE_SCHEMAS[name]),
        table_path(str(data_dir), name),
        row_group_size=250,
    )
    return str(data_dir)


def collect_with_task_counts(
    spark: SparkSession, query: Callable[[], DataFrame]
) -> tuple[list[tuple], list[int]]:
    """Run a query and return its rows and the task count of each executed stage, ordered by stage ID."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        rows = rows_of(query())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = filter(None, map(tracker.getStageInfo, sorted(stage_ids)))
    return rows, [stage.numTasks for stage in stages if stage.numCompletedTasks]


def rows_per_file(folder: str, pattern: str) -> list[int]:
    """Return the row count of each Parquet file under `folder` that matches the glob pattern."""
    return [pq.read_metadata(file).num_rows for file in Path(folder).rglob(pattern)]
