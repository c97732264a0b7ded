"""Remove duplicate readings caused by replays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    monotonically_increasing_id,
    when,
)

from wardbeat.functions.times import utc_day
from wardbeat.operators.readings import filter_timestamped_rows, with_event_time
from wardbeat.schemas import LAKE_COLUMNS
from wardbeat.storage import materialize, store
from wardbeat.task_sizes import small_tasks, estimate_task_count

# Rows that match on these columns are duplicates, regardless of their original timestamp format.
_DEDUP_KEY = ["event_ms", "monitor_id", "patient_id", "lead", "ecg_signal"]


def drop_duplicate_readings(lake: DataFrame) -> DataFrame:
    """Deduplicate readings. Rows with no monitor ID or event time can't be compared and are all kept.

    Those rows get a unique ID from their position in `lake`, so it should be a stored table that is read
    deterministically on task retries.
    """
    has_null_key = col("monitor_id").isNull() | col("event_ms").isNull()
    rows = with_event_time(lake).withColumn(
        "_apart", when(has_null_key, monotonically_increasing_id())
    )
    return rows.dropDuplicates([*_DEDUP_KEY, "_apart"]).select(*LAKE_COLUMNS)


def deduplicate_lake(lake: DataFrame, output: str) -> DataFrame:
    """Write the deduplicated `cleaned` table and report row counts and conflicting timestamps per monitor and day."""
    with small_tasks(lake.sparkSession, estimate_task_count(lake)):
        cleaned = store(drop_duplicate_readings(lake), f"{output}/cleaned")
        return materialize(_build_dedup_report(lake, cleaned))


def _build_dedup_report(lake: DataFrame, cleaned: DataFrame) -> DataFrame:
    day = utc_day("event_ms").alias("day")
    before = (
        filter_timestamped_rows(lake, "monitor_id")
        .groupBy("monitor_id", day)
        .agg(count("*").alias("rows_before"))
    )
    timestamp_counts = (
        filter_timestamped_rows(cleaned, "monitor_id")
        .groupBy("monitor_id", "event_ms")
        .count()
    )
    after = timestamp_counts.groupBy("monitor_id", day).agg(
        F.sum("count").alias("rows_after"),
        count_if(col("count") > 1).alias("conflicting_instants"),
    )
    return before.join(after, ["monitor_id", "day"])
