"""Upsert late and corrected gateway readings into the day-partitioned lake table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, struct, when

from wardbeat.functions.columns import sum_or_zero
from wardbeat.functions.signals import is_finite
from wardbeat.functions.times import utc_day
from wardbeat.operators.joins import (
    attach,
    fits_broadcast,
    split_by_bloom_filter,
    size_in_bytes,
)
from wardbeat.operators.readings import unusable_reason, with_event_time
from wardbeat.schemas import LAKE_COLUMNS, LAKE_SCHEMA, TABLE_SCHEMAS
from wardbeat.sources.batch_tables import BatchTable, VersionedTable
from wardbeat.storage import materialize
from wardbeat.task_sizes import small_tasks, estimate_task_count

_MERGE_KEY = ["event_ms", "monitor_id"]
_BUCKETS_PER_DAY = 16
_MERGE_COUNTS = ("inserted", "updated", "replaced_rows")


def daily_lake(spark: SparkSession, output: str) -> VersionedTable:
    """Return the day-partitioned lake table under `output`. Rows without an event time have a null `day`."""
    schema = f"{LAKE_SCHEMA}, event_ms bigint, day date"
    return VersionedTable(
        spark, f"{output}/lake", schema, ["day"], lanes=_BUCKETS_PER_DAY
    )


def import_lake(lake: DataFrame, output: str) -> None:
    """Write `lake` as the initial version of `daily_lake`, unless that version already exists."""
    table = daily_lake(lake.sparkSession, output)
    if not table.has(0):
        with small_tasks(lake.sparkSession):
            table.write(with_event_time(lake).withColumn("day", utc_day("event_ms")), 0)


def _upsert_readings(table: VersionedTable, updates: DataFrame) -> DataFrame:
    """Upsert `updates` by merge key, rewriting the affected day partitions, and return the replaced rows.

    Existing rows that cannot match an update are rewritten without a shuffle, regardless of the number of updates.
    """
    existing = table.current(table.partitions_of(updates))
    keys = updates.select(*_MERGE_KEY)
    keys_bytes = size_in_bytes(keys)
    if fits_broadcast(keys_bytes):
        candidates = existing
        merged = attach(
            existing, keys, _MERGE_KEY, "left_anti", keys_bytes
        ).unionByName(updates.hint("rebalance", "day"))
    else:
        candidates, unaffected = split_by_bloom_filter(existing, keys, _MERGE_KEY)
        candidates = materialize(candidates)
        upserted = attach(
            candidates, keys, _MERGE_KEY, "left_anti", keys_bytes
        ).unionByName(updates)
        merged = unaffected.unionByName(upserted.hint("rebalance", "day"))
    table.write_unshuffled(merged, table.next_batch_id())
    return attach(candidates, keys, _MERGE_KEY, "left_semi", keys_bytes)


def merge_gateway_readings(gateway_readings: DataFrame, output: str) -> DataFrame:
    """Upsert the latest gateway reading (by `reading_id`) for each monitor and event time into the lake.

    Only affected day partitions are rewritten, and they are committed atomically. Invalid readings are written to
    `quarantine`. Returns the counts of inserted readings, updated readings and replaced rows per monitor and day.
    """
    spark = gateway_readings.sparkSession
    table = daily_lake(spark, output)
    quarantine = BatchTable(
        spark,
        f"{output}/quarantine",
        f"{TABLE_SCHEMAS['gateway_readings']}, reason string",
    )

    column_mapping = {
        "timestamp_text": col("created"),
        "ecg_signal": col("ecg_signal").cast("float"),
    }
    incoming = with_event_time(
        gateway_readings.withColumn("original", struct("*")).withColumns(column_mapping)
    )
    incoming = incoming.withColumn("reason", unusable_reason())
    quarantine.write(
        incoming.dropna(subset="reason").select("original.*", "reason"),
        quarantine.next_batch_id(),
    )

    latest = max_by(struct(*LAKE_COLUMNS), "reading_id").alias("row")
    updates = incoming.where(col("reason").isNull()).groupBy(*_MERGE_KEY).agg(latest)
    with small_tasks(spark, estimate_task_count(gateway_readings)):
        updates = materialize(
            updates.select("row.*", "event_ms", utc_day("event_ms").alias("day"))
        )
        replaced_counts = _upsert_readings(table, updates).groupBy(*_MERGE_KEY).count()

    counts = (count_if(col("count").isNull()), F.count("count"), sum_or_zero("count"))
    per_day = updates.join(replaced_counts, _MERGE_KEY, "left").groupBy(
        "monitor_id", "day"
    )
    return per_day.agg(
        *[count.alias(name) for name, count in zip(_MERGE_COUNTS, counts)]
    )


def describe_merge(merge_counts: DataFrame, output: str) -> DataFrame:
    """Return the lake's reading count and signal sum per monitor and day, joined with `merge_counts`."""
    lake = (
        daily_lake(merge_counts.sparkSession, output)
        .current()
        .dropna(subset=_MERGE_KEY)
    )
    totals = lake.groupBy("monitor_id", "day").agg(
        F.count("*").alias("readings"),
        sum_or_zero(when(is_finite(), col("ecg_signal"))).alias("signal_sum"),
    )
    return totals.join(merge_counts, ["monitor_id", "day"], "left").fillna(
        0, list(_MERGE_COUNTS)
    )
