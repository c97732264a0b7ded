"""Offload old alerts from the database to the lake, and query both through a single view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardbeat.operators.alert_messages import ALERT_ROW_SCHEMA
from wardbeat.sources.batch_tables import BatchTable, day_bucket
from wardbeat.sources.database import AlertTable
from wardbeat.storage import materialize

_MONITORS_BY_STORE = """
    SELECT store, monitor_id,
           count(*) AS alerts,
           count(DISTINCT start_ms) AS windows,
           min(start_ms) AS first_start_ms,
           max(start_ms) AS last_start_ms,
           max(max_ecg_signal) AS max_ecg_signal
    FROM IDENTIFIER(:history)
    GROUP BY store, monitor_id
"""


def alert_lake(spark: SparkSession, output: str) -> BatchTable:
    """Return the table of offloaded alerts under `output`, partitioned by the `day_bucket` of their start time."""
    return BatchTable(
        spark, f"{output}/alert_lake", f"{ALERT_ROW_SCHEMA}, slot int", ["slot"]
    )


def offload_alerts(table: AlertTable, lake: BatchTable, cutoff_ms: int) -> None:
    """Move alerts that start before the cutoff to the lake. Idempotent, even after a partial run.

    Rows are deleted only once verified in the lake, so late alerts that arrive during the run stay in the database.
    """
    old_alerts = materialize(
        table.read()
        .where(col("start_ms") < cutoff_ms)
        .withColumn("slot", day_bucket("start_ms"))
    )
    partition_filter = col("slot").isin(
        [slot for (slot,) in old_alerts.select("slot").distinct().collect()]
    )

    def find_missing_alerts() -> DataFrame:
        return old_alerts.join(
            lake.read().where(partition_filter), old_alerts.columns, "left_anti"
        )

    lake.write(find_missing_alerts().hint("rebalance", "slot"), lake.next_batch_id())
    if missing_alert := find_missing_alerts().first():
        raise RuntimeError(
            f"the lake lacks a copy of {missing_alert}, so nothing was deleted"
        )
    table.delete(old_alerts)


def register_history(table: AlertTable, lake: BatchTable, view: str) -> None:
    """Create a temporary view of all alerts, with a `store` column set to 'database' or 'lake'."""
    recent = table.read().withColumn("store", lit("database"))
    recent.union(
        lake.read().withColumn("store", lit("lake")).select(*recent.columns)
    ).createOrReplaceTempView(view)


def monitors_by_store(spark: SparkSession, view: str) -> DataFrame:
    """Summarize alerts by store and monitor, from a view created by `register_history`."""
    return spark.sql(_MONITORS_BY_STORE, {"history": view})
