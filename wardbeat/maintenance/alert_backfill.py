"""Backfill historical alerts into a table partitioned by day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardbeat.operators.spikes import ALERT_SCHEMA, alerts_by_day
from wardbeat.settings import DEFAULT_SETTINGS, WardSettings
from wardbeat.sources.batch_tables import VersionedTable
from wardbeat.storage import materialize


def backfill_alerts(
    readings: DataFrame, output: str, settings: WardSettings = DEFAULT_SETTINGS
) -> VersionedTable:
    """Overwrite the alert partition of each day with readings, even if it is now empty. Other days are unchanged."""
    schema = f"{ALERT_SCHEMA}, readings bigint, day date"
    table = VersionedTable(
        readings.sparkSession, f"{output}/alerts_by_day", schema, ["day"]
    )
    daily_results = materialize(alerts_by_day(readings, settings))
    alerts = daily_results.where(col("alert").isNotNull()).select("day", "alert.*")
    table.write(alerts, table.next_batch_id(), table.partitions_of(daily_results))
    return table
