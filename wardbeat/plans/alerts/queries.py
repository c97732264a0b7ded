"""Alerts recomputed from the lake, and views of published alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardbeat.maintenance.alert_backfill import backfill_alerts
from wardbeat.operators import spikes
from wardbeat.operators.alert_messages import build_wire_formats
from wardbeat.plans.inputs import (
    lake_readings,
    latest_alerts,
    replayed_messages,
    sent_alerts,
)
from wardbeat.storage import resolve_output_folder
from wardbeat.streaming.runner import StreamingJob


def spike_alerts_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill voltage-spike alerts for all rooms from the lake, and store them by day."""
    table = backfill_alerts(
        lake_readings(spark, data_dir),
        resolve_output_folder(spark, output, "alert-backfill"),
    )
    return table.current().drop("day")


def alert_wire_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the lake's alerts in the alert topic's wire format, with and without an envelope."""
    return build_wire_formats(spikes.historical_alerts(lake_readings(spark, data_dir)))


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    windows_s: Sequence[int] = (10, 60, 3600),
    thresholds: Sequence[float] = (1.5, 2.0, 2.5, 3.0, 3.5),
) -> DataFrame:
    """Count the alerts that each window length, threshold and rule would have raised over the lake."""
    return spikes.threshold_sweep(lake_readings(spark, data_dir), windows_s, thresholds)


def alert_context_strips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake alert with the monitor's waveform from 30 seconds before it to 30 seconds after."""
    return spikes.context_strips(lake_readings(spark, data_dir))
