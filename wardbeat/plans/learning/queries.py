"""Clustering, anomaly scoring, classification and forecasting queries."""

from pyspark.sql import DataFrame, SparkSession

from wardbeat.functions.times import utc_ms
from wardbeat.models import features, verdicts
from wardbeat.models.beat_families import shape_families
from wardbeat.models.clusters import cluster_windows
from wardbeat.models.forecast import forecast_load
from wardbeat.models.outliers import score_windows
from wardbeat.operators.beat_shapes import measure_beats
from wardbeat.plans.inputs import lake_readings, latest_alerts, waveform_readings
from wardbeat.sources.tables import read_table
from wardbeat.storage import next_run_folder

TRAIN_BEFORE = "2024-03-06"


def _windows_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = features.window_labels(read_table(spark, data_dir, "window_reviews"))
    return features.window_features(lake_readings(spark, data_dir)), labels


def cluster_signal_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group the lake's 10-second windows into six clusters to discover ECG signal patterns."""
    points = features.window_points(lake_readings(spark, data_dir))
    return cluster_windows(points, next_run_folder(spark, output, "clusters"))


def score_window_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each window's anomaly score relative to all windows, to prioritize the review queue."""
    points = features.window_points(lake_readings(spark, data_dir))
    return score_windows(points, next_run_folder(spark, output, "outliers"))


def classify_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: str = TRAIN_BEFORE,
) -> DataFrame:
    """Train on staff reviews, then classify windows past the cutoff as normal, artifact, lead off or cardiac."""
    windows, labels = _windows_and_labels(spark, data_dir)
    return verdicts.classify_windows(
        windows,
        labels,
        utc_ms(train_before),
        next_run_folder(spark, output, "verdicts"),
    )


def score_false_alarms(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: str = TRAIN_BEFORE,
) -> DataFrame:
    """Train on staff reviews, then predict the false alarm probability of alerts past the cutoff."""
    windows, labels = _windows_and_labels(spark, data_dir)
    return verdicts.score_false_alarms(
        windows, labels, utc_ms(train_before), next_run_folder(spark, output, "alarms")
    )


def forecast_alert_load(
    spark: SparkSession, data_dir: str, train_before: str = "2024-02-21"
) -> DataFrame:
    """Forecast a week of hourly alert counts for staff planning, and return them with the actual counts."""
    return forecast_load(latest_alerts(spark, data_dir), utc_ms(train_before))


def beat_shape_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each patient's heartbeats by morphology, so a clinician can review one template per cluster."""
    return shape_families(measure_beats(waveform_readings(spark, data_dir)))
