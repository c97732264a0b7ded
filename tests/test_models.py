"""Tests for model accuracy on held-out data and for leakage of that data into training."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.support.comparing import (
    assert_same_rows,
    run_reference_sql,
    rows_of,
    run_sql,
)
from tests.support.records import create_df
from wardbeat.functions.times import HOUR_MS, utc_ms
from wardbeat.models import features, verdicts
from wardbeat.models.clusters import cluster_windows
from wardbeat.models.forecast import forecast_load
from wardbeat.models.outliers import score_windows
from wardbeat.plans.inputs import lake_readings, latest_alerts
from wardbeat.plans.learning import queries
from wardbeat.sources.tables import read_table

KEY = list(features.WINDOW_KEY)
POINT = list(features.POINT_COLUMNS)
POINT_SCHEMA = ", ".join(f"{name} double" for name in POINT)
CUT_MS = utc_ms("2024-03-06")
FORECAST_CUT_MS = utc_ms("2024-02-21")

LABELS_SQL = """
    SELECT monitor_id, start_ms, last(lower(verdict) ORDER BY reviewed_ts, review_id) FROM window_reviews
    WHERE lower(verdict) IN ('normal', 'artifact', 'lead_off', 'cardiac') GROUP BY ALL
"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def recorded(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def expected_points(data_dir):
    windows = (
        run_reference_sql(data_dir, "usable_readings")
        .to_pandas()
        .groupby(KEY)["signal"]
    )
    features_pdf = pd.concat(
        [windows.mean(), windows.std(ddof=0), windows.min(), windows.max()],
        axis=1,
        keys=POINT,
    )
    return features_pdf[windows.size() >= 3]


def test_clusters_converge_and_explain_most_variance(spark, recorded, output):
    result_pdf = (
        queries.cluster_signal_windows(spark, recorded, output)
        .toArrow()
        .to_pandas()
        .set_index(KEY)
        .sort_index()
    )
    pd.testing.assert_frame_equal(result_pdf[POINT], expected_points(recorded))
    points = result_pdf[POINT].to_numpy()
    cluster_ids = result_pdf["cluster_id"].to_numpy()
    centroids = spark.read.parquet(f"{output}/run=1/centres").collect()
    assert set(cluster_ids) == set(range(6)) == {row.cluster_id for row in centroids}
    squared_distances = (
        (points[:, None] - result_pdf.groupby("cluster_id")[POINT].mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == cluster_ids) >= 0.98
    assert (
        squared_distances[np.arange(len(cluster_ids)), cluster_ids].sum()
        <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 6, 9])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, output, distinct):
    rows = [
        (1e-3**i, 0.0, 0.0, 0.0)
        for i in range(distinct)
        for _ in range(1 + 200 * (i % 2))
    ]
    clustered_rows = set(
        rows_of(cluster_windows(create_df(spark, rows, POINT_SCHEMA), output))
    )
    assert len(clustered_rows) == distinct
    assert {row[-1] for row in clustered_rows} == set(range(min(distinct, 6)))


@pytest.mark.parametrize("data_dir", ["recorded", "odd"], indirect=True)
def test_scores_are_squared_mahalanobis_distances(spark, data_dir):
    expected_pdf = expected_points(data_dir)
    deviations = (expected_pdf - expected_pdf.mean()).to_numpy()
    expected_pdf["score"] = (
        deviations @ np.linalg.inv(np.cov(deviations.T, ddof=0)) * deviations
    ).sum(axis=1)
    assert_same_rows(
        queries.score_window_anomalies(spark, data_dir),
        expected_pdf.reset_index().itertuples(index=False),
    )


@pytest.mark.parametrize("count", [0, 1, 4, 50])
def test_scores_are_null_when_covariance_is_singular(spark, output, count):
    rows = [(0.1 * i, i % 3 / 7, i % 5 / 3, 0.1 * i + i % 3 / 7) for i in range(count)]
    assert (
        rows_of(
            score_windows(create_df(spark, rows, POINT_SCHEMA), output).select("score")
        )
        == [(None,)] * count
    )


def test_classifier_meets_macro_recall_threshold_on_holdout(spark, recorded, output):
    result_pdf = queries.classify_windows(spark, recorded, output).toArrow().to_pandas()
    recalls = (
        (result_pdf["label"] == result_pdf["predicted"])
        .groupby(result_pdf["label"])
        .mean()
    )
    assert set(result_pdf["predicted"]) == set(features.VERDICTS)
    assert recalls.mean() >= 0.8
    assert_same_rows(
        spark.read.parquet(f"{output}/run=1/recall").select("label", "recall"),
        recalls.items(),
    )


def test_false_alarm_scores_meet_auc_threshold_on_holdout(spark, recorded, output):
    scores = rows_of(
        queries.score_false_alarms(spark, recorded, output).select(
            "false_alarm", "score"
        )
    )
    assert all(0 <= score <= 1 for _, score in scores)
    false_alarm_scores, true_alarm_scores = (
        np.array([score for is_false_alarm, score in scores if is_false_alarm is label])
        for label in (True, False)
    )
    auc = (np.sign(false_alarm_scores[:, None] - true_alarm_scores).mean() + 1) / 2
    assert auc >= 0.85
    assert spark.read.parquet(f"{output}/run=1/ranking").first().auc == pytest.approx(
        auc, abs=1e-3
    )


@pytest.mark.parametrize("data_dir", ["odd", "empty"], indirect=True)
def test_holdout_windows_and_alerts_are_labelled_by_latest_valid_review(
    spark, data_dir
):
    labels = {row[:2]: row[2] for row in rows_of(run_sql(data_dir, LABELS_SQL))}

    def get_holdout_keys(table_name):
        return {
            key
            for key in rows_of(run_reference_sql(data_dir, table_name).select(KEY))
            if key[1] >= CUT_MS
        }

    expected_windows = [
        (*key, labels.get(key)) for key in get_holdout_keys("usable_readings")
    ]
    assert_same_rows(
        queries.classify_windows(spark, data_dir).drop("predicted"), expected_windows
    )
    expected_alerts = [
        (*key, labels[key] != "cardiac" if key in labels else None)
        for key in get_holdout_keys("spike_alerts_backfill")
    ]
    assert_same_rows(
        queries.score_false_alarms(spark, data_dir).drop("score"), expected_alerts
    )


@pytest.mark.parametrize(
    ("model", "untrained", "one_class"),
    [
        (verdicts.classify_windows, "normal", "cardiac"),
        (verdicts.score_false_alarms, 0.5, 0.5),
    ],
)
def test_models_train_only_on_labels_before_cutoff(
    spark, datasets, output, model, untrained, one_class
):
    windows_df = features.window_features(lake_readings(spark, datasets["odd"]))
    labels_df = features.window_labels(
        read_table(spark, datasets["odd"], "window_reviews")
    )

    def fit_predict(run_name, label_filter):
        return {
            row[:2]: row[3]
            for row in rows_of(
                model(
                    windows_df,
                    labels_df.where(label_filter),
                    CUT_MS,
                    f"{output}/{run_name}",
                )
            )
        }

    is_before_cutoff = col("start_ms") < CUT_MS
    assert fit_predict("all", lit(True)) == fit_predict("earlier", is_before_cutoff)
    assert set(fit_predict("later", ~is_before_cutoff).values()) == {untrained}
    assert set(fit_predict("cardiac", col("label") == "cardiac").values()) == {
        one_class
    }
    assert set(fit_predict("normal", col("label") == "normal").values()) == {untrained}


def test_forecast_trains_only_on_alerts_before_cutoff(spark, datasets):
    alerts_df = latest_alerts(spark, datasets["odd"])
    is_before_cutoff = col("start_ms") < FORECAST_CUT_MS

    def run_forecast(alert_filter):
        return dict(
            rows_of(
                forecast_load(alerts_df.where(alert_filter), FORECAST_CUT_MS).drop(
                    "actual"
                )
            )
        )

    assert run_forecast(lit(True)) == run_forecast(is_before_cutoff)
    assert min(run_forecast(is_before_cutoff).values()) >= 0
    assert list(run_forecast(~is_before_cutoff).values()) == [0] * 168


def test_forecast_uses_old_history_and_is_robust_to_clock_resets(spark):
    def run_forecast(*hours_from_cutoff):
        alerts_df = create_df(
            spark,
            [(FORECAST_CUT_MS + hour * HOUR_MS,) for hour in hours_from_cutoff],
            "start_ms bigint",
        )
        return [
            row[-1]
            for row in sorted(
                rows_of(forecast_load(alerts_df, FORECAST_CUT_MS, hours_ahead=24))
            )
        ]

    assert run_forecast(
        *[24 * day + 6 for day in range(-90, -60)] * 3
    ) == pytest.approx([0] * 6 + [3] + [0] * 17, abs=1e-6)
    assert run_forecast(
        -FORECAST_CUT_MS // HOUR_MS, *range(-24 * 400, 0)
    ) == pytest.approx([1] * 24, abs=0.01)
