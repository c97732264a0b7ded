"""Tests that compare iterative and approximate statistics with NumPy results on the same data."""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, desc, lit

from tests.support.comparing import assert_same_rows, run_reference_sql, rows_of
from tests.support.records import create_df
from wardbeat.operators.coverage import daily_sketches, weekly_coverage
from wardbeat.operators.signal_levels import noise_floor
from wardbeat.plans.lake.queries import monitored_coverage_approx
from wardbeat.plans.live.queries import ingest_delay_quantiles_approx
from wardbeat.plans.signals.queries import clipped_noise_floor, signal_quantiles_approx


def timed_lake(data_dir):
    lake_pdf = (
        run_reference_sql(data_dir, "timed_lake").to_pandas().dropna(subset="event_ms")
    )
    return lake_pdf.assign(
        day=pd.to_datetime(lake_pdf["event_ms"], unit="ms").dt.date,
        minute=lake_pdf["event_ms"] // 60_000,
    )


def assert_quantiles(estimates, probabilities, values):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert np.mean(values < estimate) <= probability + 0.005
        assert np.mean(values <= estimate) >= probability - 0.005


def test_signal_percentiles_are_within_rank_error(spark, data_dir):
    lake_pdf = timed_lake(data_dir)
    results = {
        row[:2]: row[2:] for row in rows_of(signal_quantiles_approx(spark, data_dir))
    }
    for key, group in lake_pdf[np.isfinite(lake_pdf["ecg_signal"])].groupby(
        ["patient_id", "day"]
    ):
        reading_count, *estimates = results.pop(key)
        assert reading_count == len(group)
        assert_quantiles(estimates, (0.01, 0.5, 0.99), group["ecg_signal"].to_numpy())
    assert not results


def test_delay_percentiles_are_within_rank_error(spark, data_dir):
    readings_pdf = run_reference_sql(data_dir, "topic_readings").to_pandas()
    results = {
        row[:2]: row[2:]
        for row in rows_of(ingest_delay_quantiles_approx(spark, data_dir))
    }
    for key, group in readings_pdf.groupby(
        ["topic", readings_pdf["arrival_ms"] // 3_600_000 * 3_600_000]
    ):
        delays = (group["arrival_ms"] - group["event_ms"]).to_numpy()
        reading_count, slow_count, *estimates = results.pop(key)
        assert (reading_count, slow_count) == (len(delays), np.sum(delays > 10_000))
        assert_quantiles(estimates, (0.5, 0.95, 0.99), delays)
    assert not results


def test_coverage_estimates_are_close_to_exact_counts(spark, data_dir):
    lake_pdf = (
        timed_lake(data_dir)
        .dropna(subset=["room", "patient_id"])
        .query("patient_id != ''")
    )
    results = {
        row[:2]: row[2:] for row in rows_of(monitored_coverage_approx(spark, data_dir))
    }
    for (room, day), group in lake_pdf.groupby(["room", "day"]):
        week_pdf = lake_pdf[
            (lake_pdf["room"] == room)
            & lake_pdf["day"].between(day - timedelta(days=6), day)
        ]
        patient_minutes = week_pdf.groupby(["patient_id", "minute"]).ngroups
        exact_counts = (
            group["patient_id"].nunique(),
            week_pdf["patient_id"].nunique(),
            patient_minutes,
        )
        reading_count, *estimates = results.pop((room, day))
        assert reading_count == len(group)
        for estimate, exact_count in zip(estimates, exact_counts, strict=True):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
    assert not results


def test_coverage_sketches_stay_accurate_at_high_cardinality(spark):
    row_id = col("id")
    lake_df = spark.range(300_000).select(
        lit("ICU").alias("room"),
        (row_id % 100_000).cast("string").alias("patient_id"),
        (row_id * 2_000).cast("string").alias("timestamp_text"),
    )
    last_day = weekly_coverage(daily_sketches(lake_df)).orderBy(desc("day")).first()
    assert abs(last_day.patients_7d - 100_000) < 5_000
    assert abs(last_day.patient_minutes_7d - 300_000) < 15_000


def sigma_clipped_stats(signals):
    inliers = np.asarray(signals, dtype=np.float32).astype(float)
    iterations = 0
    while (
        iterations < 10
        and len(inliers) > 1
        and (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any()
    ):
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        len(signals),
        len(inliers),
        iterations,
        float(inliers.mean()),
        float(inliers.std(ddof=1)) if len(inliers) > 1 else None,
    )


def test_noise_floor_matches_per_monitor_sigma_clipping(spark, data_dir):
    signals_by_monitor = (
        run_reference_sql(data_dir, "usable_readings")
        .to_pandas()
        .groupby("monitor_id")["signal"]
    )
    assert_same_rows(
        clipped_noise_floor(spark, data_dir),
        [
            (monitor_id, *sigma_clipped_stats(signals))
            for monitor_id, signals in signals_by_monitor
        ],
    )


def test_sigma_clipping_stops_after_ten_iterations_and_handles_edge_cases(spark):
    signals_by_monitor = {
        "endless": [0.7, 0.8] * 50 + [10.0**power for power in range(1, 14)],
        "absurd": [0.7, 0.8] * 50 + [3e38],
        "constant": [0.7] * 30 + [4.0],
        "lone": [9.0],
    }
    rows = [
        (monitor_id, signal)
        for monitor_id, signals in signals_by_monitor.items()
        for signal in signals
    ]
    result_df = noise_floor(
        create_df(spark, rows, "monitor_id string, ecg_signal float")
    )
    assert_same_rows(
        result_df,
        [
            (monitor_id, *sigma_clipped_stats(signals))
            for monitor_id, signals in signals_by_monitor.items()
        ],
    )
