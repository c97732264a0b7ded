"""Boundary-case tests for reports, using small synthetic datasets and hand-computed expected results."""

import math
from datetime import date
from itertools import combinations

from tests.support.comparing import assert_same_rows
from tests.support.records import T0, create_df, message, ms_to_datetime
from wardbeat.functions.times import HOUR_MS, MINUTE_MS
from wardbeat.operators import (
    assignments,
    lake_quality,
    lateness,
    partitions,
    waveforms,
)
from wardbeat.schemas import LAKE_SCHEMA, MESSAGE_SCHEMA, TABLE_SCHEMAS

ALERTS_SCHEMA = "monitor_id string, alert_type string, start_ms long, end_ms long, patient_id string, max_ecg_signal double"
READINGS_SCHEMA = (
    "monitor_id string, event_ms bigint, ecg_signal float, sampling_rate int"
)
DAY = date(2024, 3, 8)


def alert(elapsed_ms, peak=2.5, patient_id="P1", length_ms=10_000):
    return "m1", "spike", T0 + elapsed_ms, T0 + elapsed_ms + length_ms, patient_id, peak


def sample(elapsed_ms, signal=0.5, rate=500):
    return "m1", T0 + elapsed_ms, signal, rate


def lake_row(elapsed_ms, monitor_id, patient_id, room="ICU"):
    return monitor_id, patient_id, room, str(T0 + elapsed_ms), None, None, None


def create_messages_df(spark, *records):
    rows = [
        message(offset, None, "t", partition, T0 + elapsed_ms)
        for partition, offset, elapsed_ms in records
    ]
    return create_df(spark, rows, MESSAGE_SCHEMA)


def test_consumer_lag_counts_messages_not_offsets(spark):
    messages_df = create_messages_df(
        spark,
        (0, 10, 0),
        (0, 20, 1_000),
        (0, 90, 4_000),
        (1, 5, 0),
        (1, 6, 700),
        (2, 7, 0),
        (3, 1, 0),
    )
    committed_offsets = [
        (0, 91, 0),
        (0, 11, 5),
        (0, 20, 5),
        (0, 20, 5),
        (1, 4, 0),
        (3, 2, 0),
    ]
    commits = [
        ("g", "t", partition, offset, ms_to_datetime(T0 + ms))
        for partition, offset, ms in committed_offsets
    ]
    lag_df = partitions.group_lag(
        messages_df, create_df(spark, commits, TABLE_SCHEMAS["consumer_commits"])
    )
    expected = [
        (0, 20, 91, 2, 3_000, 1, False),
        (1, 4, 7, 2, 700, 0, True),
        (2, None, 8, 1, 0, 0, False),
        (3, 2, 2, 0, 0, 0, False),
    ]
    assert_same_rows(lag_df.drop("consumer_group", "topic"), expected)


def test_partition_is_idle_only_after_more_than_thirty_seconds(spark):
    partition_0 = [(0, 0, 0), (0, 1, 30_000.9), (0, 2, 70_000)]
    partition_1 = [
        (1, offset, ms)
        for offset, ms in enumerate([60_000, 60_001, 69_999, 70_000, 100_000, 100_001])
    ]
    assert_same_rows(
        partitions.idle_periods(
            create_messages_df(spark, *partition_0, *partition_1)
        ).drop("topic"),
        [
            (0, T0 + 30_000, T0 + 60_000, T0 + 70_000, 2),
            (0, T0 + 70_000, T0 + 100_000, None, 1),
        ],
    )


def test_clock_drift_uses_hourly_minimum_delay_and_excludes_resets(spark):
    delays = {
        "drifting": [(0, 100), (0, HOUR_MS), (1, 300), (3, 700), (3, -HOUR_MS - 1)],
        "brief": [(0, -5)],
        "reset": [(0, T0)],
    }
    rows = [
        (monitor_id, ms_to_datetime(T0 + hour * HOUR_MS), T0 + hour * HOUR_MS - delay)
        for monitor_id, observations in delays.items()
        for hour, delay in observations
    ]
    assert_same_rows(
        lateness.clock_drift(
            create_df(
                spark, rows, "monitor_id string, broker_ts timestamp, event_ms bigint"
            )
        ),
        [
            ("drifting", 5, 1, 500.0, 3, 200.0),
            ("brief", 1, 0, -5.0, 1, None),
            ("reset", 1, 1, None, 0, None),
        ],
    )


def test_room_census_ignores_case_and_surrounding_whitespace(spark):
    rows = [
        lake_row(0, "m1", "p1", " icu"),
        lake_row(1, "M1 ", "P1"),
        *[
            lake_row(minute * MINUTE_MS, "m2", patient)
            for minute in (5, 59)
            for patient in ("P1", "P2")
        ],
        lake_row(HOUR_MS, " ", None),
        lake_row(0, "m9", "P9", " "),
    ]
    assert_same_rows(
        assignments.hourly_room_census(create_df(spark, rows, LAKE_SCHEMA)),
        [
            ("ICU", T0, 6, 2, 2, 2, T0 + 5 * MINUTE_MS),
            ("ICU", T0 + HOUR_MS, 1, 0, 0, 0, T0 + HOUR_MS),
        ],
    )


def test_completeness_uses_most_frequent_positive_rate_and_breaks_ties_by_highest(
    spark,
):
    rates = [
        (0, 1),
        (0, 1),
        (10, 4),
        (999, 4),
        (5_000, 0),
        (5_000, 0),
        (5_002, 0),
        (HOUR_MS, -1),
    ]
    report_df = lake_quality.sampling_report(
        create_df(spark, [sample(ms, rate=rate) for ms, rate in rates], READINGS_SCHEMA)
    )
    assert_same_rows(
        report_df,
        [
            ("m1", T0, 5, 2, 4, 5 / 8, 499.5, 4_001),
            ("m1", T0 + HOUR_MS, 1, 1, *[None] * 4),
        ],
    )


def test_reconciliation_compares_distinct_readings_per_minute(spark):
    topic_rows = [
        sample(0, 0.0),
        sample(0, 0.0),
        sample(60_000),
        sample(120_000),
        sample(120_001),
        sample(180_000),
    ]
    lake_rows = [
        sample(-1),
        sample(0, -0.0),
        sample(0, 0.5),
        sample(120_000),
        sample(120_000),
    ]
    report_df = lake_quality.reconcile(
        create_df(spark, topic_rows, READINGS_SCHEMA),
        create_df(spark, lake_rows, READINGS_SCHEMA),
    )
    expected = [
        (1, 2, 0, 1, "complete"),
        (1, 0, 1, 0, "absent"),
        (2, 1, 1, 0, "partial"),
        (1, 0, 1, 0, "pending"),
    ]
    assert_same_rows(
        report_df,
        [("m1", T0 + minute * MINUTE_MS, *row) for minute, row in enumerate(expected)],
    )


def test_heart_rate_variability_does_not_span_pauses(spark):
    peaks = {0, 800, 1_650, 2_560, 4_565, 5_565, 300_000, 302_000}
    times = sorted({peak + offset for peak in peaks for offset in range(-200, 201, 5)})
    beats_df = waveforms.heartbeats(
        create_df(
            spark, [sample(ms, float(ms in peaks)) for ms in times], READINGS_SCHEMA
        )
    )
    # The first window has intervals of 800, 850, 910 and (after the pause) 1,000; successive differences are 50 and 60.
    first_window = (
        "m1",
        T0,
        4,
        60_000 / 890,
        math.sqrt(22_200 / 3),
        math.sqrt(3_050),
        0.5,
    )
    assert_same_rows(
        waveforms.rate_variability(beats_df),
        [first_window, ("m1", T0 + 300_000, 1, 30.0, None, None, None)],
    )


def test_salted_join_finds_all_monitor_conflicts_for_placeholder_patient(spark, capsys):
    monitors = [f"m{number:03}" for number in range(150)]
    rows = [
        lake_row(elapsed_ms, monitor_id, "unknown")
        for monitor_id in monitors
        for elapsed_ms in (0, 10_000)
    ]
    conflicts_df = assignments.monitor_conflicts(create_df(spark, rows, LAKE_SCHEMA))
    assert_same_rows(
        conflicts_df,
        [("unknown", *pair, 2, T0, T0 + 10_000) for pair in combinations(monitors, 2)],
    )
    conflicts_df.explain()
    assert any(
        "Join" in line and "salt#" in line
        for line in capsys.readouterr().out.splitlines()
    )
