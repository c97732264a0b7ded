"""Tests for waveform processing, using synthetic ECG traces with known morphology."""

import numpy as np
import pandas as pd
import pytest

from tests.support.comparing import assert_same_rows, rows_of
from tests.support.records import T0, create_df
from wardbeat.models.beat_families import UNCLASSIFIED, shape_families
from wardbeat.operators.beat_shapes import (
    SHAPE_OFFSETS_MS,
    interval_trends,
    measure_beats,
)
from wardbeat.operators.waveforms import heartbeats, rate_episodes, remove_baseline
from wardbeat.plans.learning.queries import beat_shape_families
from wardbeat.plans.signals.queries import (
    heartbeat_detection,
    wave_interval_trends,
    wave_intervals,
)

SCHEMA = "patient_id string, monitor_id string, lead string, event_ms bigint, ecg_signal float"
RR_MS = 1_000


def beat_vertices(pr_ms=160, qrs_ms=88, qt_ms=380, p_mv=0.15, t_mv=0.3):
    """Return the vertices of a beat with triangular waves as (ms from the R peak, mV) pairs."""
    onset = -qrs_ms / 2
    p_wave = [(onset - pr_ms, 0), (onset - pr_ms + 45, p_mv), (onset - pr_ms + 90, 0)]
    t_wave = [(onset + qt_ms - 160, 0), (onset + qt_ms - 80, t_mv), (onset + qt_ms, 0)]
    return [*p_wave, (onset, 0), (0, 1.2), (-onset, 0), *t_wave]


def trace(beats, step_ms=2, patient_id="P1", rr_ms=RR_MS):
    """Generate readings for consecutive beats spanning a time slice boundary, with noise and 50 Hz mains hum."""
    vertices = np.array(
        [
            (i * rr_ms + offset_ms, mv)
            for i, shape in enumerate(beats)
            for offset_ms, mv in shape
        ]
    )
    times = np.arange(-800, len(beats) * rr_ms, step_ms)
    noise = np.random.default_rng(3).normal(0, 0.005, len(times)) + 0.04 * np.sin(
        times * np.pi / 10
    )
    signal = 0.7 + np.interp(times, *vertices.T) + noise
    return [
        (patient_id, "m1", "II", T0 - 3_000 + offset_ms, mv)
        for offset_ms, mv in zip(times.tolist(), signal.tolist())
    ]


@pytest.mark.parametrize("step_ms", [2, 4, 8])
@pytest.mark.parametrize(
    ("pr_ms", "qrs_ms", "qt_ms", "t_mv"),
    [(160, 88, 380, 0.3), (220, 140, 460, -0.25), (320, 88, 620, 0.3)],
)
def test_measures_intervals_at_each_sampling_rate(
    spark, step_ms, pr_ms, qrs_ms, qt_ms, t_mv
):
    beats = measure_beats(
        create_df(
            spark,
            trace([beat_vertices(pr_ms, qrs_ms, qt_ms, t_mv=t_mv)] * 8, step_ms),
            SCHEMA,
        )
    )
    measured = rows_of(
        beats.orderBy("beat_ms").select("rr_ms", "pr_ms", "qrs_ms", "qt_ms")
    )
    assert [row[0] for row in measured] == [None, *[pytest.approx(RR_MS, abs=8)] * 7]
    assert [row[1:] for row in measured] == [
        pytest.approx((pr_ms, qrs_ms, qt_ms), abs=15)
    ] * 8
    assert all(
        day.qtc_ms == pytest.approx(qt_ms, abs=10)
        for day in interval_trends(beats).collect()
    )


def test_detects_same_beats_with_and_without_shape_measurement(spark):
    """Use a noisy trace with many tied peaks, baseline wander and irregular sampling across a time slice boundary."""
    rng = np.random.default_rng(4)
    times = (
        T0
        - 20_000
        + rng.choice([1, 4, 8, 12, 200], 6_000, p=[0.2, 0.4, 0.2, 0.19, 0.01]).cumsum()
    )
    signal = (
        rng.choice([0, 0.25, 0.75, 1], len(times), p=[0.6, 0.36, 0.02, 0.02])
        + np.rint(np.sin(times / 900)) / 2
    )

    def is_beat(event_ms, value):
        in_window = np.abs(times - event_ms) <= 200
        is_peak = (signal[in_window & (times < event_ms)] < value).all() and (
            signal[in_window] <= value
        ).all()
        return (
            is_peak
            and in_window.sum() >= 40
            and value - signal[in_window].mean() >= 0.5
        )

    samples = list(zip(times.tolist(), signal.tolist()))
    expected = [(event_ms,) for event_ms, value in samples if is_beat(event_ms, value)]
    readings = create_df(
        spark, [("P1", "m1", "II", *sample) for sample in samples], SCHEMA
    )
    assert len(expected) > 20
    for detect_beats in (heartbeats, measure_beats):
        assert sorted(rows_of(detect_beats(readings).select("beat_ms"))) == expected


def test_absent_or_truncated_wave_is_not_measured(spark):
    rows = [
        row
        for row in trace([beat_vertices(), beat_vertices(p_mv=0), beat_vertices()])
        if row[3] < T0 - 1_000 + 230
    ]
    beats = measure_beats(create_df(spark, rows, SCHEMA)).orderBy("beat_ms").collect()
    assert [
        (row.pr_ms is None, row.qt_ms is None, row.shape is None) for row in beats
    ] == [
        (False, False, False),
        (True, False, False),
        (False, True, True),
    ]


def test_rate_episodes_have_no_minimum_heart_rate_in_continuous_recording(spark):
    def make_recording(monitor_id, rr_ms, num_beats=7):
        return [
            ("P1", monitor_id, *row[2:])
            for row in trace([beat_vertices()] * num_beats, step_ms=4, rr_ms=rr_ms)
        ]

    boundary_rows = [
        row
        for rr_ms in (596, 600, 1_000, 1_004, 2_400, 6_000)
        for row in make_recording(str(rr_ms), rr_ms)
    ]
    rows_with_gap = [
        row
        for row in make_recording("broken", 2_400)
        if not 0 < row[3] - (T0 + 5_000) < 204
    ]
    episodes = rate_episodes(
        create_df(
            spark,
            [
                *boundary_rows,
                *rows_with_gap,
                *make_recording("short", 2_400, num_beats=5),
            ],
            SCHEMA,
        )
    )
    rhythms = {
        596: "tachycardia",
        1_004: "bradycardia",
        2_400: "bradycardia",
        6_000: "bradycardia",
    }
    expected = [
        (str(rr_ms), rhythm, 6, 60_000 / rr_ms) for rr_ms, rhythm in rhythms.items()
    ]
    assert_same_rows(
        episodes.select("monitor_id", "rhythm", "beats", "heart_rate_bpm"), expected
    )


def test_families_group_beats_by_patient_and_shape(spark):
    wide_beat = beat_vertices(qrs_ms=150, p_mv=0, t_mv=-0.4)
    rows = trace(
        [beat_vertices(), beat_vertices(), beat_vertices(), wide_beat] * 3
    ) + trace([beat_vertices()] * 4, step_ms=8, patient_id="P2")
    families = (
        shape_families(measure_beats(create_df(spark, rows, SCHEMA)))
        .orderBy("patient_id", "family_no")
        .collect()
    )
    assert [
        (row.patient_id, row.family_no, row.beats, row.share) for row in families
    ] == [
        ("P1", 1, 9, 0.75),
        ("P1", 2, 3, 0.25),
        ("P2", 1, 4, 1.0),
    ]
    t_wave_index = SHAPE_OFFSETS_MS.index(240)
    assert (
        families[0].template[t_wave_index]
        > 0.2
        > -0.2
        > families[1].template[t_wave_index]
    )


def test_preserves_beats_with_null_patient_or_lead(spark):
    qt_ms_by_key = {
        ("P1", "II"): 340,
        ("P1", None): 400,
        (None, "II"): 460,
        (None, None): 520,
    }
    rows = [
        (patient_id, "m1", lead, *row[3:])
        for (patient_id, lead), qt_ms in qt_ms_by_key.items()
        for row in trace([beat_vertices(qt_ms=qt_ms)] * 5, step_ms=4)
    ]
    beats = measure_beats(create_df(spark, rows, SCHEMA))
    measured = {
        (day.patient_id, day.lead): day.qt_ms
        for day in interval_trends(beats).collect()
    }
    assert measured == pytest.approx(qt_ms_by_key, abs=15)
    assert_same_rows(
        shape_families(beats).select("patient_id", "lead", "beats"),
        [(*key, 5) for key in qt_ms_by_key],
    )


def test_recorded_beats_have_plausible_intervals_and_few_families(spark, datasets):
    beats = wave_intervals(spark, datasets["recorded"]).toArrow().to_pandas()
    assert len(beats) == pytest.approx(
        heartbeat_detection(spark, datasets["recorded"]).count(), rel=0.05
    )
    for column, (low, high) in {
        "pr_ms": (100, 240),
        "qrs_ms": (50, 160),
        "qt_ms": (250, 480),
    }.items():
        assert beats[column].between(low, high).mean() > 0.7
    families = beat_shape_families(spark, datasets["recorded"]).toArrow().to_pandas()
    assert families["beats"].sum() == len(beats)
    assert (
        families["template"].isna().tolist()
        == (families["family_no"] == UNCLASSIFIED).tolist()
    )
    assert families.query("family_no == 1")["beats"].sum() > 0.75 * len(beats)


def test_trends_match_daily_median_intervals(spark, datasets):
    beats = wave_intervals(spark, datasets["recorded"]).toArrow().to_pandas()
    daily_groups = beats.groupby(
        ["patient_id", "lead", pd.to_datetime(beats["beat_ms"], unit="ms").dt.date]
    )
    medians = (
        daily_groups[["rr_ms", "pr_ms", "qrs_ms", "qt_ms", "qtc_ms"]]
        .median()
        .replace({np.nan: None})
    )
    non_null_counts = daily_groups[["rr_ms", "pr_ms", "qrs_ms", "qt_ms"]].count()
    expected = pd.concat(
        [daily_groups.size(), medians, non_null_counts], axis=1
    ).reset_index()
    assert_same_rows(
        wave_interval_trends(spark, datasets["recorded"]),
        expected.itertuples(index=False),
    )


@pytest.mark.parametrize(
    "query", [wave_intervals, wave_interval_trends, beat_shape_families]
)
def test_detects_beats_only_in_waveform_data(spark, datasets, query):
    assert query(spark, datasets["empty"]).collect() == []
    assert {row.patient_id for row in query(spark, datasets["odd"]).collect()} == {"P9"}


def test_extreme_outlier_affects_baseline_only_within_its_window(spark):
    rows = [
        ("P1", "m1", "II", T0 + offset_ms, 3e38 if offset_ms == 0 else 0.75)
        for offset_ms in range(0, 3_000, 4)
    ]
    baselines = remove_baseline(create_df(spark, rows, SCHEMA)).where(
        f"event_ms > {T0 + 500}"
    )
    assert set(rows_of(baselines.select("baseline", "corrected"))) == {(0.75, 0.0)}
