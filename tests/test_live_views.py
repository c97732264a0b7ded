"""Tests that live views preserve state across micro-batches and restarts."""

import pytest

from tests.support.comparing import assert_same_rows, rows_of
from tests.support.records import T0, Feed, delete_last_commit, reading
from wardbeat.operators.decode import decode_readings
from wardbeat.streaming import dashboards, live_views
from wardbeat.streaming.deduplicating import distinct_readings, start_deduplication
from wardbeat.streaming.runner import StreamingJob, drain_to_table


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


@pytest.fixture
def step(feed, output):
    """Return a function that sends messages, runs a view and collects all rows emitted so far."""

    def run_view(view, *messages):
        feed.send(*messages)
        return rows_of(
            drain_to_table(view(decode_readings(feed.source.stream())), output, "view")
        )

    return run_view


def test_silence_alert_fires_only_after_timeout_without_new_readings_from_monitor(step):
    assert (
        step(
            live_views.silence_alerts, reading(0, 0.5), reading(30_000, monitor_id="m2")
        )
        == []
    )
    assert step(live_views.silence_alerts, reading(30_001, monitor_id="m2")) == [
        ("m1", T0, T0 + 30_000, "P1", 0.5)
    ]


def test_session_spans_batches_and_closes_at_gap_timeout(step):
    assert step(live_views.monitoring_sessions, reading(0, -3.0, monitor_id="m2")) == []
    sessions = step(
        live_views.monitoring_sessions,
        reading(60_000),
        reading(120_000, patient_id="P2"),
    )
    assert sessions == [("P1", T0, T0 + 60_000, 2, ["m1", "m2"], 3.0)]


def test_spike_joins_flat_reading_from_later_batch_once(step):
    assert (
        step(live_views.detached_electrodes, reading(5_000, 3.0), reading(5_000, 0))
        == []
    )
    matches = step(
        live_views.detached_electrodes,
        reading(5_000, 3.0),
        *[reading(15_000, 0)] * 2,
        reading(15_001, 0),
    )
    assert matches == [("m1", T0 + 5_000, 3.0, T0 + 15_000, 10_000)]


@pytest.mark.parametrize("remember_ms", [None, 60_000])
def test_deduplicates_across_restarts_and_keeps_clock_reset_readings(
    spark, feed, output, remember_ms
):
    def run_job():
        with StreamingJob(spark, output) as job:
            start_deduplication(job, decode_readings(feed.source.stream()), remember_ms)

    feed.send(reading(0, 0.0), reading(0, 0.0))
    run_job()
    feed.send(
        reading(0, "-0.0"),
        reading(created="2024-03-08 00:00:00", signal=0),
        reading(created="0"),
    )
    run_job()
    delete_last_commit(output, "distinct_readings")
    run_job()
    deduplicated_rows = rows_of(distinct_readings(spark, output).read())
    assert sorted(row[3] for row in deduplicated_rows) == [
        "0",
        str(T0),
        "2024-03-08 00:00:00",
    ]


def test_dashboards_aggregate_across_batches_and_ignore_replays(spark, feed, output):
    def run_job():
        with StreamingJob(spark, output) as job:
            dashboards.start_board(job, decode_readings(feed.source.stream()))
            dashboards.start_delay_percentiles(
                job, decode_readings(feed.source.stream())
            )
            dashboards.start_quality_summary(job, feed.source.stream())

    feed.send(reading(0, 0.5), reading(0, 0.5), None)
    run_job()
    feed.send(reading(-20_000, 3.0))
    run_job()
    for stage in ("board", "delays", "quality"):
        delete_last_commit(output, stage)
    run_job()
    assert rows_of(dashboards.read_board(spark, output)) == [
        ("m1", T0, "P1", "ICU", 0.5, T0 - 20_000, 3)
    ]
    assert rows_of(dashboards.read_delay_percentiles(spark, output)) == [
        ("ICU_room", T0, 3, 1, 0, 20_000, 20_000)
    ]
    assert_same_rows(
        dashboards.read_quality_summary(spark, output).select(
            "rule", "messages", "message_share"
        ),
        [
            ("null_value", 1, 0.25),
            ("envelope", 3, 0.75),
            ("field_keys_ok", 3, 0.75),
            ("clean", 3, 0.75),
        ],
    )
