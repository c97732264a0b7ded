"""Tests for the streaming alert stages across restarts and micro-batches."""

import json
import math

import pytest

from tests.support.comparing import rows_of
from tests.support.records import T0, Feed, delete_last_commit, reading
from wardbeat.operators.decode import decode_readings
from wardbeat.schemas import MESSAGE_SCHEMA
from wardbeat.settings import WardSettings
from wardbeat.streaming.alerting import alert_log, alert_topic_folder, start_alerting
from wardbeat.streaming.idle_aware_alerting import start_idle_aware_alerting
from wardbeat.streaming.ingest import read_quarantined_messages, start_ingest
from wardbeat.streaming.runner import StreamingJob


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


def run_alerting(spark, feed, output, **settings):
    with StreamingJob(spark, output) as job:
        start_alerting(
            job, start_ingest(job, feed.source.stream()), WardSettings(**settings)
        )
    return job


def read_alerts(spark, output):
    alerts = alert_log(spark, output).read().collect()
    return sorted(
        (alert.monitor_id, alert.start_ms - T0, alert.max_ecg_signal)
        for alert in alerts
    )


def test_alerts_on_signed_maximum_of_closed_window(spark, feed, output):
    signals = [
        ("inside", 1_000, 0.7),
        ("inside", 9_999, 2.5),
        ("masked", 2_000, -3.0),
        ("masked", 3_000, 0.7),
        ("negative", 2_000, -3.0),
        ("at_limit", 2_000, 2.0),
        ("narrowed", 2_000, 2.00000001),
        ("still_open", 10_000, 4.0),
    ]
    feed.send(
        *(
            reading(at_ms, signal, monitor_id=monitor)
            for monitor, at_ms, signal in signals
        ),
        "not json",
    )
    run_alerting(spark, feed, output)
    assert read_alerts(spark, output) == [("inside", 0, 2.5), ("negative", 0, -3.0)]
    assert rows_of(
        read_quarantined_messages(spark, output).select("reason", "msg_value")
    ) == [("not_json", b"not json")]


@pytest.mark.usefixtures("no_folder_renames")
def test_replayed_batch_publishes_alert_once_in_wire_format(spark, feed, output):
    feed.send(
        reading(5, 2.1, patient_id="second"),
        reading(1, patient_id="first"),
        reading(10_000),
    )
    run_alerting(spark, feed, output)
    delete_last_commit(output, "alerts")
    run_alerting(spark, feed, output)
    [(topic, value)] = rows_of(
        alert_topic_folder(spark, output).read().select("topic", "msg_value")
    )
    assert topic == "ecg_signal_alert"
    assert list(json.loads(value).items()) == [
        ("monitor_id", "m1"),
        ("alert_type", "VOLTAGE_SPIKE"),
        ("max_ecg_sinal", 2.0999999046325684),
        ("room", "first"),
        ("start", T0),
        ("end", T0 + 10_000),
    ]


def test_restart_restores_open_windows_and_reports_late_data(
    spark, feed, output, caplog
):
    feed.send(reading(1_000), reading(15_000, 2.5))
    run_alerting(spark, feed, output)
    feed.send(reading(5_000, 9.0), reading(11_000, 3.0), reading(20_000))
    job = run_alerting(spark, feed, output)
    assert read_alerts(spark, output) == [("m1", 10_000, 3.0)]
    assert list(job.late_groups().values()) == [1]
    assert "dropped late data" in caplog.text


def test_late_data_is_counted_beyond_recent_progress_limit(spark, feed, output):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    for at_ms in (60_000, 60_000, 0, 0, 0, 0):
        feed.send(reading(at_ms))
    messages = (
        session.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(feed.source.path)
    )
    with StreamingJob(session, output) as job:
        start_alerting(job, decode_readings(messages))
    assert list(job.late_groups().values()) == [4]


def test_window_length_threshold_and_lateness_are_configurable(spark, feed, output):
    settings = {"alert_window_ms": 11_000, "threshold": 1.0, "lateness_ms": 5_000}
    start_ms = -(T0 % 11_000)
    feed.send(reading(start_ms + 15_999))
    run_alerting(spark, feed, output, **settings)
    feed.send(reading(start_ms, 1.5), reading(start_ms + 16_000))
    run_alerting(spark, feed, output, **settings)
    assert read_alerts(spark, output) == [("m1", start_ms, 1.5)]


def test_live_job_started_on_empty_topic_alerts_as_messages_arrive(spark, feed, output):
    with StreamingJob(spark, output, trigger_interval="0 seconds") as job:
        start_alerting(job, start_ingest(job, feed.source.stream()))
        for value in (reading(0, 3.0), reading(10_000)):
            feed.send(value)
            for stage in job.stages.values():
                # Wait twice: the first call can return based on a file listing that began before the message was written.
                stage.processAllAvailable()
                stage.processAllAvailable()
        job.stop()
    assert read_alerts(spark, output) == [("m1", 0, 3.0)]


def test_idle_aware_alerting_waits_for_slow_partitions_but_not_idle_ones(
    spark, feed, output
):
    def run_and_read_alerts():
        with StreamingJob(spark, output) as job:
            start_idle_aware_alerting(job, feed.source.stream())
        return read_alerts(spark, output)

    feed.send(reading(1_000, 2.5), partition=0)
    feed.send(reading(25_000), partition=1, arrival_ms=T0 + 30_000)
    assert run_and_read_alerts() == []
    feed.send(
        reading(2_000, 3.0), reading(12_000, 4.0), partition=0, arrival_ms=T0 + 31_000
    )
    assert run_and_read_alerts() == [("m1", 0, 3.0)]
    feed.send(reading(3_000, 9.0), reading(60_000), partition=1, arrival_ms=T0 + 61_001)
    assert run_and_read_alerts() == [("m1", 0, 3.0), ("m1", 10_000, 4.0)]
    delete_last_commit(output, "idle_aware_alerts")
    feed.send(reading(13_000, 9.0), partition=0, arrival_ms=T0 + 62_000)
    assert run_and_read_alerts() == [("m1", 0, 3.0), ("m1", 10_000, 4.0)]
