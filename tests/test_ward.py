"""Tests for the ward job, which runs every pipeline stage for all rooms."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from queue import Queue

import pytest

from tests.support.comparing import assert_same_rows, rows_of
from tests.support.records import Feed, message, reading, write_table
from wardbeat.schemas import POSITION_COLUMNS
from wardbeat.settings import WardSettings
from wardbeat.sources.topics import TopicFolder
from wardbeat.streaming.runner import JobFailedError
from wardbeat.streaming.ward import WardWindowStage, run_ward


@pytest.fixture
def feed(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.send(reading(0, 3.0), reading(60_000), None)
    feed.send(reading(0, 3.0), reading(10_000, 3.0), topic="ICC_room")
    return feed


def test_watermarks_are_per_topic_and_rerun_is_idempotent(
    spark, feed, output, tmp_path
):
    shared_topic = TopicFolder.create(spark, str(tmp_path / "alerts"))
    expected = [
        ("ICU_room", 3, 2, 1, 1, 1, 1, 1, 1),
        ("ICC_room", 2, 2, 0, 0, 1, 0, 0, 2),
    ]
    assert_same_rows(
        run_ward(spark, feed.source, output, alert_destination=shared_topic), expected
    )
    files = set(tmp_path.rglob("*.parquet"))
    assert_same_rows(
        run_ward(spark, feed.source, output, alert_destination=shared_topic), expected
    )
    assert set(tmp_path.rglob("*.parquet")) == files
    assert len(set(rows_of(shared_topic.read().select(*POSITION_COLUMNS)))) == 2


def test_topics_share_two_streams_and_new_topics_start_from_earliest_offset(
    spark, tmp_path, output
):
    values = (reading(0, 3.0), reading(60_000))
    topics = [f"R{number}_room" for number in range(201)]
    write_table(
        tmp_path,
        "ecg_messages",
        [message(*record, topic) for topic in topics for record in enumerate(values)],
    )
    source = TopicFolder.of_table(spark, str(tmp_path), "ecg_messages")
    expected = [(topic, 2, 2, 0, 0, 1, 1, 1, 1) for topic in topics]
    assert_same_rows(run_ward(spark, source, output, topics[:1]), expected[:1])
    assert_same_rows(run_ward(spark, source, output), expected)
    assert len(list(Path(output, "added/1/checkpoints").iterdir())) == 2
    with pytest.raises(ValueError, match="not dropped"):
        run_ward(spark, source, output, topics[:1])


def test_running_job_discovers_new_topic_and_drops_late_readings(
    spark, tmp_path, output
):
    feed = Feed(spark, tmp_path)
    started_jobs = Queue()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run_ward,
            spark,
            feed.source,
            output,
            trigger_interval="0 seconds",
            commits_of=started_jobs.put,
        )
        job = started_jobs.get(timeout=120)
        try:
            for values in (
                [reading(0), reading(61_000, 2.5)],
                [reading(1, 9), reading(62_000, 3), reading(70_000)],
            ):
                feed.send(*values, topic="new_room")
                while len(job.stages) < 2 and not future.done():
                    time.sleep(0.1)
                # Wait twice: the first call can return based on a file listing started before the messages arrived.
                for stage in [*job.stages.values()] * 2:
                    stage.processAllAvailable()
        finally:
            job.stop()
        assert rows_of(future.result()) == [("new_room", 5, 5, 0, 0, 1, 1, 1, 3)]
    assert rows_of(
        WardWindowStage(spark, output).alerts.read().select("max_ecg_signal")
    ) == [(3.0,)]


def test_stage_failure_stops_other_stages_and_propagates(spark, feed, output):
    class FailingDestination:
        def publish(self, *_):
            raise ConnectionError("made-up outage")

    with pytest.raises(JobFailedError, match="alerts") as exc_info:
        run_ward(
            spark,
            feed.source,
            output,
            ["ICU_room"],
            alert_destination=FailingDestination(),
            trigger_interval="0 seconds",
        )
    assert "made-up outage" in str(exc_info.value.__cause__)
    assert not spark.streams.active


@pytest.mark.parametrize("topics", [[], [""], "ICU_room"])
def test_rejects_invalid_topics_before_writing(spark, feed, output, topics):
    with pytest.raises(ValueError):
        run_ward(spark, feed.source, output, topics)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    "setting",
    [
        {"alert_window_ms": 0},
        {"archive_window_ms": 1_500},
        {"threshold": float("nan")},
        {"lateness_ms": -1},
    ],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        WardSettings(**setting)
