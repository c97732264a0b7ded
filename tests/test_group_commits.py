"""Tests for publishing a job's offsets as consumer group commits."""

import pytest

from tests.support.comparing import assert_same_rows
from tests.support.records import T0, Feed, delete_last_commit, ms_to_datetime
from wardbeat.sources.batch_tables import BatchTable
from wardbeat.streaming.group_commits import GroupCommits, commit_table
from wardbeat.streaming.runner import JobFailedError, StreamingJob
from wardbeat.streaming.validating import start_validation


def test_offsets_are_committed_at_interval_end_or_on_close(spark, tmp_path, output):
    feed = Feed(spark, tmp_path)
    commits = GroupCommits(spark, output, "checks")

    def run_job():
        with StreamingJob(spark, output) as job:
            start_validation(job, feed.source.stream(), commits)

    def assert_committed(*expected):
        commits_df = (
            commit_table(spark, output)
            .read()
            .select("partition_id", "next_offset", "committed_ts")
        )
        assert_same_rows(
            commits_df,
            [
                (partition, offset, ms_to_datetime(T0 + elapsed_ms))
                for partition, offset, elapsed_ms in expected
            ],
        )

    feed.send(None, arrival_ms=T0 - 0.001)
    feed.send("broken", partition=1, arrival_ms=T0)
    run_job()
    assert_committed((0, 1, 0))
    feed.send(None, partition=1, arrival_ms=T0 + 4_999)
    feed.send(None, arrival_ms=T0 + 60_000)
    run_job()
    delete_last_commit(output, "violations")
    run_job()
    assert_committed((0, 1, 0), (1, 3, 5_000))
    commits.close()
    commits.close()
    feed.send(None, partition=1, arrival_ms=T0 + 70_000)
    run_job()
    assert_committed((0, 1, 0), (1, 3, 5_000), (0, 4, 65_000))


def test_offsets_are_not_committed_before_violations_are_written(
    spark, tmp_path, output, monkeypatch
):
    feed = Feed(spark, tmp_path)
    original_stage = BatchTable.stage

    def fail_violations_write(table, *args):
        if table.path.endswith("violations"):
            raise OSError("made-up outage")
        return original_stage(table, *args)

    monkeypatch.setattr(BatchTable, "stage", fail_violations_write)
    feed.send(None)
    feed.send(None, arrival_ms=T0 + 60_000)
    with pytest.raises(JobFailedError), StreamingJob(spark, output) as job:
        start_validation(job, feed.source.stream(), GroupCommits.of_job(job, "checks"))
    assert commit_table(spark, output).read().isEmpty()
