"""Lake and bucket jobs scale their task count with input size and avoid unnecessary shuffles."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.comparing import assert_same_rows, run_reference_sql, rows_of
from tests.support.records import T0, create_df, minute_file_rows, write_table
from tests.support.tasks import (
    collect_with_task_counts,
    rows_per_file,
    write_splittable,
)
from wardbeat import task_sizes
from wardbeat.operators import joins
from wardbeat.operators.beat_shapes import TRACE_KEYS
from wardbeat.operators.waveforms import mark_candidates, slice_samples
from wardbeat.plans.archive import queries as archive
from wardbeat.plans.catalogue import all_queries
from wardbeat.plans.inputs import lake_readings
from wardbeat.plans.lake import queries as lake
from wardbeat.plans.signals.queries import wave_intervals
from wardbeat.sources.batch_tables import VersionedTable
from wardbeat.sources.bucket import read_archive_objects
from wardbeat.sources.tables import read_in_small_splits, read_table


@pytest.fixture
def session(spark, monkeypatch):
    """A session that defaults to at most two tasks per stage, with the library's task size limits scaled down."""
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(task_sizes, "SPLIT_BYTES", 8 << 10)
    monkeypatch.setattr(task_sizes, "SHUFFLE_BYTES", 2 << 10)
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.shuffle.partitions", 2)
    test_session.conf.set("spark.sql.files.minPartitionNum", 1)
    test_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    return test_session


def readings(count=10_000, signal=0.5):
    return [
        ("m1", "P1", "ICU", str(T0 + 1_000 * second), signal, "II", 500)
        for second in range(count)
    ]


@pytest.fixture
def lake_dir(tmp_path):
    return write_splittable(
        tmp_path, "lake_readings", [*readings(), *readings(300), *[(None,) * 7] * 2]
    )


def test_small_tasks_keeps_smaller_sizes_and_restores_config_after_error(spark):
    session = spark.newSession()
    split_key = "spark.sql.files.maxPartitionBytes"
    shuffle_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(split_key, "1GB")
    session.conf.set(shuffle_key, "16k")
    original_conf = session.conf.getAll
    with pytest.raises(KeyError), task_sizes.small_tasks(session, 300):
        applied = [
            int(session.conf.get(key))
            for key in (split_key, shuffle_key, "spark.sql.shuffle.partitions")
        ]
        raise KeyError
    assert applied == [task_sizes.SPLIT_BYTES, 16 << 10, 300]
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(("blocks", "most"), [(1 << 20, 300), (1, 4_001)])
def test_bloom_filter_split_preserves_rows_and_matches_even_when_saturated(
    spark, monkeypatch, blocks, most
):
    monkeypatch.setattr(joins, "_MAX_BLOCKS", blocks)
    rows = [(None,), *((key,) for key in range(4_000))]
    keys = [(key,) for key in range(0, 4_000, 20)]
    splits = joins.split_by_bloom_filter(
        create_df(spark, rows, "key bigint"), create_df(spark, keys, "key int"), ["key"]
    )
    candidates, unmatched = map(rows_of, splits)
    assert_same_rows(candidates + unmatched, rows)
    assert set(keys) <= set(candidates) and len(candidates) <= most


def test_large_merge_shuffles_few_unchanged_rows(spark, lake_dir, output, monkeypatch):
    corrections = [*readings(100, 0.9), ("m2", *readings(1)[0][1:])]
    write_table(
        lake_dir,
        "gateway_readings",
        [(index, *row) for index, row in enumerate(corrections)],
    )
    join_row_counts = []
    shuffled_batch_ids = []
    original_write = VersionedTable.write

    def spy_join(df, *args):
        join_row_counts.append(df.count())
        return joins.attach(df, *args)

    def spy_write(table, df, batch_id):
        shuffled_batch_ids.append(batch_id)
        return original_write(table, df, batch_id)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lake.lake_merge, "attach", spy_join)
    monkeypatch.setattr(VersionedTable, "write", spy_write)
    assert_same_rows(
        lake.lake_backfill_merge(spark, lake_dir, output),
        run_reference_sql(lake_dir, "lake_backfill_merge"),
    )
    assert max(join_row_counts) < 500 and shuffled_batch_ids == [0]
    assert (
        lake.lake_merge.daily_lake(spark, output).current().count()
        == 10_302 - 200 + 101
    )


def test_deduplication_runs_in_many_small_tasks(session, lake_dir, output):
    rows, task_counts = collect_with_task_counts(
        session, lambda: lake.lake_deduplicate(session, lake_dir, output)
    )
    assert_same_rows(rows, run_reference_sql(lake_dir, "lake_deduplicate"))
    assert sum(count >= 8 for count in task_counts) >= 5
    assert len(session.read.parquet(f"{output}/run=1/cleaned").inputFiles()) >= 8


@pytest.fixture
def bucket_dir(tmp_path):
    objects = [
        row
        for minute in range(1, 201)
        for row in minute_file_rows(minute, readings=100)
    ]
    return write_splittable(tmp_path, "archive_objects", objects)


def test_large_bucket_is_read_with_more_partitions_than_cores(
    session, bucket_dir, monkeypatch
):
    cores = session.sparkContext.defaultParallelism
    monkeypatch.setattr(task_sizes, "SPLIT_BYTES", (8 << 10) // cores)
    objects_df = read_archive_objects(session, bucket_dir)
    assert objects_df.rdd.getNumPartitions() > cores and objects_df.count() == 400


def test_sql_lake_writes_large_day_partition_with_multiple_tasks(
    session, bucket_dir, output
):
    assert rows_of(
        archive.lake_sql_job(session, bucket_dir, output).select("readings", "objects")
    ) == [(20_000, 200)]
    assert max(rows_per_file(output, "day=*/*.parquet")) <= 10_000


def test_quality_profile_runs_in_many_small_tasks(session, lake_dir):
    rows, task_counts = collect_with_task_counts(
        session, lambda: lake.lake_quality_profile(session, lake_dir)
    )
    assert_same_rows(rows, run_reference_sql(lake_dir, "lake_quality_profile"))
    assert sum(count >= 8 for count in task_counts) >= 2


def test_large_day_partition_is_compacted_by_multiple_tasks(
    session, bucket_dir, output
):
    assert archive.archive_compaction(session, bucket_dir, output).count() == 20_000
    assert max(rows_per_file(output, "archive_day=*/*.parquet")) <= 10_000


def test_beat_detection_partitions_scale_with_row_count(session, lake_dir):
    marked_df = mark_candidates(lake_readings(session, lake_dir), TRACE_KEYS, 0).where(
        "is_own"
    )
    partition_sizes = [
        count
        for _, count in rows_of(
            marked_df.select(spark_partition_id()).groupBy(1).count()
        )
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) <= 2_500


def test_wave_intervals_scan_stage_has_no_aggregation(session, lake_dir, capsys):
    wave_intervals(session, lake_dir).explain()
    scan_stage = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "FileScan" in scan_stage and "Aggregate" not in scan_stage


@pytest.mark.parametrize(
    "name",
    [
        "wave_intervals",
        "wave_interval_trends",
        "beat_shape_families",
        "baseline_wander_removal",
        "heartbeat_detection",
        "heart_rate_variability",
        "heart_rate_episodes",
        "mains_interference",
    ],
)
def test_waveform_queries_use_small_splits_regardless_of_session_config(
    session, lake_dir, name
):
    _, (count_tasks, _, shuffle_tasks, *_) = collect_with_task_counts(
        session, lambda: all_queries()[name](session, lake_dir)
    )
    assert count_tasks == shuffle_tasks >= 8


def test_small_splits_preserve_rows_without_affecting_session_or_other_scans(
    session, lake_dir
):
    original_conf = session.conf.getAll
    small_split_df, default_df = (
        read(session, lake_dir, "lake_readings")
        for read in (read_in_small_splits, read_table)
    )
    small_split_df.createTempView("fine")
    assert (
        session.conf.getAll == original_conf
        and small_split_df.schema == default_df.schema
    )
    assert (
        session.table("fine").rdd.getNumPartitions() >= 8
        and default_df.rdd.getNumPartitions() == 1
    )
    assert_same_rows(small_split_df, rows_of(default_df))


def test_small_task_session_inherits_config_and_smaller_sizes(session):
    settings = {
        "fs.s3a.endpoint": "store.invalid",
        "spark.sql.files.maxPartitionBytes": "1024",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    assert (
        settings.items() <= task_sizes.small_task_session(session).conf.getAll.items()
    )


def test_readings_with_same_timestamp_are_deduplicated_across_partitions(spark):
    readings_df = create_df(
        spark,
        [("m1", T0, float(mv)) for mv in range(100)],
        "monitor_id string, event_ms long, mv float",
    )
    samples_df = slice_samples(
        readings_df.withColumnRenamed("mv", "ecg_signal").repartition(7), after_ms=1
    )
    assert_same_rows(
        samples_df.select("event_ms", "signal", "is_own"),
        [(T0, 99.0, True), (T0, 99.0, False)],
    )
