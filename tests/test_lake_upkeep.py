"""Tests for the output and idempotency of the lake maintenance jobs."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support.comparing import assert_same_rows, rows_of
from tests.support.records import T0, create_df, sidecar_for
from wardbeat.functions.times import DAY_MS
from wardbeat.maintenance import export, lake_merge
from wardbeat.maintenance.alert_backfill import backfill_alerts
from wardbeat.maintenance.deduplication import drop_duplicate_readings
from wardbeat.operators.readings import usable_readings
from wardbeat.plans.lake.queries import lake_retention
from wardbeat.schemas import LAKE_SCHEMA, TABLE_SCHEMAS
from wardbeat.sources.tables import read_table


def row(event_time, signal, monitor_id="m1"):
    return (
        monitor_id,
        "P1",
        "ICU",
        event_time if isinstance(event_time, str) else str(T0 + event_time),
        signal,
        "II",
        500,
    )


def test_backfill_overwrites_only_input_days_even_without_alerts(spark, output):
    def run_backfill(*rows):
        table = backfill_alerts(
            usable_readings(create_df(spark, rows, LAKE_SCHEMA)), output
        )
        return sorted(
            peak for (peak,) in rows_of(table.current().select("max_ecg_signal"))
        )

    assert run_backfill(row(0, 3.0), row(DAY_MS, 4.0), row(2 * DAY_MS, 5.0)) == [
        3.0,
        4.0,
        5.0,
    ]
    assert run_backfill(row(0, 3.5), row(DAY_MS, 0.7)) == [3.5, 5.0]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, output):
    unchanged_rows = [
        row("never", 1.0),
        row("never", 1.0),
        row(0, 1.0, None),
        row(DAY_MS, 1.0),
    ]
    stale_rows = [row(0, 1.0), row("2024-03-08 00:00:00", 2.0)]
    lake_merge.import_lake(
        create_df(spark, [*unchanged_rows, *stale_rows], LAKE_SCHEMA), output
    )
    incoming_rows = [
        (1, *row(0, 3.0)),
        (2, *row(0, 4.0)),
        (3, *row(0, 1e39)),
        (4, *row(1, 5.0)),
    ]
    gateway_df = create_df(spark, incoming_rows, TABLE_SCHEMAS["gateway_readings"])
    table = lake_merge.daily_lake(spark, output)
    for expected_counts in ((1, 1, 2), (0, 2, 2)):
        assert rows_of(
            lake_merge.merge_gateway_readings(gateway_df, output).drop(
                "monitor_id", "day"
            )
        ) == [expected_counts]
        assert_same_rows(
            table.current().drop("event_ms", "day"),
            [*unchanged_rows, row(0, 4.0), row(1, 5.0)],
        )
    assert [
        partition_dir.name for partition_dir in Path(table.batch_path(1)).glob("day=*")
    ] == ["day=2024-03-08"]
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert set(rows_of(quarantine_df.select("ecg_signal", "reason"))) == {
        (1e39, "bad_signal")
    }


def test_deduplication_keeps_null_key_rows_and_is_idempotent(spark):
    duplicates = [
        row(0, 0.0),
        row("2024-03-08 00:00:00", -0.0),
        *[row(0, float("nan"))] * 2,
        *[row(0, None)] * 2,
    ]
    deduplicated_df = drop_duplicate_readings(
        create_df(
            spark,
            [*duplicates, *[row("never", 1.0)] * 2, *[row(0, 1.0, None)] * 2],
            LAKE_SCHEMA,
        )
    )
    assert (
        deduplicated_df.count() == drop_duplicate_readings(deduplicated_df).count() == 7
    )


def test_retention_accounts_for_every_input_row(spark, datasets, output):
    lake_retention(spark, datasets["odd"], output)
    table_names = "raw", "summaries", "quarantine"
    raw_df, summaries_df, quarantine_df = (
        spark.read.parquet(f"{output}/run=1/{name}") for name in table_names
    )
    summarised_count = sum(summary.readings for summary in summaries_df.collect())
    assert (
        raw_df.count() + summarised_count + quarantine_df.count()
        == read_table(spark, datasets["odd"], "lake_readings").count()
    )


def test_exported_files_are_in_sample_order_and_match_checksums(
    spark, output, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(export, "MAX_ROWS_PER_FILE", 40)
    lake_df = create_df(
        session,
        [row(i * 7 % 600, 0.5) for i in range(600)] + [row(5, 0.5)] * 300,
        LAKE_SCHEMA,
    )
    export.export_trace(lake_df, "P1", T0, T0 + 500, output)
    files = sorted(Path(output, "samples").glob("*.parquet"))
    samples = [sample[:2] for file in files for sample in rows_of(pq.read_table(file))]
    assert samples == list(
        enumerate(sorted([*range(T0, T0 + 500), *[T0 + 5] * 300]), start=1)
    )
    checksum_lines = {
        f"{line}\n".encode()
        for (line,) in rows_of(
            spark.read.parquet(f"{output}/checksums").select("md5_line")
        )
    }
    assert checksum_lines == {
        sidecar_for(file.name, file.read_bytes()) for file in files
    }
