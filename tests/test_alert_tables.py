"""Tests for the tables populated from the alert topic, using an embedded in-process database."""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.comparing import assert_same_rows, rows_of
from tests.support.records import T0, Feed, alert, create_df
from wardbeat.functions.times import HOUR_MS
from wardbeat.maintenance.alert_offload import alert_lake, offload_alerts
from wardbeat.operators.alert_messages import ALERT_ROW_SCHEMA
from wardbeat.sources.database import (
    AlertDatabase,
    CatalogAlertTable,
    embedded_database,
)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed.of_alerts(spark, tmp_path)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_database_rejects_wrong_password(database):
    with pytest.raises(Exception, match="authentication"):
        replace(
            database,
            properties={**database.properties, "password": "a made-up wrong one"},
        ).exists()


@pytest.mark.parametrize("in_catalog", [False, True])
def test_offload_interrupted_before_delete_recovers_without_data_loss_or_duplicates(
    spark, database, output, monkeypatch, in_catalog
):
    table = CatalogAlertTable(spark, output) if in_catalog else database
    lake = alert_lake(spark, output)
    start_times = [10_000, T0 - 1, T0 - 1, T0, T0 - 2]
    rows = [
        ("t", 0, offset, "m1", "VOLTAGE_SPIKE", "P1", 2.5, start_ms, start_ms + 10_000)
        for offset, start_ms in enumerate(start_times)
    ]
    table.create_if_missing()
    table.insert_new(create_df(spark, rows[:-1], ALERT_ROW_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(type(table), "delete", Mock(side_effect=InterruptedError))
        offload_alerts(table, lake, T0)
    table.insert_new(create_df(spark, rows[-1:], ALERT_ROW_SCHEMA))
    offload_alerts(table, lake, T0)
    assert rows_of(table.read()) == [rows.pop(3)]
    assert_same_rows(lake.read().drop("slot", "batch_id"), rows)


def test_rows_committed_by_lost_task_are_not_duplicated(spark, database, monkeypatch):
    rows = [
        ("t", 0, offset, "m1", "VOLTAGE_SPIKE", "P1", 2.5, T0, T0 + 10_000)
        for offset in range(3)
    ]
    database.create_if_missing()
    database.insert_new(create_df(spark, rows[:1], ALERT_ROW_SCHEMA))

    # Simulate a race: the first read misses the existing row, as if a lost task committed it just after the read.
    stale_reads = [create_df(spark, [], ALERT_ROW_SCHEMA)]
    original_read = AlertDatabase._read_between
    monkeypatch.setattr(
        AlertDatabase,
        "_read_between",
        lambda *args: stale_reads.pop() if stale_reads else original_read(*args),
    )
    database.insert_new(create_df(spark, rows, ALERT_ROW_SCHEMA))
    assert_same_rows(database.read(), rows)


def test_alert_from_reset_clock_does_not_widen_deduplication_scan(
    spark, database, monkeypatch
):
    start_times = [10_000, T0 - 48 * HOUR_MS, T0]
    rows = [
        ("t", 0, offset, "m1", "VOLTAGE_SPIKE", "P1", 2.5, start_ms, start_ms + 10_000)
        for offset, start_ms in enumerate(start_times)
    ]
    database.create_if_missing()
    database.insert_new(create_df(spark, rows, ALERT_ROW_SCHEMA))

    scanned_rows = []
    original_read = AlertDatabase._read_between

    def spy_read_between(self, spans):
        scanned_rows.extend(rows_of(original_read(self, spans)))
        return original_read(self, spans)

    monkeypatch.setattr(AlertDatabase, "_read_between", spy_read_between)
    database.insert_new(create_df(spark, rows[::2], ALERT_ROW_SCHEMA))
    assert_same_rows(scanned_rows, rows[::2])
    assert_same_rows(database.read(), rows)
    assert len(set(rows_of(database.read().select(spark_partition_id())))) == 3
