"""Tests for the CLI commands, chained through directories in place of topics."""

import json
from pathlib import Path

import pytest

from tests.support.comparing import assert_same_rows, rows_of
from tests.support.records import (
    FIELD_LIST,
    parquet_bytes,
    payload,
    sidecar_for,
    write_table,
)
from wardbeat.cli import main
from wardbeat.operators.partitions import group_lag
from wardbeat.schemas import reading_schema
from wardbeat.session import default_settings
from wardbeat.sources.database import LOGIN_SETTINGS, URL_SETTING, embedded_database
from wardbeat.sources.topics import TopicFolder
from wardbeat.streaming.bucket_loading import BucketLoader
from wardbeat.streaming.group_commits import commit_table
from wardbeat.streaming.validating import violations


def run(*args):
    return main([str(arg) for arg in args])


def test_end_to_end_from_gateway_to_database_and_archive(spark, tmp_path, capsys):
    write_table(
        tmp_path,
        "gateway_readings",
        [(1, *payload(0, 1.5).values()), (2, *payload(60_000).values())],
    )
    (tmp_path / "schemas").mkdir()
    (tmp_path / "schemas/schema_0.avsc").write_text(
        json.dumps({"fields": FIELD_LIST}, indent=2)
    )
    rooms_dir = tmp_path / "rooms"
    alerts_dir = tmp_path / "alerts"
    output_args = ("--output", tmp_path / "jobs")

    source_args = (
        "--readings",
        tmp_path / "gateway_readings.parquet",
        "--schemas",
        tmp_path / "schemas",
    )
    assert run("publish", *source_args, "--publish-to", rooms_dir, *output_args) == 0
    assert (
        run(
            "alerts",
            "--input",
            rooms_dir,
            "--publish-to",
            alerts_dir,
            "--threshold",
            1,
            "--group",
            "ward",
            *output_args,
        )
        == 0
    )
    lag = group_lag(
        TopicFolder(spark, str(rooms_dir)).read(),
        commit_table(spark, str(output_args[1])).read(),
    )
    assert set(rows_of(lag.select("consumer_group", "unread_messages"))) == {
        ("ward", 0)
    }
    with embedded_database(spark) as database:
        login_settings = {
            LOGIN_SETTINGS[key]: value for key, value in database.properties.items()
        }
        with default_settings(spark, {URL_SETTING: database.url, **login_settings}):
            assert run("sink", "--input", alerts_dir, *output_args) == 0
            assert rows_of(database.read().select("patient_id", "max_ecg_signal")) == [
                ("P1", 1.5)
            ]
            assert run("offload", "--before", "2024-03-09", *output_args) == 0
            assert database.read().isEmpty()

    assert run("validate", "--input", rooms_dir, *output_args) == 0
    assert violations(spark, str(output_args[1])).isEmpty()
    assert run("archive", "--input", rooms_dir, "--print-names", *output_args) == 0
    assert run("ward", "--input", rooms_dir, "--output", tmp_path / "ward") == 0
    stdout = capsys.readouterr().out
    assert "P1/P1_2024-03-08_00-01-00.parquet" in stdout and "ICU_room" in stdout

    assert run("archive", "--input", rooms_dir, "--by", "monitor", *output_args) == 0
    assert (
        run(
            "export",
            "--archive",
            output_args[1],
            "--by",
            "monitor",
            "--bucket",
            tmp_path / "flat",
        )
        == 0
    )
    assert [file.name for file in (tmp_path / "flat").iterdir()] == [
        "m1_2024-03-08_00-01-00.parquet"
    ]


def test_verifies_and_loads_bucket_on_disk(spark, tmp_path):
    content = parquet_bytes([tuple(payload(signal=0.5).values())])
    bucket = tmp_path / "my bucket"
    for name, stored_bytes in (
        ("P 1%/good.parquet", content),
        ("P2/bad.parquet", content + b"!"),
    ):
        Path(bucket, name).parent.mkdir(parents=True)
        Path(bucket, name).write_bytes(stored_bytes)
        Path(bucket, f"{name}.md5").write_bytes(sidecar_for(name, content))
    assert run("verify", "--bucket", bucket, "--report", tmp_path / "report") == 1
    report = spark.read.parquet(str(tmp_path / "report")).select(
        "object_name", "status"
    )
    assert_same_rows(
        report, [("P 1%/good.parquet", "OK"), ("P2/bad.parquet", "CHANGED")]
    )
    assert run("load", "--bucket", bucket, "--output", tmp_path / "load") == 0
    assert rows_of(BucketLoader(spark, str(tmp_path / "load")).summary()) == [
        ("P 1%/good.parquet", 1, 0.5)
    ]


def test_sql_command_queries_files_with_different_schemas(spark, tmp_path):
    row = tuple(payload(signal=0.5).values())
    bucket = tmp_path / "bucket"
    (bucket / "P1").mkdir(parents=True)
    (bucket / "P1/narrow.parquet").write_bytes(parquet_bytes([row]))
    (bucket / "P1/narrow.parquet.md5").write_bytes(b"no Parquet")
    (bucket / "wide.parquet").write_bytes(
        parquet_bytes([row], reading_schema("timestamp", "double", "bigint"))
    )
    command = (
        "sql",
        "SELECT sum(ecg_signal), sum(sampling_rate) FROM ecg_lake WHERE ecg_signal > 0",
        "--bucket",
        bucket,
    )
    assert run(*command, "--result", tmp_path / "whole") == 0

    (bucket / "cut.parquet").write_bytes(parquet_bytes([row])[:-9])
    with pytest.raises(Exception, match="cut.parquet"):
        run(*command)
    assert run(*command, "--skip-broken", "--result", tmp_path / "skipped") == 0
    for result_dir in ("whole", "skipped"):
        assert rows_of(spark.read.parquet(str(tmp_path / result_dir))) == [(1.0, 1_000)]


def test_listed_query_runs_with_arguments(spark, datasets, output, capsys):
    assert run("list") == 0
    assert "alert_threshold_sweep" in capsys.readouterr().out
    query_args = ("--set", "windows_s=[5]", "--set", "thresholds=[1, 3]")
    assert (
        run(
            "query",
            "alert_threshold_sweep",
            "--data",
            datasets["odd"],
            *query_args,
            "--result",
            output,
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output).select("window_s", "threshold"), [(5, 1.0), (5, 3.0)]
    )


def test_invalid_setting_exits_before_writing_output(output, capsys):
    with pytest.raises(SystemExit):
        run("ward", "--input", "unused", "--output", output, "--threshold", 0)
    assert "threshold must be" in capsys.readouterr().err
    assert not Path(output).exists()
