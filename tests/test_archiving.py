"""Tests for the streaming archive stage and the archive it writes."""

import hashlib
from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    rows_of,
)
from tests.support.records import (
    T0,
    Feed,
    delete_last_commit,
    message,
    reading,
    sidecar_for,
    write_table,
)
from wardbeat import storage
from wardbeat.maintenance.export import export_archive
from wardbeat.operators.bucket_checks import verify_checksums
from wardbeat.plans.jobs.queries import archive_bucket_export, patient_archive_job
from wardbeat.schemas import ARCHIVE_COLUMNS
from wardbeat.sources import archive as archive_module
from wardbeat.sources.archive import BY_MONITOR
from wardbeat.sources.bucket import read_bucket
from wardbeat.streaming import archiving
from wardbeat.streaming.archiving import (
    emit_names,
    start_archiving,
    uploaded_objects,
    window_archive,
)
from wardbeat.streaming.ingest import start_ingest
from wardbeat.streaming.runner import JobFailedError, StreamingJob

FIRST_MINUTE = "2024-03-08_00-01-00"


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


def run_archiving(spark, feed, output, **options):
    with StreamingJob(spark, output) as job:
        start_archiving(job, start_ingest(job, feed.source.stream()), **options)


def test_manifest_matches_stored_files(spark, data_dir, output):
    assert_matches_reference_sql(
        patient_archive_job(spark, data_dir, output).drop("md5"),
        data_dir,
        "patient_archive_objects",
    )
    archive = window_archive(spark, output)
    for entry in archive.objects().collect():
        file = Path(archive.data.path, entry.file)
        digest = hashlib.md5(file.read_bytes()).hexdigest()
        assert (entry.md5, entry.md5_line) == (digest, f"{digest}  {file.name}")
        tags = {"patient_id": entry.object_key, "timestamp": entry.window_end}
        assert entry.tags.asDict() == tags | {"data_type": "ecg_signal"}
        assert entry.sidecar_tags.asDict() == tags | {"data_type": "ecg_checksum"}
        footer = pq.read_metadata(file)
        assert tuple(footer.schema.names[:7]) == ARCHIVE_COLUMNS
        assert footer.row_group(0).column(0).compression == "SNAPPY"


def test_fetches_object_by_patient_and_minute(spark, feed, output):
    feed.send(
        reading(0, 0.5, patient_id="a/b ß"),
        reading(1),
        reading(60_000, patient_id="a/b ß"),
    )
    run_archiving(spark, feed, output)
    archive = window_archive(spark, output)
    assert rows_of(archive.fetch("a/b ß", FIRST_MINUTE)) == [
        ("m1", "a/b ß", "ICU", str(T0), 0.5, "II", 500)
    ]
    with pytest.raises(KeyError):
        archive.fetch("a/b ß", "2024-03-08_00-02-00")


def test_emits_names_of_all_written_objects(spark, feed, output):
    names = []
    monitors = [f"m{i:02}" for i in range(30)]
    feed.send(
        *[reading(0, monitor_id=monitor) for monitor in monitors], reading(60_000)
    )
    run_archiving(
        spark,
        feed,
        output,
        layout=BY_MONITOR,
        on_archived=partial(emit_names, emit=names.append),
    )
    assert sorted(names) == [
        f"{monitor}_{FIRST_MINUTE}.parquet" for monitor in monitors
    ]


def test_object_exceeding_chunk_and_file_limits_gets_one_dedicated_file(
    spark, feed, output, monkeypatch
):
    monkeypatch.setattr(archiving, "OFFSETS_PER_CHUNK", 4)
    monkeypatch.setattr(archive_module, "_LARGE_FILE_ROWS", 50)
    feed.send(
        *[reading(0, 0.0), reading(0, -0.0)] * 200,
        *[reading(0, 0.5, patient_id="P2")] * 50,
        reading(60_000),
    )
    run_archiving(spark, feed, output)
    archive = window_archive(spark, output)
    signal_counts = {}
    for entry in archive.objects().collect():
        file = Path(archive.data.path, entry.file)
        assert entry.md5 == hashlib.md5(file.read_bytes()).hexdigest()
        signal_counts[entry.object_key, entry.row_count] = Counter(
            map(str, pq.ParquetFile(file).read()["ecg_signal"])
        )
    assert signal_counts == {
        ("P1", 400): {"0.0": 200, "-0.0": 200},
        ("P2", 50): {"0.5": 50},
    }


def test_streaming_job_exports_to_bucket_and_rerun_rewrites_nothing(
    spark, output, tmp_path
):
    safe_ids = ["P1", "_under", "tmp", "x" * 100]
    unsafe_ids = ["../outside", "", "x" * 101, "a b"]
    values = [
        *(
            reading(ms, ms, patient_id=key)
            for key in safe_ids + unsafe_ids
            for ms in (1, 1, 2)
        ),
        reading(60_000),
        None,
    ]
    write_table(
        tmp_path,
        "ecg_messages",
        [message(offset, value) for offset, value in enumerate(values)],
    )
    rows = archive_bucket_export(spark, str(tmp_path), output).collect()
    bucket = Path(output, "bucket")
    assert sorted(row.patient_id for row in rows) == sorted(safe_ids + unsafe_ids)
    for row in rows:
        content = (bucket / row.file_path).read_bytes()
        assert (
            row.object_name
            == f"{row.patient_id}/{row.patient_id}_{FIRST_MINUTE}.parquet"
        )
        assert (row.file_path == row.object_name) == (row.patient_id in safe_ids)
        assert (row.row_count, row.min_signal, row.max_signal, row.status) == (
            3,
            1,
            2,
            "OK",
        )
        assert (
            row.sidecar_text.encode() == sidecar_for(row.file_path, content)
            and row.md5 == row.sidecar_text[:32]
        )
    tags = (
        uploaded_objects(spark, output)
        .read()
        .where("tags.patient_id = 'P1'")
        .select("tags.*")
    )
    assert_same_rows(
        tags, [("P1", FIRST_MINUTE, "ecg_signal"), ("P1", FIRST_MINUTE, "ecg_checksum")]
    )

    mtimes = {file: file.stat().st_mtime_ns for file in bucket.glob("*/*")}
    delete_last_commit(output, "archive_by_patient_id")
    assert_same_rows(archive_bucket_export(spark, str(tmp_path), output), rows)
    assert {
        file: file.stat().st_mtime_ns for file in bucket.glob("*/*")
    } == mtimes and len(mtimes) == 16


@pytest.mark.parametrize("data_dir", ["recorded", "empty"], indirect=True)
def test_bucket_contains_archived_objects(spark, data_dir):
    actual = archive_bucket_export(spark, data_dir).toArrow()
    columns = ["object_name", "row_count", "max_signal"]
    assert_same_rows(
        actual.select(columns),
        run_reference_sql(data_dir, "patient_archive_objects").select(columns),
    )
    assert set(actual["status"].to_pylist()) <= {"OK"}


def test_export_writes_each_object_once_under_its_object_name(
    spark, feed, output, tmp_path
):
    unsafe_ids = ["../outside", "", "tmp"]
    feed.send(
        reading(0),
        reading(1),
        *(reading(0, patient_id=key) for key in unsafe_ids),
        reading(60_000),
    )
    run_archiving(spark, feed, output)
    archive = window_archive(spark, output)
    bucket = tmp_path / "my bucket"
    assert export_archive(archive, str(bucket), date(2024, 3, 9)) == 0
    assert export_archive(archive, str(bucket)) == 8
    assert export_archive(archive, str(bucket)) == 0

    name = f"P1/P1_{FIRST_MINUTE}.parquet"
    assert_same_rows(pq.read_table(bucket / name), archive.fetch("P1", FIRST_MINUTE))
    assert (bucket / f"{name}.md5").read_bytes() == sidecar_for(
        name, (bucket / name).read_bytes()
    )
    report = verify_checksums(read_bucket(spark, str(bucket)), misplaced=False)
    assert rows_of(report.select("status")) == [("OK",)] * 4


@pytest.mark.usefixtures("no_folder_renames")
@pytest.mark.parametrize("failing_table", ["data", "manifest"])
def test_failed_write_is_not_listed_and_recovers_on_rerun(
    spark, feed, output, monkeypatch, failing_table
):
    publish_text = storage.publish_text

    def failing_publish_text(session, path, text):
        if f"/{failing_table}/" in path:
            raise OSError("made-up outage")
        return publish_text(session, path, text)

    feed.send(reading(0), reading(60_000))
    with monkeypatch.context() as patch, pytest.raises(JobFailedError):
        patch.setattr(storage, "publish_text", failing_publish_text)
        run_archiving(spark, feed, output)
    archive = window_archive(spark, output)
    assert archive.objects().isEmpty()
    run_archiving(spark, feed, output)
    assert archive.readings().count() == 1
    assert rows_of(archive.verify().select("status", "objects")) == [("OK", 1)]


def test_verify_detects_changed_missing_and_unlisted_files(spark, feed, output):
    feed.send(*(reading(day * 86_400_000) for day in range(4)))
    run_archiving(spark, feed, output)
    archive = window_archive(spark, output)
    changed, moved, _ = sorted(Path(archive.data.path).glob("batch=*/*/*.parquet"))
    changed.write_bytes(changed.read_bytes() + b"!")
    changed.with_name(f".{changed.name}.crc").unlink()
    moved.rename(moved.with_name("stray.parquet"))
    assert_same_rows(
        archive.verify().select("status"),
        [("CHANGED",), ("MISSING",), ("NEW",), ("OK",)],
    )
