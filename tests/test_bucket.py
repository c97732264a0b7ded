"""Tests for jobs that read bucket files, checked against per-file Python reference implementations."""

import hashlib
import io
import math
import re
from collections import Counter, defaultdict
from pathlib import Path
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.comparing import (
    assert_same_rows,
    run_reference_sql,
    rows_of,
    run_sql,
)
from tests.support.records import (
    T0,
    create_df,
    minute_file_rows,
    ms_to_datetime,
    parquet_bytes,
    payload,
    sidecar_for,
    stamp,
)
from wardbeat.functions.times import utc_ms
from wardbeat.maintenance import compaction
from wardbeat.maintenance.migration import migrate_flat_files
from wardbeat.operators import bucket_checks, parquet_objects
from wardbeat.operators.parquet_objects import unpack_objects
from wardbeat.plans.archive import queries
from wardbeat.plans.lake.queries import patient_erasure
from wardbeat.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, OBJECT_SCHEMA
from wardbeat.sources.batch_tables import BatchTable
from wardbeat.sources.bucket import read_bucket, read_archive_objects


@pytest.fixture
def bucket(data_dir):
    return dict(
        rows_of(
            run_sql(data_dir, "SELECT object_name, object_bytes FROM archive_objects")
        )
    )


@pytest.fixture
def files(bucket):
    """Map each Parquet object's name to its rows, or to None if the object is corrupt."""
    return {
        name: try_read_parquet(content)
        for name, content in bucket.items()
        if name.endswith(".parquet")
    }


def try_read_parquet(content):
    try:
        return rows_of(pq.ParquetFile(io.BytesIO(content)).read(use_threads=False))
    except (pa.ArrowInvalid, OSError):
        return None


def try_parse_time_ms(text):
    if re.fullmatch(r"[0-9]{1,13}", text or ""):
        return int(text)
    try:
        return (
            utc_ms(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def parse_object_name(name):
    match = re.fullmatch(
        r"(.+)_([0-9-]{10})_([0-9-]{8})\.parquet", name.rpartition("/")[2]
    )
    end_ms = match and try_parse_time_ms(f"{match[2]} {match[3].replace('-', ':')}")
    return None if end_ms is None else (match[1], end_ms)


def data_name_for_sidecar(sidecar):
    return re.sub(r"(^|/)tmp/([^/]*)$", r"\1\2", sidecar.removesuffix(".md5"))


def finite_signals(rows):
    return [row[4] for row in rows if row[4] is not None and math.isfinite(row[4])]


def test_catalog_table_is_queryable_and_corrupt_files_are_reported(
    spark, data_dir, files, output
):
    groups = defaultdict(list)
    for name, rows in files.items():
        for row in rows or []:
            if (
                row[1] is not None
                and (event_ms := try_parse_time_ms(row[3])) is not None
            ):
                groups[
                    "patient" if "/" in name else "monitor",
                    row[1],
                    ms_to_datetime(event_ms).date(),
                ].append((*row, name))
    expected = []
    for key, rows in groups.items():
        stats = [
            aggregate(signals) if (signals := finite_signals(rows)) else None
            for aggregate in (min, max, fmean)
        ]
        expected.append((*key, len(rows), len({row[-1] for row in rows}), *stats))
    assert_same_rows(
        queries.lake_sql_job(spark, data_dir, output, table="ecg_lake"), expected
    )
    stored_df = spark.table("ecg_lake").select(*ARCHIVE_COLUMNS)
    assert_same_rows(stored_df, [row for rows in files.values() for row in rows or []])
    spark.sql("DROP TABLE ecg_lake")
    corrupt_files_df = spark.read.parquet(f"{output}/run=1/broken_files")
    assert_same_rows(
        corrupt_files_df, [(name,) for name in files if files[name] is None]
    )


def test_audit_counts_rows_inconsistent_with_object_name(spark, data_dir, files):
    expected = []
    for name, rows in files.items():
        counts = [None] * 4
        if rows is not None:
            times = [
                event_ms
                for row in rows
                if (event_ms := try_parse_time_ms(row[3])) is not None
            ]
            counts[:2] = len(rows), len(rows) - len(times)
            if parsed_name := parse_object_name(name):
                counts[2] = sum(
                    row[1 if "/" in name else 0] != parsed_name[0] for row in rows
                )
                counts[3] = sum(
                    not parsed_name[1] - 60_000 <= event_ms < parsed_name[1]
                    for event_ms in times
                )
        expected.append((name, rows is not None, *counts))
    assert_same_rows(queries.archive_content_audit(spark, data_dir), expected)


def test_compaction_preserves_verified_readings_and_reports_skipped_files(
    spark, data_dir, files, output
):
    verified = {
        name
        for name, status, *_ in rows_of(
            run_reference_sql(data_dir, "checksum_verify_job")
        )
        if status == "OK"
    }
    eligible = {
        name
        for name in verified
        if "/" in name and parse_object_name(name) and files[name] is not None
    }
    expected = [
        (ms_to_datetime(parse_object_name(name)[1] - 60_000).date(), name, *row)
        for name in eligible
        for row in files[name]
    ]
    assert_same_rows(queries.archive_compaction(spark, data_dir, output), expected)
    assert_same_rows(queries.archive_compaction(spark, data_dir, output), expected)
    assert {
        row.object_name for row in spark.read.parquet(f"{output}/held_back").collect()
    } == files.keys() - eligible
    checksum_lines = {
        f"{row.md5_line}\n".encode()
        for row in spark.read.parquet(f"{output}/checksums").collect()
    }
    assert checksum_lines == {
        sidecar_for(file.name, file.read_bytes())
        for file in Path(output, "daily").rglob("*.parquet")
    }


def test_migration_merges_both_layouts_and_is_idempotent(
    spark, data_dir, files, output
):
    counts_by_target = defaultdict(Counter)
    for row in (
        row for name, rows in files.items() if "/" not in name for row in rows or []
    ):
        if row[1] and (event_ms := try_parse_time_ms(row[3])) is not None:
            target = f"{row[1]}/{row[1]}_{stamp(event_ms - event_ms % 60_000 + 60_000)}.parquet"
            counts_by_target[target][repr(row).replace("-0.0,", "0.0,")] += 1
    expected = []
    for name, source_counts in counts_by_target.items():
        existing_counts = Counter(
            repr(row).replace("-0.0,", "0.0,") for row in files.get(name) or []
        )
        expected.append(
            (
                name,
                source_counts.total(),
                existing_counts.total(),
                (source_counts | existing_counts).total(),
            )
        )
    assert_same_rows(
        queries.archive_layout_migration(spark, data_dir, output), expected
    )

    written_df = spark.read.parquet(f"{output}/run=1/objects")
    assert_same_rows(
        bucket_checks.verify_checksums(written_df).select("status"),
        [("OK",)] * len(expected),
    )
    migrated_df = (
        read_archive_objects(spark, data_dir)
        .join(written_df, "object_name", "left_anti")
        .unionByName(written_df)
    )
    rerun_df = migrate_flat_files(migrated_df, f"{output}-again")
    assert_same_rows(
        rerun_df.select("object_name", "row_count"),
        [(row[0], row[3]) for row in expected],
    )


def test_backfill_leaves_no_missing_sidecars(spark, data_dir, output):
    backfilled_df = queries.sidecar_backfill(spark, data_dir, output)
    stored_df = spark.read.parquet(f"{output}/run=1/objects")
    expected = [
        (*row, "ecg_checksum")
        for row in rows_of(backfilled_df.select("sidecar_name", "sidecar_bytes"))
    ]
    assert_same_rows(
        stored_df.select("object_name", "object_bytes", "tags.data_type"), expected
    )
    assert bucket_checks.missing_sidecars(
        read_archive_objects(spark, data_dir).unionByName(stored_df)
    ).isEmpty()


def is_erased(patient_id):
    return (patient_id or "").strip(" ").upper() == "P0000077"


def test_unpacks_large_files_and_files_with_different_schemas(spark):
    other_schema = (
        "sampling_rate bigint, ecg_signal double, patient_id string, note string"
    )
    other_file = parquet_bytes([(500, 2.5, "P1", "extra")], other_schema)
    large_file = parquet_bytes([("m1", "P2", "ICU", "0", 0.5, "II", 500)] * 70_000)
    rows = [
        ("a.parquet", large_file),
        ("b.parquet", other_file),
        ("c.parquet", large_file),
    ]
    unpacked_df = unpack_objects(
        create_df(spark, rows, "object_name string, object_bytes binary").coalesce(1)
    )
    assert_same_rows(
        unpacked_df.groupBy(
            "object_name", "monitor_id", "ecg_signal", "sampling_rate"
        ).count(),
        [
            ("a.parquet", "m1", 0.5, 500, 70_000),
            ("b.parquet", None, 2.5, 500, 1),
            ("c.parquet", "m1", 0.5, 500, 70_000),
        ],
    )


def test_incomplete_compaction_is_not_published_and_rerun_reads_only_new_files(
    spark, output, monkeypatch
):
    archive = compaction.CompactedArchive(spark, output)
    original_stage = BatchTable.stage
    unpacked_names = []
    initial_rows = minute_file_rows(1, readings=3)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="don't hold the rows"
    ):
        patch.setattr(
            BatchTable,
            "stage",
            lambda table, df, batch_id: original_stage(table, df.limit(2), batch_id),
        )
        archive.compact(create_df(spark, initial_rows, OBJECT_SCHEMA))
    assert archive.readings().isEmpty()

    def spy_unpack_objects(files, *passthrough_columns, **options):
        unpacked_names.append(rows_of(files.select("object_name")))
        return unpack_objects(files, *passthrough_columns, **options)

    monkeypatch.setattr(compaction, "unpack_objects", spy_unpack_objects)
    archive.compact(create_df(spark, initial_rows, OBJECT_SCHEMA))
    archive.compact(create_df(spark, initial_rows + minute_file_rows(2), OBJECT_SCHEMA))
    assert archive.readings().count() == 4
    assert unpacked_names == [[minute_file_rows(minute)[0][:1]] for minute in (1, 2)]


def test_report_job_writes_one_version_per_run(spark, datasets, output):
    first, second = (
        queries.checksum_verify_job(spark, datasets["odd"], output) for _ in range(2)
    )
    assert_same_rows(first, second)
    assert sorted(run_dir.name for run_dir in Path(output).iterdir()) == [
        "run=1",
        "run=2",
    ]


def test_lake_job_writes_one_file_per_day_and_retains_only_named_table(
    spark, datasets, output
):
    initial_tables = [table.name for table in spark.catalog.listTables()]
    queries.lake_sql_job(spark, datasets["recorded"], output)
    assert {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in Path(output).rglob("day=*")
    } == {1}
    assert_same_rows(
        *(
            queries.lake_sql_job(spark, datasets["odd"], output, table="kept_lake")
            for _ in range(2)
        )
    )
    assert sorted(table.name for table in spark.catalog.listTables()) == sorted(
        [*initial_tables, "kept_lake"]
    )


def test_pack_objects_expands_copies_across_row_groups(spark):
    df = create_df(
        spark,
        [(*payload(0).values(), 600_000), (*payload(1).values(), 2)],
        f"{ARCHIVE_SCHEMA}, copies long",
    )
    [(_, content)] = rows_of(parquet_objects.pack_objects(df, "patient_id"))
    file = pq.ParquetFile(io.BytesIO(content))
    assert file.num_row_groups == 3
    assert Counter(file.read()["timestamp"].to_pylist()) == {
        str(T0): 600_000,
        str(T0 + 1): 2,
    }


def test_reports_all_gaps_and_missing_files(spark):
    stored_rows = [
        entry for minute in (1, 2, 13, 15, 5000) for entry in minute_file_rows(minute)
    ]
    missing_minutes = [*range(3, 13), 6000]
    objects = create_df(
        spark,
        stored_rows + [minute_file_rows(minute)[1] for minute in missing_minutes],
        OBJECT_SCHEMA,
    )

    def make_finding(kind, first, last, sidecar_count, name=None):
        return (
            kind,
            "patient",
            "P1",
            T0 + first * 60_000,
            T0 + last * 60_000,
            last - first + 1,
            sidecar_count,
            name,
        )

    expected = [
        make_finding("hole", 3, 12, 10),
        make_finding("hole", 14, 14, 0),
        make_finding("hole", 16, 4999, 0),
    ]
    expected += [
        make_finding("lost_file", minute, minute, 1, minute_file_rows(minute)[0][0])
        for minute in missing_minutes
    ]
    assert_same_rows(bucket_checks.missing_windows(objects), expected)


def test_checksum_verification_includes_empty_and_hidden_files(spark, tmp_path):
    files = {
        "_P1/_a.parquet": (b"a", b"a"),
        ".b.parquet": (b"b", b"b"),
        "P2/cut.parquet": (b"", b"c"),
    }
    for name, (content, original) in files.items():
        Path(tmp_path, name).parent.mkdir(exist_ok=True)
        Path(tmp_path, name).write_bytes(content)
        Path(tmp_path, f"{name}.md5").write_bytes(sidecar_for(name, original))
    Path(tmp_path, "empty.parquet").touch()
    report = bucket_checks.verify_checksums(read_bucket(spark, str(tmp_path))).select(
        "object_name", "status"
    )
    assert_same_rows(
        report, zip([*files, "empty.parquet"], ["OK", "OK", "CHANGED", "NEW"])
    )
