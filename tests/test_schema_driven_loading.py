"""Tests for SchemaDrivenTable, which derives its columns from the schemas embedded in messages."""

import json
import math
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

from tests.support.comparing import assert_same_rows, run_reference_sql, rows_of
from tests.support.records import Feed, envelope, delete_last_commit, reading
from wardbeat.plans.jobs.queries import schema_driven_ingest
from wardbeat.sources.batch_tables import BatchTable
from wardbeat.streaming.runner import StreamingJob
from wardbeat.streaming.schema_driven_loading import SchemaDrivenTable

TYPE_CHECKS = {
    "string": lambda value: isinstance(value, str),
    "boolean": lambda value: isinstance(value, bool),
    "double": lambda value: type(value) in (int, float)
    and math.isfinite(float(str(value))),
    "int": lambda value: type(value) is int and -(2**31) <= value < 2**31,
    "int32": lambda value: type(value) is int and -(2**31) <= value < 2**31,
    "int64": lambda value: type(value) is int and -(2**63) <= value < 2**63,
}


def plain_row(message):
    """Return the payload values keyed by (field name, storage type), or None if the message is invalid."""
    match message:
        case {
            "schema": {"type": "struct", "fields": [_, *_] as fields},
            "payload": dict(payload),
        }:
            row = {}
        case _:
            return None
    for definition in fields:
        match definition:
            case {
                "field": str(name),
                "type": str(field_type),
            } if field_type in TYPE_CHECKS and name not in dict(row.keys()):
                value = payload.get(name)
                if not (
                    definition.get("optional") is True
                    if value is None
                    else TYPE_CHECKS[field_type](value)
                ):
                    return None
                row[name, "bigint" if field_type.startswith("int") else field_type] = (
                    value
                )
            case _:
                return None
    return row


def single_field_envelope(name, field_type, value, **field_options):
    return envelope(
        {name: value, "undeclared": 1},
        [{"field": name, "type": field_type, **field_options}],
    )


def test_column_profile_matches_python_reference(spark, data_dir):
    texts = [
        row["text"]
        for row in run_reference_sql(data_dir, "opened_messages").to_pylist()
        if not row["unreadable"]
    ]
    rows = list(filter(None, map(plain_row, map(json.loads, texts))))
    values_by_column = defaultdict(list)
    for row in rows:
        for column, value in row.items():
            values_by_column[column] += [] if value is None else [value]
    expected = [
        (*column, len(values), len(rows) - len(values), len(set(values)))
        for column, values in values_by_column.items()
    ]
    assert_same_rows(schema_driven_ingest(spark, data_dir), expected)


def test_schema_evolution_adds_declared_columns_without_type_coercion(
    spark, tmp_path, output
):
    feed = Feed(spark, tmp_path)
    table = SchemaDrivenTable(spark, output)

    def ingest(*messages):
        feed.send(*messages)
        with StreamingJob(spark, output) as job:
            table.start(job, feed.source.stream())

    rejected_by_reason = {
        "wrong_type": [
            single_field_envelope("a", "int", 2**31),
            single_field_envelope("a", "int64", 5.0),
            single_field_envelope("a", "double", "1"),
        ],
        "missing_value": [single_field_envelope("a", "string", None, optional="true")],
        "bad_definition": [
            single_field_envelope("a", "float", 1),
            envelope({}, [{"name": "a", "type": "int"}]),
            envelope({}, [1]),
        ],
        "declared_twice": [envelope({"a": 1}, [{"field": "a", "type": "int"}] * 2)],
        "no_fields": [envelope({}, [])],
        "not_struct": [envelope({}, kind="map")],
        "no_envelope": ["[]"],
    }
    ingest(
        single_field_envelope("level", "int32", -5),
        single_field_envelope("level", "int64", 2**40),
    )
    delete_last_commit(output, "records")
    name_collision_messages = [
        single_field_envelope("Level", "double", 7),
        single_field_envelope("level", "boolean", None, optional=True),
    ]
    ingest(
        *name_collision_messages,
        single_field_envelope("topic", "string", ""),
        single_field_envelope("a.b `c`", "boolean", False),
        *sum(rejected_by_reason.values(), []),
    )

    assert table.columns() == [
        ("level", "bigint", "level"),
        ("Level", "double", "level_2"),
        ("a.b `c`", "boolean", "a_b_c"),
        ("level", "boolean", "level_4"),
        ("topic", "string", "topic_5"),
    ]
    stored_rows = [row[3:] for row in sorted(rows_of(table.read()))]
    non_null_values = [
        {index: value for index, value in enumerate(row) if value is not None}
        for row in stored_rows
    ]
    assert non_null_values == [{0: -5}, {0: 2**40}, {1: 7.0}, {}, {4: ""}, {2: False}]
    expected_quarantine = [
        (reason, text.encode())
        for reason, texts in rejected_by_reason.items()
        for text in texts
    ]
    assert_same_rows(
        table.quarantine.read().select("reason", "msg_value"), expected_quarantine
    )


def test_batch_loads_from_compact_temp_files_and_deletes_them(
    spark, tmp_path, output, monkeypatch
):
    feed = Feed(spark, tmp_path)
    table = SchemaDrivenTable(spark, output)
    original_stage = BatchTable.stage
    file_sizes = {}

    def spy_on_stage(target_table, df, batch_id):
        if target_table.path.endswith("/records"):
            files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
            file_sizes.update({file: file.stat().st_size for file in files})
        return original_stage(target_table, df, batch_id)

    monkeypatch.setattr(BatchTable, "stage", spy_on_stage)
    feed.send(*map(reading, range(2_000)))
    with StreamingJob(spark, output) as job:
        table.start(job, feed.source.stream())
    assert table.read().count() == 2_000
    assert 0 < sum(file_sizes.values()) < 2_000 * 50
    assert not any(file.exists() for file in file_sizes)
