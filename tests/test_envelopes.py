"""Round-trip tests for publishing and repairing message envelopes."""

import json
from pathlib import Path

import pytest

from tests.support.comparing import (
    assert_matches_reference_sql,
    run_reference_sql,
    rows_of,
)
from tests.support.records import FIELD_LIST, create_df, messages
from wardbeat.operators.envelopes import repair_envelopes
from wardbeat.plans.alerts.queries import alert_wire_messages
from wardbeat.plans.jobs.queries import envelope_publish_job
from wardbeat.plans.messages.queries import envelope_repair
from wardbeat.schemas import READING_FIELDS, TABLE_SCHEMAS
from wardbeat.sources.tables import read_table, stream_table
from wardbeat.sources.topics import TopicFolder
from wardbeat.streaming.publishing import start_publishing, unpublished_readings
from wardbeat.streaming.runner import StreamingJob

with_schema_files = pytest.mark.parametrize(
    "data_dir", ["recorded", "odd"], indirect=True
)


@with_schema_files
def test_each_gateway_reading_is_published_unchanged_or_quarantined(
    spark, data_dir, output
):
    published_df = envelope_publish_job(spark, data_dir, output)
    assert_matches_reference_sql(
        published_df.drop("msg_value"), data_dir, "published_readings"
    )
    expected_by_id = {
        row["reading_id"]: row
        for row in run_reference_sql(data_dir, "published_readings").to_pylist()
    }
    for reading_id, text in rows_of(published_df.select("reading_id", "msg_value")):
        envelope = json.loads(text)
        assert envelope["schema"] == {"type": "struct", "fields": FIELD_LIST}
        assert list(envelope["payload"].items()) == [
            (name, expected_by_id[reading_id][name]) for name in READING_FIELDS
        ]
    quarantined_count = unpublished_readings(spark, output).read().count()
    assert (
        len(expected_by_id) + quarantined_count
        == read_table(spark, data_dir, "gateway_readings").count()
    )


@pytest.mark.parametrize(
    "files",
    [[], [("schema_0.avsc", '{"fields": [')], [("schema_0.avsc", '{"fields": []}')]],
)
def test_publishing_requires_valid_schema_file(spark, datasets, output, files):
    readings = stream_table(spark, datasets["odd"], "gateway_readings")
    with pytest.raises(ValueError, match="schema_0.avsc"):
        start_publishing(
            StreamingJob(spark, output),
            readings,
            create_df(spark, files, TABLE_SCHEMAS["schema_files"]),
        )
    assert not Path(output).exists()


def reference_repair(message):
    """Return (repair type, renamed key count, repaired message), or None if no repair is needed or possible."""
    payload = message.get("payload", message)
    if "schema" not in message:
        is_reading = isinstance(payload, dict) and set(READING_FIELDS) <= set(payload)
        envelope = {
            "schema": {"type": "struct", "fields": FIELD_LIST},
            "payload": payload,
        }
        return ("wrapped", 0, envelope) if is_reading else None
    match message:
        case {"payload": dict(), "schema": {"fields": list(fields)}} if all(
            isinstance(field, dict) for field in fields
        ):
            misnamed_fields = [
                field for field in fields if "name" in field and "field" not in field
            ]
            for field in misnamed_fields:
                field["field"] = field.pop("name")
            return (
                ("renamed", len(misnamed_fields), message) if misnamed_fields else None
            )
    return None


@with_schema_files
def test_repair_is_minimal_and_idempotent(spark, data_dir, output):
    expected = {}
    for row in run_reference_sql(data_dir, "opened_messages").to_pylist():
        message = None if row["unreadable"] else json.loads(row["text"])
        if isinstance(message, dict) and (repair := reference_repair(message)):
            field_names = [
                field.get("field") for field in repair[2]["schema"]["fields"]
            ]
            expected[row["topic"], row["partition_id"], row["msg_offset"]] = (
                *repair[:2],
                field_names,
                repair[2],
            )
    repairs = rows_of(envelope_repair(spark, data_dir, output))
    assert {row[:3]: (*row[3:6], json.loads(row[6])) for row in repairs} == expected

    replayed_df = TopicFolder(spark, f"{output}/run=1/replay_topics").read()
    assert replayed_df.count() == len(expected) > 0
    assert repair_envelopes(replayed_df, json.dumps(FIELD_LIST)).isEmpty()
    assert {topic for (topic,) in rows_of(replayed_df.select("topic"))} == {
        position[0] for position in expected
    }


def test_alerts_match_wire_format(spark, data_dir):
    keys = ["monitor_id", "alert_type", "max_ecg_sinal", "room", "start", "end"]
    field_types = ["string", "string", "double", "string", "int64", "int64"]
    fields = [
        {"field": key, "type": field_type, "optional": key == "room"}
        for key, field_type in zip(keys, field_types)
    ]
    columns = [
        "monitor_id",
        "alert_type",
        "max_ecg_signal",
        "patient_id",
        "start_ms",
        "end_ms",
    ]
    alerts = {
        (row[0], row[4]): row
        for row in rows_of(
            run_reference_sql(data_dir, "spike_alerts_backfill").select(columns)
        )
    }
    for row in alert_wire_messages(spark, data_dir).collect():
        values = alerts.pop((row.monitor_id, row.start_ms))
        assert (
            row.monitor_id,
            row.alert_type,
            row.max_ecg_sinal,
            row.room,
            row.start_ms,
            row.end_ms,
        ) == values
        assert (
            list(json.loads(row.wire_value).items())
            == list(zip(row.wire_keys, values))
            == list(zip(keys, values))
        )
        envelope = {
            "schema": {"type": "struct", "fields": fields},
            "payload": dict(zip(keys, values)),
        }
        assert json.loads(row.envelope_value) == envelope
    assert not alerts


def test_repair_preserves_json_literals(spark):
    literals = [
        "1e999",
        "500.0",
        "1" * 41,
        "-0.0",
        "[1.10,-2E+3]",
        '"7, 8"',
        r'"\ud800\\udc00"',
        "true",
    ]
    payload = (
        "{"
        + ",".join(
            f'"{key}":{value}'
            for key, value in zip([*READING_FIELDS, "more"], literals)
        )
        + "}"
    )
    malformed = [
        f'{{"schema":{{"fields":[{{"name":"lead"}}]}},"payload":{payload}}}',
        f'{{"payload":{payload}}}',
        payload,
    ]
    repaired = rows_of(
        repair_envelopes(messages(spark, malformed), json.dumps(FIELD_LIST)).select(
            "repaired_value"
        )
    )
    raw_number_hooks = {
        "parse_float": lambda text: ("number", text),
        "parse_int": lambda text: ("number", text),
    }
    assert [
        json.loads(text, **raw_number_hooks)["payload"] for (text,) in repaired
    ] == [json.loads(payload, **raw_number_hooks)] * 3
