"""Tests for message validation. The invalid messages are synthetic and deliberately malformed."""

import pytest

from tests.support.comparing import assert_same_rows, rows_of
from tests.support.records import envelope, create_df, messages, ms_to_datetime, reading
from wardbeat.operators.validation import validate
from wardbeat.schemas import TABLE_SCHEMAS
from wardbeat.sources.batch_tables import BatchTable
from wardbeat.streaming.validating import resume_validation


def declared(field_type, value):
    return envelope({"x": value}, [{"field": "x", "type": field_type}])


CASES = [
    (reading(), []),
    (None, [("null_value", "", "INFO")]),
    (b"\x80\x81", [("not_utf8", "", "ERROR")]),
    (reading() + " ack", [("not_json", "", "ERROR")]),
    ('{"payload": {}}', [("plain_json", "", "WARNING")]),
    ('{"schema": null, "payload": {}}', [("unexpected", "", "ERROR")]),
    (envelope({}, ["x"]), [("unexpected", "", "ERROR")]),
    (
        envelope({"x": 1}, [], "record"),
        [("not_struct", "", "WARNING"), ("extra_field", "x", "WARNING")],
    ),
    (
        envelope({"a": 1, "b": 2}, [{"name": "a"}, {"name": "b"}, {}]),
        [("name_key", "a", "CRITICAL")],
    ),
    (envelope({"a": 1}, [{"field": None, "name": "a"}]), []),
    (
        envelope({"X": 1}, [{"field": "x"}]),
        [("missing_required", "x", "ERROR"), ("extra_field", "X", "WARNING")],
    ),
    (
        envelope({}, [{"field": "x"}, {"field": "x", "optional": True}]),
        [("missing_optional", "x", "INFO")],
    ),
    *[
        (declared(*case), [])
        for case in [("int", True), ("int", 10**30), ("double", 1)]
    ],
    *[(declared(*case), []) for case in [("int32", "x"), ("string", "")]],
    *[
        (declared(*case), [("wrong_type", "x", "WARNING")])
        for case in [
            ("int", 1.0),
            ("int", "1"),
            ("double", None),
            ("string", 5),
            ("string", []),
        ]
    ],
]


def test_each_rule_reports_only_matching_violations(spark):
    findings_df = validate(messages(spark, [value for value, _ in CASES]))
    expected = [
        (offset, *finding)
        for offset, (_, findings) in enumerate(CASES)
        for finding in findings
    ]
    assert_same_rows(
        findings_df.select("msg_offset", "rule", "field_name", "severity"), expected
    )


def test_type_mismatch_reports_declared_type_actual_type_and_value(spark):
    findings_df = validate(messages(spark, [declared("double", "high")]))
    assert rows_of(findings_df.select("declared_type", "actual_type", "value")) == [
        ("double", "string", '"high"')
    ]


def test_resume_after_failure_writes_findings_exactly_once(spark, output, monkeypatch):
    commits_df = create_df(
        spark,
        [("validation", "ICU_room", 0, 1, ms_to_datetime(0))],
        TABLE_SCHEMAS["consumer_commits"],
    )
    original_write = BatchTable.write

    def fail_positions_write(table, *args):
        if table.path.endswith("positions"):
            raise OSError("made-up outage")
        return original_write(table, *args)

    def run(message_count):
        report_df = resume_validation(
            messages(spark, [None] * message_count), commits_df, output
        )
        return rows_of(report_df.select("resumed_from", "findings", "next_offset"))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchTable, "write", fail_positions_write)
        run(3)
    assert [run(5), run(5), run(5)] == [[(1, 2, 3)], [(3, 2, 5)], [(5, 0, 5)]]
    assert_same_rows(
        spark.read.parquet(f"{output}/violations").select("msg_offset"),
        [(1,), (2,), (3,), (4,)],
    )


def test_large_numbers_are_classified_by_literal_syntax(spark):
    integers = ["9" * 39, "-" + "9" * 20, str(2**63 - 1)]
    floats = ["100000000000000000000.0", "1" * 40 + "e0"]
    invalid_json = ["0" + "1" * 20, "1" * 20 + ".", "{" + "1" * 20 + ": 1}"]
    template = envelope(
        {"count": "?", "note": "1" * 30},
        [{"field": "count", "type": "int"}, {"field": "note"}],
    )
    values = [
        template.replace('"?"', literal)
        for literal in [*integers, *floats, *invalid_json]
    ]
    expected = [(3, "wrong_type", floats[0]), (4, "wrong_type", floats[1])]
    expected += [(offset, "not_json", None) for offset in (5, 6, 7)]
    assert_same_rows(
        validate(messages(spark, values)).select("msg_offset", "rule", "value"),
        expected,
    )
