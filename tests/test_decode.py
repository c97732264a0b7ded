"""Tests for message decoding. The malformed messages are synthetic and deliberately corrupted."""

import json
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support.comparing import rows_of
from tests.support.records import T0, messages, reading
from wardbeat.functions import strict_json
from wardbeat.operators.decode import decode_messages, decode_readings


def decode_and_collect(spark, values, *columns):
    return rows_of(
        decode_messages(messages(spark, values)).orderBy("msg_offset").select(*columns)
    )


def test_signals_are_coerced_to_float32(spark):
    valid_cases = [
        (2.1, float(np.float32(2.1))),
        (2.00000001, 2.0),
        (3, 3.0),
        (True, 1.0),
        ("-.5e1", -5.0),
        ("1.", 1.0),
    ]
    invalid_signals = [
        1e39,
        "1e999",
        "NaN",
        "Infinity",
        " 1",
        "1d",
        "0x10",
        "",
        [1],
        {},
    ]
    values = [
        reading(signal=signal)
        for signal in [*(raw for raw, _ in valid_cases), *invalid_signals]
    ]
    results = decode_and_collect(spark, values, "ecg_signal", "reason")
    assert results[: len(valid_cases)] == [(signal, None) for _, signal in valid_cases]
    assert {reason for _, reason in results[len(valid_cases) :]} == {"bad_signal"}


def test_sampling_rates_are_truncated_toward_zero_and_must_fit_int32(spark):
    cases = [
        (500.9, 500),
        (-7.9, -7),
        ("+250", 250),
        (False, 0),
        (2**31 - 0.5, 2**31 - 1),
        (1e-7, 0),
    ]
    cases += [(rate, None) for rate in (2**31, "2147483648", 1e30, "500.0", "500 ", "")]
    results = decode_and_collect(
        spark,
        [reading(sampling_rate=rate) for rate, _ in cases],
        "sampling_rate",
        "reason",
    )
    assert results == [
        (rate, "bad_rate" if rate is None else None) for _, rate in cases
    ]


def test_strings_are_preserved_and_other_values_are_serialized_as_json(spark):
    value = reading(
        monitor_id=" m ", patient_id="", room=5.0, created=T0, lead=[1, True]
    )
    assert decode_and_collect(
        spark, [value], "monitor_id", "patient_id", "room", "event_ms", "lead"
    ) == [(" m ", "", "5.0", T0, "[1,true]")]


def test_reason_reports_first_validation_error(spark):
    cases = {
        None: ("null_value", None),
        b'"\xed\xa0\x80"': ("not_utf8", None),
        reading(signal=float("nan")): ("not_json", None),
        '{"payload": []}': ("no_payload", None),
        reading(signal="x", room=None, lead=None): ("missing_field", "room"),
        reading(signal="x", sampling_rate="x"): ("bad_signal", None),
        reading(sampling_rate="x", created="x"): ("bad_rate", None),
        reading(created=float(T0)): ("bad_time", None),
    }
    assert decode_and_collect(spark, cases, "reason", "field_name") == list(
        cases.values()
    )


def is_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def test_both_parsers_match_strict_json_parser_on_fuzzed_input(spark):
    rng = random.Random(5)
    tokens = [
        *"{}[]\",:'\\ \n\t\x00\x0c01-+.e",
        "null",
        "NaN",
        "//",
        "\\u12",
        '],"items":[',
        ',"x":1',
        ",{}",
    ]
    texts = []
    for _ in range(4_000):
        text = rng.choice([reading(), '{"payload":{"a":[1,-0.5e3]}}', "[10,true]", "7"])
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.choice(
                [
                    0,
                    len(text),
                    rng.randrange(len(text) + 1),
                    rng.randrange(len(text) + 1),
                ]
            )
            text = (
                text[:index] + rng.choice(tokens) + text[index + rng.choice([0, 1]) :]
            )
        texts.append(text)
    expected = {offset for offset, text in enumerate(texts) if not is_strict_json(text)}
    messages_df = messages(spark, texts)
    decode_errors_df = decode_messages(messages_df).where("reason = 'not_json'")
    parse_errors_df = strict_json.with_parsed_json(messages_df).where(
        strict_json.parse_error_reason() == "not_json"
    )
    for errors_df in (decode_errors_df, parse_errors_df):
        assert {
            offset for (offset,) in rows_of(errors_df.select("msg_offset"))
        } == expected


def test_strict_mode_error_identifies_invalid_message(spark):
    assert decode_readings(messages(spark, [reading()]), strict=True).count() == 1
    with pytest.raises(
        PySparkException, match="ICU_room partition 0 offset 1: bad_time"
    ):
        decode_readings(
            messages(spark, [reading(), reading(created="soon")]), strict=True
        ).count()
