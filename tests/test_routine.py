"""Tests that the fast path matches the full parser on synthetic and deliberately corrupted messages."""

import json
import random

import pytest

from tests.support.comparing import assert_same_rows
from tests.support.records import (
    FIELD_LIST,
    T0,
    alert,
    envelope,
    create_df,
    messages,
    payload,
)
from wardbeat.functions import routine
from wardbeat.operators.alert_messages import decode_alerts
from wardbeat.operators.decode import decode_messages
from wardbeat.operators.schema_usage import payload_profile, versions_in_use
from wardbeat.operators.validation import validate
from wardbeat.schemas import TABLE_SCHEMAS

BATTERY_FIELD = {"field": "battery", "type": "int", "optional": True}
ENVELOPES = [
    envelope(payload()),
    envelope(
        payload(signal=-0.0, created="2024-03-08 00:00:01", lead="", sampling_rate=-1)
    ),
    envelope(payload(battery=80), [*FIELD_LIST, BATTERY_FIELD]),
    json.dumps(json.loads(envelope(payload(signal=2.00000001))), separators=(",", ":")),
]
ALERTS = [alert(T0), alert(-10_000, -2.0999999046325684, room="")]
NEAR_MISSES = [
    envelope(payload(battery=80)),
    envelope(payload(), [*FIELD_LIST, BATTERY_FIELD]),
    envelope(payload(charge=80), [*FIELD_LIST, BATTERY_FIELD]),
    envelope(payload(), [*FIELD_LIST, {"field": "room", "type": "int"}])[:-2]
    + ', "room": 5}}',
]


def generate_mutations(originals, count=1_500):
    rng = random.Random(3)
    texts = list(originals)
    for text in rng.choices(originals, k=count):
        position = rng.randrange(len(text))
        texts.append(
            text[:position]
            + rng.choice([*'"\\ ,:{}]0-.eé\n', "", "99999999999"])
            + text[position + rng.randrange(2) :]
        )
    return texts


def senders(table):
    return versions_in_use(
        table, create_df(table.sparkSession, [], TABLE_SCHEMAS["schema_files"])
    )


def test_canonical_messages_use_fast_path(spark):
    assert messages(spark, ENVELOPES + NEAR_MISSES).where(
        routine.is_envelope()
    ).count() == len(ENVELOPES)
    for texts, fast_parser in (
        (ENVELOPES, routine.with_reading),
        (ALERTS, routine.with_alert),
    ):
        messages_df = messages(
            spark, [*texts, *(f" {text}" for text in texts), *NEAR_MISSES, "", None]
        )
        assert fast_parser(messages_df, "values").dropna(
            subset="values"
        ).count() == len(texts)


@pytest.mark.parametrize(
    "operator", [decode_messages, validate, payload_profile, senders, decode_alerts]
)
def test_fast_path_matches_full_parser(spark, operator):
    """A leading space is insignificant in JSON but forces the message through the full parser."""
    texts = generate_mutations(
        ALERTS if operator is decode_alerts else ENVELOPES + NEAR_MISSES
    )
    fast_path_df, full_parser_df = (
        operator(messages(spark, [prefix + text for text in texts])).drop("msg_value")
        for prefix in ("", " ")
    )
    assert_same_rows(fast_path_df, full_parser_df)
