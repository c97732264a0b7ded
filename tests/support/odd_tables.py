"""Small input tables covering boundary values and malformed records. All data is synthetic and deliberately corrupted."""

import json
import math
import random

from tests.support import records
from tests.support.records import (
    FIELD_LIST,
    format_timestamp,
    envelope,
    ms_to_datetime,
    payload,
    stamp,
)
from wardbeat.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, utc_ms
from wardbeat.schemas import ALERT_TOPIC

MONITORS = ["m1", "m1", "m2", "M1", "", "mö/1 %2F"]
PATIENTS = [
    "P0000077",
    "P0000077",
    " p0000077 ",
    "P2",
    "p2",
    "",
    "P ß",
    "P/3",
    "￿",
    "😀",
]
ROOMS = ["ICU", "ICU", "ICU", "ICC", "icu", " ICU", "", "ıcu"]
SIGNALS = [
    0.7,
    0.71,
    0.68,
    0.66,
    0.75,
    0.0,
    0.0,
    -0.0,
    2.0,
    2.00000001,
    2.1,
    -2.0,
    -2.5,
    3.5,
    -3.5,
]
BAD_SIGNALS = [None, math.nan, math.inf, -math.inf]
BAD_TIMES = [None, "", "2024-02-30 00:00:00", "2024-03-05 24:00:00"]
BAD_TIMES += ["17096000000000", " 1709600000000", "1709600000000\n", "-5"]
RESET_TIMES = [
    "0",
    "007",
    "1970-01-01 00:00:00",
    "1969-12-31 23:59:59",
    "1969-12-31 23:59:55",
    "2000-01-01 00:00:07",
]
STEPS_MS = [
    0,
    0,
    1,
    999,
    1000,
    1000,
    1000,
    2000,
    4000,
    5000,
    5001,
    9999,
    10_000,
    30_000,
    30_001,
    60_000,
    60_001,
]


def _random_time_string(rng: random.Random, ms: int) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(BAD_TIMES + RESET_TIMES)
    return format_timestamp(ms) if ms % 1000 == 0 and rng.random() < 0.5 else str(ms)


def _generate_random_walk(
    rng: random.Random, start_ms: int, steps: int
) -> list[tuple[int, tuple]]:
    """Generate readings whose IDs and signal change occasionally, with time gaps at the rule thresholds."""
    readings = []
    event_ms = start_ms
    state = [MONITORS[0], PATIENTS[0], ROOMS[0], SIGNALS[0]]
    for _ in range(steps):
        event_ms += rng.choice(STEPS_MS[:7] if rng.random() < 0.7 else STEPS_MS)
        event_ms += -event_ms % 1000 if rng.random() < 0.3 else 0
        for index, (choices, probability) in enumerate(
            ((MONITORS, 0.1), (PATIENTS, 0.1), (ROOMS, 0.1), (SIGNALS, 0.3))
        ):
            if rng.random() < probability:
                state[index] = rng.choice(choices)
        signal = rng.choice(BAD_SIGNALS) if rng.random() < 0.03 else state[3]
        timestamp = _random_time_string(rng, event_ms)
        lead = rng.choice(["II"] * 5 + ["Ⅱ", ""])
        values = (*state[:3], timestamp, signal, lead, rng.choice([500, 250, 0, -1]))
        row = tuple(None if rng.random() < 0.02 else value for value in values)
        readings += [(event_ms, row)] * rng.choice([1, 1, 1, 2])
    return readings


def _generate_waveform(rng: random.Random, start_ms: int) -> list[tuple]:
    """Generate pulses sampled at 250 Hz with powerline noise, clipped peaks, dropped samples and a gap."""
    rows = []
    for elapsed_ms in range(0, 14_000, 4):
        signal = min(
            0.7
            + 1.3 * math.exp(-((elapsed_ms % 804 - 400) ** 2) / 200)
            + 0.05 * math.sin(elapsed_ms * math.pi / 10),
            1.8,
        )
        if not 9_000 < elapsed_ms < 11_200 and rng.random() < 0.98:
            rows.append(
                ("m9", "P9", "ICU", str(start_ms + elapsed_ms), signal, "II", 250)
            )
    return rows + rows[:300]


def _generate_lake_rows(
    rng: random.Random, topic_readings: list[tuple[int, tuple]]
) -> list[tuple]:
    rows = [row for _, row in topic_readings[:250] if rng.random() < 0.9]
    for day in ("2024-03-02", "2024-03-05", "2024-03-06"):
        rows += [
            row
            for _, row in _generate_random_walk(rng, utc_ms(day) - 20 * MINUTE_MS, 500)
        ]
    flatline_start_ms = utc_ms("2024-03-04") - 11 * MINUTE_MS
    rows += [
        ("m8", "P8", "ICC", str(flatline_start_ms + 5000 * step), 0.0, "II", 500)
        for step in range(300)
    ]
    patient_chain = rng.sample(range(100, 140), 40)
    for index, patient in enumerate(patient_chain):
        rows += [
            (f"c{index + delta}", f"C{patient}", "ICC", None, None, None, None)
            for delta in (0, 1)
        ]
    return rows + _generate_waveform(rng, utc_ms("2024-03-03") - 4_420)


def edge_case_message_values() -> list[str | bytes | None]:
    """Return message values that each deviate from a well-formed envelope in one way."""
    valid = records.reading()
    irregular_fields = [
        {"field": "gone", "optional": "true"},
        {"field": "room", "type": ["null", "int"]},
    ]
    misnamed_fields = [
        {"name": "room", "type": "string"},
        {"field": "lead", "name": "x"},
        {"type": "int"},
    ]
    int_fields = [
        {"field": "sampling_rate", "type": "int"},
        {"field": "spare", "type": "int", "optional": True},
    ]
    return [
        *(None, b"\xff\xfe", valid.encode().replace(b"II", b"\xc3")),
        *("", " ", "NaN", "null", "17", '"schema payload"', "[1]"),
        *(
            valid + " ack",
            valid + "]",
            valid + ",1",
            valid[:-1],
            "﻿" + valid,
            f" \t\r\n{valid}\n",
            "é😀" * 150,
            "{}",
        ),
        *(json.dumps(payload()), json.dumps(payload(bed=[1, {"a": None}], room=None))),
        json.dumps({"payload": payload()}),
        *(
            json.dumps({"schema": schema, "payload": payload()})
            for schema in (None, 1, {}, {"type": "struct"})
        ),
        *(
            envelope(content)
            for content in (
                None,
                5,
                "",
                [payload()],
                {},
                payload(Room="x", **{"": 1, "a.b": True}),
            )
        ),
        *(
            envelope(payload(), fields)
            for fields in (
                None,
                {},
                [],
                ["room"],
                [None],
                misnamed_fields,
                FIELD_LIST + int_fields,
            )
        ),
        *(
            envelope(payload(sampling_rate=rate), int_fields)
            for rate in (True, 500.0, -7.9, "500", "5e2", None, 2**31, [1])
        ),
        *(
            records.reading(0, signal)
            for signal in (True, "2.5", "1e1", " 1", "Infinity", 1e39, 3, {}, None)
        ),
        envelope(payload(), irregular_fields, "record"),
        records.reading(created=records.T0, room=5, lead=True),
        valid.replace('"payload": {', '"payload": {"ecg_signal": 9.5, "lead": null, '),
        valid.replace('{"schema"', '{"payload": 5, "schema"'),
        valid[:-1] + ', "payload": 5}',
    ]


def _generate_messages(
    rng: random.Random, topic_readings: list[tuple[int, tuple]]
) -> list[tuple]:
    events = [
        (event_ms, envelope(dict(zip(payload(), row))))
        for event_ms, row in topic_readings
    ]
    events += [
        (rng.choice(events)[0], value) for value in edge_case_message_values() * 2
    ]
    delays = [0, 0, 0, 0, -2000, 1000.5, 10_000, 10_001, 70_000, HOUR_MS, HOUR_MS + 1]
    next_offsets = {
        ("ICU_room", 0): 16_000,
        ("ICU_room", 1): 3_000_000_000,
        ("ICC_room", 0): 0,
        ("odd topic/1", 7): 60,
    }
    rows = []
    for arrival_ms, value in sorted(
        ((event_ms + rng.choice(delays), value) for event_ms, value in events),
        key=lambda pair: pair[0],
    ):
        topic_partition = rng.choices(list(next_offsets), [5, 3, 2, 1])[0]
        rows.append(
            records.message(
                next_offsets[topic_partition], value, *topic_partition, arrival_ms
            )
        )
        next_offsets[topic_partition] += rng.choice([1] * 12 + [2, 65])
    return rows + [
        records.message(5, None, "dead_room"),
        records.message(3, records.reading(), "ICC_room", 4),
    ]


def _generate_commits(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    rows = [
        ("alerting", "ICU_room", 99, 1, ms_to_datetime(0)),
        ("archiving", "ICC_room", 0, 10**9, ms_to_datetime(0)),
    ]
    for topic, partition, offset, *_ in rng.sample(
        [row for row in messages if row[0] == "ICU_room"], 60
    ):
        committed_at = ms_to_datetime(
            records.T0
            + rng.choice([0, 5000, 10_000])
            + rng.choice([-DAY_MS, 0, 3 * DAY_MS])
        )
        rows += [
            (
                rng.choice(["validation", "alerting"]),
                topic,
                partition,
                offset - 300,
                committed_at,
            )
        ] * rng.choice([1, 2])
    return rows


def _generate_alerts(rng: random.Random) -> list[tuple]:
    values, start_ms = [], utc_ms("2024-02-18") - HOUR_MS
    for _ in range(700):
        start_ms += rng.choice(
            [0, 1, 9999, 10_000, 10_000, 10_000, 50_000, 70_000, 70_001, 120_000]
        )
        start_ms += (
            rng.choice([23 * HOUR_MS, DAY_MS, 2 * DAY_MS])
            if rng.random() < 0.008
            else 0
        )
        overrides = {
            "monitor_id": rng.choice(["m1"] * 6 + MONITORS),
            "alert_type": rng.choice(["VOLTAGE_SPIKE"] * 9 + ["OTHER"]),
            "room": rng.choice([*PATIENTS, "P4", "P5", "P6"]),
            "end": start_ms + rng.choice([10_000] * 30 + [-5, 10 * MINUTE_MS]),
        }
        for _ in range(rng.choice([1, 1, 2])):
            values.append(
                records.alert(start_ms, rng.choice([2.5, -2.5, 3, 2.1]), **overrides)
            )
    valid = records.alert(start_ms)
    values += [
        None,
        b"\x80",
        "",
        "[]",
        valid + "x",
        valid[:-1] + ', "room": "P8"}',
        valid[:-1] + ', "payload": null}',
    ]
    values += [
        envelope(json.loads(valid)),
        records.alert(-10_000),
        records.alert(start_ms, monitor_id="long " * 9000),
    ]
    values += [records.alert(start_ms, peak) for peak in ("2.5", True, None, math.nan)]
    values += [
        records.alert(start_ms, **override)
        for override in ({"end": 1.0}, {"end": 2**63}, {"room": 5}, {"start": "1"})
    ]
    return [
        records.message(
            offset, value, ALERT_TOPIC, rng.randrange(3), records.T0 + rng.randrange(40)
        )
        for offset, value in enumerate(values)
    ]


def _generate_bucket_objects(rng: random.Random) -> list[tuple]:
    rows_by_file = {}
    for event_ms, row in _generate_random_walk(
        rng, utc_ms("2024-02-29") - 15 * MINUTE_MS, 400
    ):
        window_end = stamp(event_ms - event_ms % MINUTE_MS + MINUTE_MS)
        patient = row[1] if rng.random() < 0.9 else "P2"
        for name in rng.sample(
            [f"{patient}/{patient}_{window_end}.parquet"] * 2
            + [f"m1_{window_end}.parquet"] * 2,
            2,
        ):
            rows_by_file.setdefault(name, []).append(row)
    sample_rows = next(iter(rows_by_file.values()))
    malformed_names = [
        "P2/notes.parquet",
        "P2/_2024-02-29_00-00-00.parquet",
        "P2/P2_2024-02-30_00-00-00.parquet",
        ".parquet",
    ]
    misleading_names = [
        "P2/P2_x_2024-02-28_23-45-30.parquet",
        "P2/tmp/P2_2024-02-28_10-00-00.parquet",
    ]
    rows_by_file |= dict.fromkeys(malformed_names + misleading_names, sample_rows)

    objects = {
        "P0000077/left.parquet.upload": b"part",
        "P2/lost_2024-02-29_00-00-00.parquet.md5": b"0" * 32,
    }
    for name, rows in rows_by_file.items():
        valid_bytes = records.parquet_bytes(rows)
        objects[name] = rng.choice(
            [valid_bytes] * 12 + [b"", valid_bytes[:-9], records.parquet_bytes([])]
        )
        folder, separator, file_name = name.rpartition("/")
        md5_line = records.sidecar_for(name, objects[name])
        for sidecar, probability in (
            (f"{name}.md5", 0.7),
            (f"{folder}{separator}tmp/{file_name}.md5", 0.4),
        ):
            if rng.random() < probability:
                objects[sidecar] = rng.choice(
                    [md5_line] * 6
                    + [md5_line.upper(), md5_line[:31], b"\xff" + md5_line, b"f" * 32]
                )

    def generate_tags(name: str) -> tuple | None:
        key, _, suffix = name.rpartition("/")[2].partition("_")
        valid_tags = (
            key,
            suffix[:19],
            "ecg_checksum" if name.endswith(".md5") else "ecg_signal",
        )
        return rng.choice(
            [valid_tags] * 5
            + [None, (None, *valid_tags[1:]), (*valid_tags[:2], "other")]
        )

    return [
        (name, ms_to_datetime(rng.randrange(9)), content, generate_tags(name))
        for name, content in objects.items()
    ]


def _generate_schema_files() -> list[tuple]:
    irregular_fields = [
        {"name": "room", "type": "int"},
        {"type": "int"},
        {"field": "room", "type": "int64"},
    ]
    irregular_fields += [{"field": "x", "optional": True}]
    field_lists = (
        FIELD_LIST,
        FIELD_LIST,
        irregular_fields,
        [{"field": "sampling_rate", "type": "int"}],
        [{}],
        [],
        [1],
        None,
    )
    texts = [json.dumps({"fields": fields}) for fields in field_lists] + ["{", "[]"]
    return [(f"schema_{index}.avsc", text) for index, text in enumerate(texts)]


def build_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    topic_readings = _generate_random_walk(rng, utc_ms("2024-03-08 05:35:00"), 800)
    lake_rows = _generate_lake_rows(rng, topic_readings)
    messages = _generate_messages(rng, topic_readings)
    sampled_rows = rng.choices(lake_rows[:1500], k=300)
    corrected_rows = [
        (*row[:4], rng.choice([*SIGNALS, 1e39, 1e-320]), *row[5:])
        for row in sampled_rows
    ]
    gateway_rows = corrected_rows + [
        row for _, row in _generate_random_walk(rng, utc_ms("2024-03-07"), 300)
    ]
    windows = sorted(
        {
            (row[0], int(row[3]) // 10_000 * 10_000)
            for row in lake_rows
            if row[0] and (row[3] or "").isdigit()
        }
    )
    verdicts = ["normal", "artifact", "LEAD_OFF", "cardiac", "unsure", None]
    rng.shuffle(lake_rows)
    rng.shuffle(messages)
    return {
        "lake_readings": lake_rows,
        "ecg_messages": messages,
        "consumer_commits": _generate_commits(rng, messages),
        "alert_messages": _generate_alerts(rng),
        "gateway_readings": [(index, *row) for index, row in enumerate(gateway_rows)],
        "archive_objects": _generate_bucket_objects(rng),
        "window_reviews": [
            (
                index,
                *rng.choice(windows),
                rng.choice(verdicts),
                ms_to_datetime(rng.randrange(3)),
            )
            for index in range(600)
        ],
        "schema_files": _generate_schema_files(),
    }
