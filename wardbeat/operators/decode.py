"""Decode message bytes into typed readings, for batch and streaming DataFrames, entirely within the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    from_json,
    is_variant_null,
    lit,
    struct,
    when,
)

from wardbeat.functions import routine
from wardbeat.functions import strict_json as json
from wardbeat.functions.columns import evaluate_once, struct_of
from wardbeat.functions.signals import is_finite
from wardbeat.operators.joins import lookup_join
from wardbeat.operators.readings import with_event_time
from wardbeat.schemas import (
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    READING_FIELDS,
    READING_TYPES,
    reading_schema,
)

READING_COLUMNS = (*POSITION_COLUMNS, "broker_ts", *READING_FIELDS, "event_ms")
QUARANTINE_COLUMNS = (
    *POSITION_COLUMNS,
    "broker_ts",
    "reason",
    "field_name",
    "msg_key",
    "msg_value",
)
READING_SCHEMA = f"{POSITION_SCHEMA}, broker_ts timestamp, {reading_schema('created')}, event_ms bigint"
QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, reason string, field_name string"

# A value read as a string becomes its JSON text. The numeric fields are variants because coercion needs the JSON type.
_PAYLOAD = (
    "payload struct<monitor_id: string, patient_id: string, room: string, created: string, "
    "ecg_signal: variant, lead: string, sampling_rate: variant>"
)

# Patterns for numbers that producers encode as strings.
_DECIMAL_TEXT = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_INTEGER_TEXT = r"\A[+-]?\d++\z"


def _coerce_value(value: Column, sql_type: str, number_pattern: str) -> Column:
    """Cast a JSON number, boolean or numeric string to `sql_type`; return null for other values and on overflow."""
    is_malformed = coalesce(~json.string_value(value).rlike(number_pattern), lit(False))
    return when(~is_malformed, value.try_cast(sql_type))


def _parsed_values(payload: Column) -> dict[str, Column]:
    return {name: payload[name] for name in READING_FIELDS} | {
        "ecg_signal": _coerce_value(payload["ecg_signal"], "double", _DECIMAL_TEXT),
        "sampling_rate": _coerce_value(payload["sampling_rate"], "int", _INTEGER_TEXT),
    }


def _is_absent(payload: Column, name: str) -> Column:
    value = payload[name]
    return (
        value.isNull()
        if READING_TYPES[name] == "string"
        else value.isNull() | is_variant_null(value)
    )


def _with_fields(messages: DataFrame) -> DataFrame:
    """Add the reading fields, `_fault` if no payload can be parsed, and `field_name` for the first missing field."""
    reading = col("_reading")
    fallback = col("_unusual")
    payload = col("_payload")
    df = routine.with_reading(messages, "_reading")
    df = json.with_parsed_json(
        df.withColumn("_unusual", when(reading.isNull(), col("msg_value"))), fallback
    )
    # The parsed document validates the JSON, but doesn't preserve the original text of its values.
    raw_payload = from_json(fallback.cast("string"), _PAYLOAD)["payload"]
    df = evaluate_once(df, "_payload", when(json.is_object(".payload"), raw_payload))

    error = coalesce(
        json.parse_error_reason(fallback), when(payload.isNull(), "no_payload")
    )
    first_missing = coalesce(
        *[when(_is_absent(payload, name), name) for name in READING_FIELDS]
    )
    fields = {
        name: coalesce(reading[name], parsed)
        for name, parsed in _parsed_values(payload).items()
    }
    fields |= {
        "_fault": when(reading.isNull(), error),
        "field_name": when(payload.isNotNull(), first_missing),
    }
    return evaluate_once(df, "_fields", struct_of(fields)).select(
        *messages.columns, "_fields.*"
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate messages, adding the seven reading fields, event_ms, and a `reason` that is null on success.

    The reason is the first failing check among null_value, not_utf8, not_json, no_payload, missing_field (with its
    `field_name`), bad_signal, bad_rate and bad_time. The schema block and extra keys are ignored. Because msg_value
    is large, it is retained only for failed messages.
    """
    signal = col("ecg_signal").cast("float")
    reason = coalesce(
        "_fault",
        when(col("field_name").isNotNull(), "missing_field")
        .when(signal.isNull() | ~is_finite(signal), "bad_signal")
        .when(col("sampling_rate").isNull(), "bad_rate")
        .when(col("event_ms").isNull(), "bad_time"),
    )
    return (
        with_event_time(_with_fields(messages), "created")
        .withColumns({"ecg_signal": signal, "reason": reason})
        .withColumn("msg_value", when(col("reason").isNotNull(), col("msg_value")))
        .select(*MESSAGE_COLUMNS, *READING_FIELDS, "event_ms", "reason", "field_name")
    )


def select_readings(decoded: DataFrame) -> DataFrame:
    """Select the valid readings from the output of `decode_messages`."""
    return decoded.where(col("reason").isNull()).select(*READING_COLUMNS)


def select_quarantined(decoded: DataFrame) -> DataFrame:
    """Select the failed messages from the output of `decode_messages`, with their original bytes for replay."""
    return decoded.where(col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def decode_readings(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Decode valid messages into readings. With `strict`, an invalid one fails the job with its position and reason."""
    decoded = decode_messages(messages)
    if not strict:
        return select_readings(decoded)
    error_message = format_string(
        "cannot decode %s partition %d offset %d: %s", *POSITION_COLUMNS, "reason"
    )
    return decoded.where(
        assert_true(col("reason").isNull(), error_message).isNull()
    ).select(*READING_COLUMNS)


def first_failures(messages: DataFrame) -> DataFrame:
    """Find the offset where strict decoding would fail in each partition, and count the messages before and after."""
    first_failure = F.min(struct("msg_offset", "reason"))
    stop_offsets = (
        select_quarantined(decode_messages(messages))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            first_failure["msg_offset"].alias("stop_offset"),
            first_failure["reason"].alias("reason"),
            (count("*") - 1).alias("later_failures"),
        )
    )
    # This second pass reads only the position columns, so each message is still decoded once.
    positions = lookup_join(
        messages.select(*POSITION_COLUMNS), stop_offsets, PARTITION_COLUMNS, how="left"
    )
    offset = col("msg_offset")
    stop_offset = col("stop_offset")
    return (
        positions.fillna({"later_failures": 0})
        .groupBy(*PARTITION_COLUMNS, "stop_offset", "reason", "later_failures")
        .agg(
            count_if(stop_offset.isNull() | (offset < stop_offset)).alias("delivered"),
            (count_if(offset > stop_offset) - col("later_failures")).alias("blocked"),
        )
        .select(
            *PARTITION_COLUMNS,
            "stop_offset",
            "reason",
            "delivered",
            "blocked",
            "later_failures",
        )
    )
