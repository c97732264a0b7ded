"""Serialization, deserialization and validation of alert topic messages."""

from json import dumps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, json_object_keys, lit, when

from wardbeat.functions import routine
from wardbeat.functions import strict_json as json
from wardbeat.functions.columns import evaluate_once, struct_of
from wardbeat.functions.signals import is_finite
from wardbeat.operators.envelopes import json_object, wrap_in_envelope
from wardbeat.schemas import ALERT_TOPIC, POSITION_COLUMNS, POSITION_SCHEMA, WIRE_FIELDS

ALERT_ROW_COLUMNS = (
    *POSITION_COLUMNS,
    "monitor_id",
    "alert_type",
    "patient_id",
    "max_ecg_signal",
    "start_ms",
    "end_ms",
)
ALERT_ROW_SCHEMA = (
    f"{POSITION_SCHEMA}, monitor_id string, alert_type string, patient_id string, "
    "max_ecg_signal double, start_ms bigint, end_ms bigint"
)
REJECTED_SCHEMA = (
    f"{POSITION_SCHEMA}, reason string, field_name string, msg_value binary"
)


def alert_to_json() -> Column:
    """Serialize an alert row to the alert topic's JSON format."""
    return json_object(*[col(column).alias(key) for key, _, column in WIRE_FIELDS])


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Encode alerts as messages for the alert topic."""
    return alerts.select(
        lit(ALERT_TOPIC).alias("topic"),
        lit(None).cast("binary").alias("msg_key"),
        alert_to_json().cast("binary").alias("msg_value"),
    )


def build_wire_formats(alerts: DataFrame) -> DataFrame:
    """Return each alert as plain and enveloped JSON, with the values a consumer would parse from the plain JSON."""
    schema_fields = [
        {"field": key, "type": field_type, "optional": key == "room"}
        for key, field_type, _ in WIRE_FIELDS
    ]
    wire_schema = "monitor_id string, alert_type string, max_ecg_sinal double, room string, start bigint, end bigint"
    encoded = alerts.select(alert_to_json().alias("wire_value"))
    return evaluate_once(encoded, "read", from_json("wire_value", wire_schema)).select(
        "read.monitor_id",
        col("read.start").alias("start_ms"),
        col("read.end").alias("end_ms"),
        "read.alert_type",
        "read.max_ecg_sinal",
        "read.room",
        json_object_keys("wire_value").alias("wire_keys"),
        "wire_value",
        wrap_in_envelope(
            col("wire_value"), dumps(schema_fields, separators=(",", ":"))
        ).alias("envelope_value"),
    )


def _value_if_type_matches(value: Column, declared_type: str) -> Column:
    """Return the value if it matches the declared type, otherwise null. No type coercion is applied."""
    if declared_type == "double":
        number = value.try_cast("double")
        return when(json.is_number(value) & is_finite(number), number)
    return (
        json.bigint_value(value)
        if declared_type == "int64"
        else json.string_value(value)
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Parse and validate alert topic messages, with or without an envelope. `reason` is null for valid alerts."""
    wire_type = f"struct<{', '.join(f'{key}: variant' for key, _, _ in WIRE_FIELDS)}>"
    body = when(
        json.has_member(".payload"), json.get_member(".payload", wire_type)
    ).otherwise(json.get_member("", wire_type))
    parsed = routine.with_alert(messages, "routine")
    parsed = json.with_parsed_json(
        parsed, when(col("routine").isNull(), col("msg_value"))
    ).withColumn("body", body)

    alert = coalesce(
        "routine",
        struct_of(
            {
                key: _value_if_type_matches(col("body")[key], field_type)
                for key, field_type, _ in WIRE_FIELDS
            }
        ),
    )
    first_invalid_field = coalesce(
        *[when(col("alert")[key].isNull(), key) for key, _, _ in WIRE_FIELDS]
    )
    rejection_reason = coalesce(
        json.parse_error_reason(),
        when(col("body").isNull(), "not_object").otherwise("bad_field"),
    )
    return evaluate_once(parsed, "alert", alert).select(
        *POSITION_COLUMNS,
        "broker_ts",
        *[col("alert")[key].alias(column) for key, _, column in WIRE_FIELDS],
        when(first_invalid_field.isNotNull(), rejection_reason).alias("reason"),
        when(col("body").isNotNull(), first_invalid_field).alias("field_name"),
        when(first_invalid_field.isNotNull(), col("msg_value")).alias("msg_value"),
    )


def select_accepted_alerts(decoded: DataFrame) -> DataFrame:
    """Return the valid alerts from the output of `decode_alerts`, with their broker timestamp."""
    return decoded.where(col("reason").isNull()).select(*ALERT_ROW_COLUMNS, "broker_ts")


def select_rejected_alerts(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages from the output of `decode_alerts`, in `REJECTED_SCHEMA`."""
    return decoded.where(col("reason").isNotNull()).select(
        *POSITION_COLUMNS, "reason", "field_name", "msg_value"
    )
