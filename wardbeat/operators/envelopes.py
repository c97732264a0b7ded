"""Encode and repair message envelopes: `{"schema": {"type": "struct", "fields": [...]}, "payload": {...}}`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    from_json,
    lit,
    map_keys,
    parse_json,
    size,
    struct,
    to_json,
    to_variant_object,
    transform,
    transform_keys,
    transform_values,
    try_variant_get,
    when,
)

from wardbeat.functions import routine
from wardbeat.functions import strict_json as json
from wardbeat.functions.columns import evaluate_once
from wardbeat.functions.field_definitions import is_object_array, uses_name_key
from wardbeat.functions.signals import is_finite
from wardbeat.schemas import (
    PAYLOAD_SCHEMA,
    POSITION_COLUMNS,
    READING_FIELDS,
    ROOM_TOPIC_SUFFIX,
)

# Characters allowed in a topic name.
_TOPIC_NAME = r"\A[A-Za-z0-9._-]+\z"

_JSON_OBJECT_TYPE = "map<string, variant>"


def json_object(*columns: Column | str) -> Column:
    """Serialize the columns to a JSON object in the given order, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def wrap_in_envelope(payload_json: Column, field_list_json: str) -> Column:
    """Wrap a payload in an envelope. The schema block is the same in every row, so it is rendered just once."""
    prefix = f'{{"schema":{{"type":"struct","fields":{field_list_json}}},"payload":'
    return concat(lit(prefix), payload_json, lit("}"))


def _unpublishable_reason() -> Column:
    room = col("room")
    return when(room.isNull() | ~room.rlike(_TOPIC_NAME), "bad_room").when(
        ~is_finite(), "bad_signal"
    )


def select_unpublishable(gateway_readings: DataFrame) -> DataFrame:
    """Select readings whose room is invalid in a topic name or whose signal JSON can't represent, with the reason."""
    return gateway_readings.withColumn("reason", _unpublishable_reason()).where(
        col("reason").isNotNull()
    )


def encode_readings(gateway_readings: DataFrame, field_list_json: str) -> DataFrame:
    """Encode publishable readings for their room's topic, keyed by reading_id to distribute them across partitions."""
    return gateway_readings.where(_unpublishable_reason().isNull()).select(
        concat("room", lit(ROOM_TOPIC_SUFFIX)).alias("topic"),
        col("reading_id").cast("string").cast("binary").alias("msg_key"),
        wrap_in_envelope(json_object(*READING_FIELDS), field_list_json)
        .cast("binary")
        .alias("msg_value"),
    )


def published_readings(messages: DataFrame) -> DataFrame:
    """Decode the output of `encode_readings`, keeping the published text alongside the parsed fields."""
    text = col("msg_value").cast("string")
    parsed = evaluate_once(
        messages, "parsed", from_json(text, f"payload struct<{PAYLOAD_SCHEMA}>")
    )
    reading_id = col("msg_key").cast("string").cast("bigint")
    return parsed.select(
        reading_id.alias("reading_id"),
        "topic",
        text.alias("msg_value"),
        "parsed.payload.*",
    )


def _replace_member(members: Column, key: str, value: Column) -> Column:
    return transform_values(
        members,
        lambda name, old: when(name == key, to_variant_object(value)).otherwise(old),
    )


def _with_field_keys() -> Column:
    """Serialize the document, renaming `name` to `field` in each field definition that uses it in place of `field`."""

    def rename_name_key(definition: Column) -> Column:
        renamed = transform_keys(
            definition, lambda key, _: when(key == "name", "field").otherwise(key)
        )
        return when(uses_name_key(definition), renamed).otherwise(definition)

    definitions = transform(
        json.get_member(".schema.fields", f"array<{_JSON_OBJECT_TYPE}>"),
        rename_name_key,
    )
    schema = _replace_member(
        json.get_member(".schema", _JSON_OBJECT_TYPE), "fields", definitions
    )
    return to_json(
        _replace_member(json.get_member("", _JSON_OBJECT_TYPE), "schema", schema)
    )


def repair_envelopes(messages: DataFrame, field_list_json: str) -> DataFrame:
    """Repair messages that would break a schema-aware sink.

    A `name` key used in place of `field` is 'renamed', and a schemaless reading is 'wrapped' in an envelope.
    Numeric literals are preserved exactly, since consumers distinguish 500 from 500.0.
    """
    definitions = col("definitions")
    has_payload = json.has_member(".payload")
    parsed = json.with_parsed_json(
        messages.where(~routine.is_envelope()), seal=json.seal_all
    ).withColumn(
        "definitions",
        json.get_member(
            ".schema.fields", "array<struct<field: variant, name: variant>>"
        ),
    )
    misnamed = size(F.filter(definitions, uses_name_key))
    payload = when(
        has_payload, json.get_member(".payload", _JSON_OBJECT_TYPE)
    ).otherwise(json.get_member("", _JSON_OBJECT_TYPE))
    is_reading = size(array_except(lit(list(READING_FIELDS)), map_keys(payload))) == 0
    renamed_fields = when(
        (misnamed > 0) & is_object_array(definitions) & json.is_object(".payload"),
        misnamed,
    ).when(~json.has_member(".schema") & is_reading, 0)
    repairable = evaluate_once(parsed, "renamed_fields", renamed_fields).where(
        col("renamed_fields").isNotNull()
    )

    is_renamed = col("renamed_fields") > 0
    payload_json = when(has_payload, json.get_member(".payload", "string")).otherwise(
        col("msg_value").cast("string")
    )
    envelope_json = when(is_renamed, _with_field_keys()).otherwise(
        wrap_in_envelope(payload_json, field_list_json)
    )
    repaired = repairable.withColumn(
        "repaired_value", json.unescape_json(envelope_json)
    )
    declared = try_variant_get(
        parse_json("repaired_value"), "$.schema.fields", "array<struct<field: string>>"
    )
    return repaired.select(
        *POSITION_COLUMNS,
        "msg_key",
        when(is_renamed, "renamed").otherwise("wrapped").alias("repair"),
        "renamed_fields",
        declared["field"].alias("declared_fields"),
        "repaired_value",
    )
