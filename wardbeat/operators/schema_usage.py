"""Load schema files and analyze schema compatibility and usage across topic messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from wardbeat.functions import field_definitions as fields
from wardbeat.functions import routine
from wardbeat.functions import strict_json as json
from wardbeat.functions.columns import evaluate_once
from wardbeat.functions.times import arrival_ms
from wardbeat.operators.validation import is_type_mismatch

READING_SCHEMA_FILE = "schema_0.avsc"

# Compatibility checks send all schema files to every task, so their total size is checked first.
MAX_SCHEMA_FOLDER_BYTES = 16 << 20


def _with_definitions(schema_files: DataFrame) -> DataFrame:
    parsed = json.with_parsed_json(schema_files, "file_text")
    return parsed.withColumn(
        "definitions", json.get_member(".fields", fields.DEFINITIONS_TYPE)
    )


def _filter_valid_schema_files(schema_files: DataFrame) -> DataFrame:
    definitions = col("definitions")
    return _with_definitions(schema_files).where(
        fields.is_object_array(definitions) & (size(definitions) > 0)
    )


def load_field_list(
    schema_files: DataFrame, file_name: str = READING_SCHEMA_FILE
) -> str:
    """Return a schema file's `fields` array as a JSON string. Raise ValueError if the file is missing or invalid."""
    schema_file = _filter_valid_schema_files(
        schema_files.where(col("file_name") == file_name)
    )
    row = schema_file.select(to_json(json.get_member(".fields", "variant"))).first()
    if row is None:
        raise ValueError(
            f"schema file {file_name} is missing, isn't JSON, or has no list of field definitions"
        )
    return row[0]


def _usage_aggregates() -> list[Column]:
    return [
        count("*").alias("messages"),
        F.min(arrival_ms()).alias("first_seen_ms"),
        F.max(arrival_ms()).alias("last_seen_ms"),
    ]


def _merged_usage_aggregates() -> list[Column]:
    return [
        F.sum("messages").alias("messages"),
        F.min("first_seen_ms").alias("first_seen_ms"),
        F.max("last_seen_ms").alias("last_seen_ms"),
    ]


def _with_field_list(messages: DataFrame) -> DataFrame:
    """Add each message's embedded `field_list` as a string grouping key, so each distinct list is parsed only once.

    Messages flagged `is_routine` skip full JSON parsing.
    """
    is_routine = col("is_routine")
    flagged = evaluate_once(messages, "is_routine", routine.is_envelope())
    parsed = json.with_parsed_json(
        flagged, when(~is_routine, col("msg_value")), json.seal_long_numbers
    )
    field_list = when(is_routine, routine.field_list()).otherwise(
        to_json(json.get_member(".schema.fields", "variant"))
    )
    return parsed.withColumn("field_list", field_list)


def _grouped_definitions() -> Column:
    return try_parse_json("field_list").try_cast(fields.DEFINITIONS_TYPE)


def _payload_shapes(messages: DataFrame) -> DataFrame:
    """Count messages by topic, `declared` field names, payload `keys` and JSON value types (`kinds`).

    There are few distinct shapes. A routine payload contains exactly the fields declared in its field list.
    """
    payloads = _with_field_list(messages).where(
        col("is_routine") | json.is_object(".payload")
    )
    payloads = payloads.withColumn(
        "payload", json.get_member(".payload", "map<string, variant>")
    )
    keys = map_keys("payload")
    types = transform(map_values("payload"), json.json_kind)
    shapes = payloads.groupBy(
        "topic", "field_list", keys.alias("keys"), types.alias("kinds")
    ).agg(*_usage_aggregates())
    return shapes.withColumn(
        "named", fields.named_fields(_grouped_definitions())
    ).withColumns(
        {
            "declared": col("named.name"),
            "keys": coalesce("keys", "named.name"),
            "kinds": coalesce("kinds", transform("named.type", routine.json_kind)),
        }
    )


def file_compatibility(schema_files: DataFrame, messages: DataFrame) -> DataFrame:
    """Validate all payloads against each schema file, returning its row schema and counts per validation outcome."""
    valid_schemas = _filter_valid_schema_files(schema_files)
    folder_bytes = schema_files.agg(F.sum(octet_length("file_text"))).first()[0] or 0
    if folder_bytes > MAX_SCHEMA_FOLDER_BYTES:
        raise ValueError(
            f"{folder_bytes} bytes of schema files are too many to test at once; pass fewer files"
        )
    candidate = struct(
        "file_name", fields.declared_fields(col("definitions")).alias("declared")
    )
    checks = _payload_shapes(messages).withColumn(
        "candidates", valid_schemas.agg(collect_list(candidate)).scalar()
    )
    type_by_key = map_from_arrays("keys", "kinds")
    checks = checks.select(
        "messages", "keys", type_by_key.alias("kinds"), inline("candidates")
    )

    types = col("kinds")
    violations = {
        "missing_required": exists(
            "declared", lambda field: types[field["name"]].isNull() & ~field["optional"]
        ),
        "wrong_type": exists(
            "declared",
            lambda field: is_type_mismatch(field["type"], types[field["name"]]),
        ),
        "extra_field": size(array_except("keys", "declared.name")) > 0,
    }
    checks = checks.withColumns(
        {rule: condition.eqNullSafe(True) for rule, condition in violations.items()}
    )
    outcomes = {
        "payloads": lit(True),
        "conforming": ~greatest(*violations),
        **{rule: col(rule) for rule in violations},
    }
    counts = checks.groupBy("file_name").agg(
        *[
            F.sum(when(condition, col("messages"))).alias(name)
            for name, condition in outcomes.items()
        ]
    )
    results = valid_schemas.select(
        "file_name", fields.row_schema(col("definitions")).alias("row_schema")
    )
    results = results.join(counts, "file_name", "left").fillna(0)
    return schema_files.select("file_name").join(results, "file_name", "left")


def payload_profile(messages: DataFrame) -> DataFrame:
    """Return total and undeclared counts and first/last seen times per topic, payload key and JSON type."""
    entries = _payload_shapes(messages).withColumn(
        "entry", explode(arrays_zip("keys", "kinds"))
    )
    key = col("entry.keys")
    value_type = col("entry.kinds")
    json_type = when(value_type.isin("integer", "fraction"), "number").otherwise(
        value_type
    )
    undeclared_count = when(array_contains("declared", key), 0).otherwise(
        col("messages")
    )
    return (
        entries.groupBy("topic", key.alias("field_name"), json_type.alias("json_type"))
        .agg(*_merged_usage_aggregates(), F.sum(undeclared_count).alias("undeclared"))
        .select(
            "topic",
            "field_name",
            "json_type",
            "messages",
            "undeclared",
            "first_seen_ms",
            "last_seen_ms",
        )
    )


def versions_in_use(messages: DataFrame, schema_files: DataFrame) -> DataFrame:
    """Return the message count, first/last seen times and first matching schema file per monitor and field list."""
    definitions = col("definitions")
    parsed_id = json.string_value(json.get_member(".payload.monitor_id", "variant"))
    monitor_id = when(col("is_routine"), routine.monitor_id())
    monitor_messages = _with_field_list(messages).withColumn(
        "monitor_id", monitor_id.otherwise(parsed_id)
    )
    field_list_usage = monitor_messages.groupBy("monitor_id", "field_list").agg(
        *_usage_aggregates()
    )
    observed_versions = (
        evaluate_once(field_list_usage, "definitions", _grouped_definitions())
        .where(col("monitor_id").isNotNull() & fields.is_object_array(definitions))
        .groupBy("monitor_id", fields.signature(definitions).alias("signature"))
        .agg(*_merged_usage_aggregates())
    )
    known_versions = (
        _with_definitions(schema_files)
        .where(fields.is_object_array(definitions))
        .groupBy(fields.signature(definitions).alias("signature"))
        .agg(F.min("file_name").alias("file_name"))
    )
    return observed_versions.join(known_versions, "signature", "left").select(
        "monitor_id",
        "signature",
        "file_name",
        "messages",
        "first_seen_ms",
        "last_seen_ms",
    )
