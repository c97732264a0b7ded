"""Validate each message against its embedded schema. Validation needs no shuffle and never raises on bad input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline_outer,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    octet_length,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from wardbeat.functions import routine
from wardbeat.functions import strict_json as json
from wardbeat.functions.columns import evaluate_once
from wardbeat.functions.field_definitions import (
    DEFINITIONS_TYPE,
    is_object_array,
    declared_fields,
    uses_name_key,
)
from wardbeat.functions.times import HOUR_MS, arrival_ms, window_start
from wardbeat.schemas import POSITION_COLUMNS, POSITION_SCHEMA

# Severity by rule. The first five short-circuit a message's validation; the last three are only used in counts.
SEVERITIES = {
    "null_value": "INFO",
    "not_utf8": "ERROR",
    "not_json": "ERROR",
    "plain_json": "WARNING",
    "unexpected": "ERROR",
    "not_struct": "WARNING",
    "name_key": "CRITICAL",
    "missing_required": "ERROR",
    "missing_optional": "INFO",
    "extra_field": "WARNING",
    "wrong_type": "WARNING",
    "envelope": "INFO",
    "field_keys_ok": "INFO",
    "clean": "INFO",
}

# The declared types that are validated, and the JSON value types that each accepts.
ACCEPTED_KINDS = {
    "string": ("string",),
    "int": ("integer", "boolean"),
    "double": ("integer", "fraction", "boolean"),
}

FINDING_SCHEMA = (
    f"{POSITION_SCHEMA}, rule string, field_name string, severity string, "
    "declared_type string, actual_type string, value string"
)

# Pseudo-rule that holds the total message count in the output of `count_findings`.
ANY_MESSAGE = "any_message"

_DETAILS = ("declared_type", "actual_type", "value")
_BINARY_SAMPLE_BYTES = 50
_TEXT_SAMPLE_CHARACTERS = 200


def _finding(
    rule: str | Column, field_name: str | Column = "", **details: Column
) -> Column:
    detail_columns = [
        details.get(name, lit(None)).cast("string").alias(name) for name in _DETAILS
    ]
    return struct(
        lit(rule).alias("rule"), lit(field_name).alias("field_name"), *detail_columns
    )


def _severity() -> Column:
    return map_from_arrays(lit(list(SEVERITIES)), lit(list(SEVERITIES.values())))[
        col("rule")
    ]


def is_type_mismatch(declared_type: Column, actual_type: Column) -> Column:
    """Return whether a value's `json_kind` is incompatible with its declared type, or null if the value is missing."""
    mismatch = lit(False)
    for name, accepted in ACCEPTED_KINDS.items():
        mismatch = when(declared_type == name, ~actual_type.isin(*accepted)).otherwise(
            mismatch
        )
    return mismatch


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Parse message envelopes and add `sole_rule`, the rule that short-circuits further validation, if any.

    Messages flagged `is_routine` have no findings and skip parsing. The rest get a parsed document and `definitions`.
    """
    needs_validation = ~col("is_routine")
    flagged = evaluate_once(messages, "is_routine", routine.is_envelope())
    parsed = json.with_parsed_json(
        flagged, when(needs_validation, col("msg_value")), json.seal_long_numbers
    )
    envelopes = evaluate_once(
        parsed, "definitions", json.get_member(".schema.fields", DEFINITIONS_TYPE)
    )
    fields_valid = is_object_array(col("definitions")) | ~json.has_member(
        ".schema.fields"
    )
    is_well_formed = (
        json.is_object(".schema") & json.is_object(".payload") & fields_valid
    )
    is_envelope = json.has_member(".schema") & json.has_member(".payload")
    failed_rule = coalesce(
        json.parse_error_reason(),
        when(is_envelope, "unexpected").otherwise("plain_json"),
    )
    return envelopes.withColumn(
        "sole_rule", when(needs_validation & ~is_well_formed, failed_rule)
    )


def with_findings(messages: DataFrame) -> DataFrame:
    """Add `sole_rule` and a `findings` array, which is empty if the message passes every check."""
    definitions = col("definitions")
    declared = col("declared")
    payload = col("payload")
    parsed = parse_envelopes(messages).withColumns(
        {
            "declared": coalesce(declared_fields(definitions), array()),
            "payload": json.get_member(".payload", "map<string, variant>"),
            "misnamed": get(F.filter(definitions, uses_name_key), 0),
        }
    )
    misnamed = col("misnamed")
    schema_findings = array(
        when(
            ~json.get_member(".schema.type", "string").eqNullSafe("struct"),
            _finding("not_struct"),
        ),
        when(
            misnamed.isNotNull(),
            _finding(
                "name_key", coalesce(json.string_value(misnamed["name"]), lit(""))
            ),
        ),
    )
    field_findings = transform(
        declared, lambda field: _check_field(field, payload[field["name"]])
    )
    undeclared = array_except(map_keys(payload), declared["name"])
    extra_field_findings = transform(
        undeclared, lambda name: _finding("extra_field", name)
    )
    findings = (
        when(col("is_routine"), array())
        .when(col("sole_rule").isNotNull(), array(_finding(col("sole_rule"))))
        .otherwise(
            array_compact(concat(schema_findings, field_findings, extra_field_findings))
        )
    )
    return parsed.select(*messages.columns, "sole_rule", findings.alias("findings"))


def _check_field(field: Column, value: Column) -> Column:
    missing_rule = when(field["optional"], "missing_optional").otherwise(
        "missing_required"
    )
    kind = json.json_kind(value)
    type_finding = _finding(
        "wrong_type",
        field["name"],
        declared_type=field["type"],
        actual_type=kind,
        value=json.unescape_json(to_json(value)),
    )
    return when(value.isNull(), _finding(missing_rule, field["name"])).when(
        is_type_mismatch(field["type"], kind), type_finding
    )


def validate(messages: DataFrame) -> DataFrame:
    """Validate messages and return one row per finding, in `FINDING_SCHEMA`."""
    # With a non-outer explode, Catalyst would evaluate the findings a second time to filter out empty arrays.
    findings = (
        with_findings(messages)
        .select(*POSITION_COLUMNS, inline_outer("findings"))
        .where(col("rule").isNotNull())
    )
    return findings.select(
        *POSITION_COLUMNS,
        "rule",
        "field_name",
        _severity().alias("severity"),
        *_DETAILS,
    )


def count_findings(messages: DataFrame) -> DataFrame:
    """Return additive partial counts of findings and affected messages per topic, arrival hour and rule."""
    rules = col("rules")
    sole_rule = col("sole_rule")
    summary_rules = array(
        lit(ANY_MESSAGE),
        when(sole_rule.isNull() | (sole_rule == "unexpected"), "envelope"),
        when(sole_rule.isNull() & ~array_contains(rules, "name_key"), "field_keys_ok"),
        when(size(rules) == 0, "clean"),
    )
    # Rule arrays have low cardinality, so aggregate by array before exploding.
    hour = window_start(arrival_ms(), HOUR_MS).alias("hour_ms")
    grouped = with_findings(messages).groupBy(
        "topic", hour, "sole_rule", col("findings.rule").alias("rules")
    )
    per_rule = (
        grouped.count()
        .withColumn("rules", concat(rules, array_compact(summary_rules)))
        .withColumn("rule", explode(array_distinct(rules)))
    )
    occurrences = size(rules) - size(array_remove(rules, col("rule")))
    return per_rule.select(
        "topic",
        "hour_ms",
        "rule",
        (col("count") * occurrences).alias("findings"),
        col("count").alias("messages"),
    )


def summarize_finding_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum partial counts, and add each rule's severity and its share of the topic's messages in that hour."""
    totals = partial_counts.groupBy("topic", "hour_ms", "rule").agg(
        F.sum("findings").alias("findings"), F.sum("messages").alias("messages")
    )
    total_messages = F.max("messages").over(Window.partitionBy("topic", "hour_ms"))
    return totals.select(
        "topic",
        "hour_ms",
        "rule",
        _severity().alias("severity"),
        "findings",
        "messages",
        (col("messages") / total_messages).alias("message_share"),
    )


def unreadable_samples(messages: DataFrame) -> DataFrame:
    """Return a prefix of each malformed value: hex for invalid UTF-8, text for invalid JSON. Values are parsed in full."""
    parsed = json.with_parsed_json(
        messages.where(col("msg_value").isNotNull() & ~routine.is_envelope())
    )
    malformed = parsed.where(col(json.DOCUMENT).isNull()).withColumn(
        "rule", json.parse_error_reason()
    )
    hex_prefix = lower(F.hex(substring("msg_value", 1, _BINARY_SAMPLE_BYTES)))
    text_prefix = substring(col("msg_value").cast("string"), 1, _TEXT_SAMPLE_CHARACTERS)
    return malformed.select(
        *POSITION_COLUMNS,
        "rule",
        when(col("rule") == "not_utf8", hex_prefix)
        .otherwise(text_prefix)
        .alias("sample"),
        octet_length("msg_value").cast("bigint").alias("value_bytes"),
    )
