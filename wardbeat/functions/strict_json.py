"""Strict JSON parsing with Spark built-ins: exactly one RFC 8259 value in valid UTF-8, with no trailing content.

Spark's parsers stop after the first value and ignore the rest. To detect this, the input is wrapped in an array
with an unguessable sentinel. The sentinel is the second element only if the input was exactly one value.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    is_valid_utf8,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from wardbeat.functions.columns import ColumnOrName, as_column, evaluate_once

DOCUMENT = "_document"

_ESCAPE_NONCE = uuid4().int >> 70

# Parsing loses a literal's original text. To preserve it, escape it as a string with a prefix senders cannot guess.
_ESCAPE_PREFIX = f"sealed{_ESCAPE_NONCE}:"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def _escape_numbers(text: Column, min_digits: int) -> Column:
    """Escape numbers with at least `min_digits` integer digits as prefixed strings. Invalid JSON stays invalid."""
    target_pattern = rf"(?=-?\d{{{min_digits}}}){_NUMBER_PATTERN}(?=\s*+[,\]}}])"
    skip_pattern = rf'(?:{_STRING_PATTERN}|(?!{target_pattern})[\w.+-]++|[^"\w.+-]++)*+'
    return regexp_replace(
        text, rf"\G({skip_pattern})({target_pattern})", f'$1"{_ESCAPE_PREFIX}$2"'
    )


def seal_long_numbers(text: Column) -> Column:
    """Escape numbers that may overflow 64 bits, so `json_kind` can still distinguish integers from fractions."""
    return when(text.rlike(r"\d{19}"), _escape_numbers(text, 19)).otherwise(text)


def seal_all(text: Column) -> Column:
    """Escape everything a JSON round trip might alter: all numbers and surrogate escape sequences."""
    return regexp_replace(
        _escape_numbers(text, 1),
        r"(?<!\\)((?:\\\\)*+)\\(?=u[dD][89a-fA-F])",
        f"$1{_ESCAPE_PREFIX}",
    )


def unescape_json(text: Column) -> Column:
    """Restore the literals escaped by `seal_all` or `seal_long_numbers` in a JSON string."""
    return replace(
        regexp_replace(text, rf'"{_ESCAPE_PREFIX}({_NUMBER_PATTERN})"', "$1"),
        lit(_ESCAPE_PREFIX),
        lit("\\"),
    )


def with_parsed_json(
    df: DataFrame,
    value: ColumnOrName = "msg_value",
    seal: Callable[[Column], Column] = as_column,
) -> DataFrame:
    """Parse a binary or string column, optionally escaped by `seal`, into `DOCUMENT`; null unless it is strict JSON.

    Duplicate keys keep the last value. Spark rejects them by default, so this sets a session config to allow them.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = as_column(value).cast("string")
    wrapped = when(
        is_valid_utf8(text),
        try_parse_json(concat(lit("["), seal(text), lit(f",{_ESCAPE_NONCE}]"))),
    )
    is_single_value = try_variant_get(DOCUMENT, "$[1]", "bigint") == _ESCAPE_NONCE
    return evaluate_once(df, DOCUMENT, wrapped).withColumn(
        DOCUMENT, when(is_single_value, col(DOCUMENT))
    )


def get_member(path: str, target_type: str) -> Column:
    """Extract the value at `path` ('' or '.key.key'); null if it cannot be cast to `target_type`."""
    return try_variant_get(DOCUMENT, f"$[0]{path}", target_type)


def is_object(path: str = "") -> Column:
    """Check whether the document has a JSON object at `path`."""
    return get_member(path, "struct<>").isNotNull()


def has_member(path: str) -> Column:
    """Check whether the key exists, even with a null value. Objects are checked first to avoid copying them."""
    return is_object(path) | get_member(path, "variant").isNotNull()


def parse_error_reason(value: ColumnOrName = "msg_value") -> Column:
    """Return the reason parsing failed, or null if it succeeded."""
    value = as_column(value)
    return when(
        col(DOCUMENT).isNull(),
        when(value.isNull(), "null_value")
        .when(~is_valid_utf8(value.cast("string")), "not_utf8")
        .otherwise("not_json"),
    )


def json_kind(variant: Column) -> Column:
    """Classify a variant as string, integer, fraction, boolean, null, array or object.

    An integer has no decimal point or exponent. Integers beyond 64 bits are only detected after `seal_long_numbers`.
    """
    sql_type = schema_of_variant(variant)
    text = variant.try_cast("string")
    string_kind = (
        when(~text.startswith(_ESCAPE_PREFIX), "string")
        .when(text.rlike(r":-?\d+\z"), "integer")
        .otherwise("fraction")
    )
    return (
        when(sql_type == "STRING", string_kind)
        .when(sql_type == "BIGINT", "integer")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.isNotNull(), "fraction")
    )


def is_number(variant: Column) -> Column:
    """Check whether the value is a JSON number."""
    return json_kind(variant).isin("integer", "fraction")


def string_value(variant: Column) -> Column:
    """Extract a JSON string; null for any other value."""
    text = variant.try_cast("string")
    return when(
        (schema_of_variant(variant) == "STRING") & ~text.startswith(_ESCAPE_PREFIX),
        text,
    )


def boolean_value(variant: Column) -> Column:
    """Extract a JSON boolean; null for any other value."""
    return when(schema_of_variant(variant) == "BOOLEAN", variant.try_cast("boolean"))


def bigint_value(variant: Column) -> Column:
    """Extract an integer literal that fits in 64 bits; null for any other value."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))
