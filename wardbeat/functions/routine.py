"""Regex fast path that skips JSON parsing for routine, well-formed messages.

A routine envelope has the seven reading fields in both its schema and payload, in the standard order and types, plus
one optional integer field, such as a battery level. A routine alert is the wire format without an envelope. Both are
plain ASCII without escapes, so a regex can verify that they are strict JSON and pass validation far more cheaply than
a parser. This is only an optimization: messages that don't match fall back to full parsing and validation.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    when,
)

from wardbeat.functions.columns import evaluate_once, struct_of
from wardbeat.functions.field_definitions import SQL_TYPES
from wardbeat.schemas import READING_TYPES, WIRE_FIELDS

_WIRE_TYPES = {key: declared_type for key, declared_type, _ in WIRE_FIELDS}

# Regex for each declared type, with the value as its capture group. Length limits keep numbers in range.
_VALUE_PATTERNS = {
    "string": r'"([\w .:/-]{0,255}+)"',
    "double": r"(-?(?:0|[1-9]\d{0,8})\.\d{1,20})",
    "int32": r"(-?(?:0|[1-9]\d{0,8}))",
    "int64": r"(-?(?:0|[1-9]\d{0,17}))",
}

# The schema pattern has two capture groups, which precede the value groups.
_SCHEMA_GROUPS = 2


def _object_pattern(members: Mapping[str, str], more: str = "") -> str:
    return (
        r"\{"
        + ", ?".join(f'"{key}": ?{value}' for key, value in members.items())
        + more
        + r"\}"
    )


def _record_pattern(field_types: Mapping[str, str], more: str = "") -> str:
    return _object_pattern(
        {
            key: _VALUE_PATTERNS[declared_type]
            for key, declared_type in field_types.items()
        },
        more,
    )


def _field_definition_pattern(name: str, declared_type: str) -> str:
    type_name = "int(?:32)?" if declared_type == "int32" else declared_type
    return _object_pattern(
        {"field": f'"{name}"', "type": f'"{type_name}"'},
        more='(?:, ?"optional": ?(?:true|false))?',
    )


def _envelope_pattern() -> str:
    # A backreference to an unmatched group fails, so the payload has the extra field if and only if it is declared.
    extra_name = rf'(?!(?:{"|".join(READING_TYPES)})")(?<extra>\w{{1,255}}+)'
    extra_definition = (
        f"(?:, ?{_field_definition_pattern(extra_name, 'int32')}|(?<none>))"
    )
    extra_member = rf'(?:, ?"\k<extra>": ?{_VALUE_PATTERNS["int32"]}|\k<none>)'
    definitions = (
        ", ?".join(_field_definition_pattern(*field) for field in READING_TYPES.items())
        + extra_definition
    )
    schema_pattern = _object_pattern(
        {"type": '"struct"', "fields": rf"\[{definitions}\]"}
    )
    return _object_pattern(
        {
            "schema": schema_pattern,
            "payload": _record_pattern(READING_TYPES, extra_member),
        }
    )


def _message_text() -> Column:
    return col("msg_value").cast("string")


def is_envelope() -> Column:
    """Check whether msg_value is a routine envelope; never null."""
    return _message_text().rlike(rf"\A{_envelope_pattern()}\z").eqNullSafe(True)


def field_list() -> Column:
    """Extract a routine envelope's `fields` array as JSON text."""
    return concat(
        lit("["),
        substring_index(substring_index(_message_text(), "]", 1), "[", -1),
        lit("]"),
    )


def monitor_id() -> Column:
    """Extract the monitor ID from a routine envelope."""
    return regexp_extract(
        _message_text(), f'"monitor_id": ?{_VALUE_PATTERNS["string"]}', 1
    )


def json_kind(declared_type: Column) -> Column:
    """Map a declared field type to its JSON value kind in a routine payload."""
    return (
        when(declared_type == "string", "string")
        .when(declared_type == "double", "fraction")
        .otherwise("integer")
    )


def _extract_values(
    messages: DataFrame,
    name: str,
    pattern: str,
    field_types: Mapping[str, str],
    group_offset: int = 0,
) -> DataFrame:
    """Match each message and extract its values into a struct in one regex pass; null if it doesn't match."""
    separator = '"'
    replacement = separator.join(
        f"${group_offset + i + 1}" for i in range(len(field_types))
    )
    captures = split(
        regexp_replace(_message_text(), rf"(?s)\A(?:{pattern}\z|.*+)", replacement),
        separator,
    )
    raw_values = col(name)
    values = {
        key: raw_values[i].cast(SQL_TYPES[type_name])
        for i, (key, type_name) in enumerate(field_types.items())
    }
    is_match = element_at(raw_values, -1) != ""
    return evaluate_once(
        evaluate_once(messages, name, captures), name, when(is_match, struct_of(values))
    )


def with_reading(messages: DataFrame, name: str) -> DataFrame:
    """Add a struct of the seven reading fields, which is null unless msg_value is a routine envelope."""
    return _extract_values(
        messages, name, _envelope_pattern(), READING_TYPES, _SCHEMA_GROUPS
    )


def with_alert(messages: DataFrame, name: str) -> DataFrame:
    """Add a struct of alert fields named by wire key, which is null unless msg_value is a routine alert."""
    return _extract_values(messages, name, _record_pattern(_WIRE_TYPES), _WIRE_TYPES)
