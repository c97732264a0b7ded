"""String helpers for normalizing and comparing manually entered identifiers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, octet_length, translate, trim, upper, when

from wardbeat.functions.columns import ColumnOrName, as_column


def has_text(value: ColumnOrName) -> Column:
    """Check whether the value is neither null nor empty. Never returns null."""
    value = as_column(value)
    return value.isNotNull() & (value != "")


def ascii_upper(value: ColumnOrName) -> Column:
    """Uppercase ASCII letters only. Pure ASCII text, the common case, uses the much faster `upper`."""
    is_ascii = octet_length(value) == length(value)
    return when(is_ascii, upper(value)).otherwise(
        translate(value, ascii_lowercase, ascii_uppercase)
    )


def normalize_id(value: ColumnOrName) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters; null if the result is empty."""
    trimmed = trim(value)
    return when(trimmed != "", ascii_upper(trimmed))
