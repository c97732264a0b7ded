"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def struct_of(fields: Mapping[str, Column]) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    Catalyst pushes filters below `withColumn` by inlining the expression, which would repeat a JSON parse for
    every predicate on its result. A generator prevents this inlining, while filters on the other columns are
    still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def repeat_rows(df: DataFrame, count_col: str, chunk_size: int = 1 << 12) -> DataFrame:
    """Repeat each row `count_col` times (must be positive) and drop that column. Chunking keeps the arrays small."""
    remaining = col(count_col)
    chunks_df = df.withColumn(
        count_col, explode(sequence(remaining, lit(1), lit(-chunk_size)))
    )
    return chunks_df.withColumn(
        count_col, explode(sequence(lit(1), least(remaining, lit(chunk_size))))
    ).drop(count_col)
