"""Helpers for comparing Spark results with reference SQL and expected rows computed in Python."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardbeat.plans.definitions import render_definition
from wardbeat.schemas import TABLE_SCHEMAS
from wardbeat.sources.tables import table_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query and return the result."""
    return run_sql(data_dir, render_definition(name))


def rows_of(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows as plain tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def _sort_key(row: tuple) -> tuple:
    exact_key = repr([value for value in row if not isinstance(value, float | list)])
    return exact_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return False


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(rows_of(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, wanted {expected_row} ({len(actual)} rows for {len(expected)})"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the result has the same column names, types and rows as the reference SQL query."""
    actual = result.toArrow()
    expected = run_reference_sql(data_dir, name)
    assert actual.column_names == expected.column_names
    assert [getattr(dtype, "value_type", dtype) for dtype in actual.schema.types] == [
        getattr(dtype, "value_type", dtype) for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)
