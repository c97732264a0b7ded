"""Helpers for vectorized text processing inside Spark tasks."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from wardbeat.functions.columns import ColumnOrName, as_column, evaluate_once
from wardbeat.llm.arrays import blocks

# Temporary arrays are tens of times as large as the text, so limit how much text a task processes at a time.
BLOCK_BYTES = 2 << 20
_BYTES_PER_ROW = 128


class WorkerSingleton:
    """Lazily builds one object per Python worker from fixed-size broadcast data, such as a vocabulary."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Any], data: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return the object. It is cached in the worker's copy of the broadcast, so it is reused across tasks."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text in this form."""
    return make_valid_utf8(coalesce(as_column(text), lit("")))


def text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Slice `texts` into blocks of about `BLOCK_BYTES`, without splitting any individual text."""
    return (
        texts[block]
        for block in blocks(
            pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, BLOCK_BYTES
        )
    )


def release_arrow_memory() -> None:
    """Release unused memory from Arrow's pool, where it is unavailable to numpy and other workers."""
    pa.default_memory_pool().release_unused()


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: ColumnOrName = "text"
) -> Column:
    """Apply `func` to blocks of sanitized texts in an Arrow UDF. The other columns never leave the JVM."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, text_blocks(texts))
        release_arrow_memory()

    return arrow_udf(process_batches, result_type)(sanitize_text(text))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate an expensive struct once and add its fields as columns, overwriting any with the same names."""
    temp_col = unique_column_name(df, "result")
    df = evaluate_once(df, temp_col, struct)
    return df.withColumns(
        {field: df[temp_col][field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
