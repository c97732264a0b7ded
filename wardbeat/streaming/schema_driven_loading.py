"""Load messages into a table using their embedded schemas, with additive schema evolution.

Each column maps to a (field name, stored type) pair, so a field whose type changes gets a second column. Each batch
commit records the full column list, and columns added later read as null in older files.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    exists,
    get,
    inline,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from wardbeat.functions import strict_json as json
from wardbeat.functions.columns import evaluate_once, sum_or_zero
from wardbeat.functions.field_definitions import DEFINITIONS_TYPE, SQL_TYPES
from wardbeat.functions.signals import is_finite, normalize_negative_zero
from wardbeat.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS, POSITION_SCHEMA
from wardbeat.sources.batch_tables import BatchTable
from wardbeat.streaming.runner import StreamingJob

_STORED_TYPES = {
    declared: "bigint" if sql_type == "int" else sql_type
    for declared, sql_type in SQL_TYPES.items()
}
_RESERVED_NAMES = (*POSITION_COLUMNS, "batch", "batch_id")


class FieldColumn(NamedTuple):
    """A field-to-column mapping. `name` is the sanitized field name, with a suffix if needed to make it unique."""

    field_name: str
    stored_type: str
    name: str


def _parse_field_definition(definition: Column) -> Column:
    return struct(
        json.string_value(definition["field"]).alias("field_name"),
        json.string_value(definition["type"]).alias("declared"),
        json.boolean_value(definition["optional"])
        .eqNullSafe(True)
        .alias("is_optional"),
    )


def _parse_field_value(declaration: Column, value: Column) -> Column:
    """Return a field struct with its `stored_type` and its value as `text`, which is null on a type mismatch."""
    double_value = value.try_cast("double")
    bigint_value = json.bigint_value(value)
    typed_values = {
        "string": json.string_value(value),
        "boolean": json.boolean_value(value),
        "double": when(
            is_finite(double_value)
            & ~schema_of_variant(value).isin("STRING", "BOOLEAN"),
            double_value,
        ),
        "int": bigint_value.try_cast("int"),
        "bigint": bigint_value,
    }

    def match_type(cases: dict[str, Column | str]) -> Column:
        return coalesce(
            *[
                when(declaration.declared == declared, result)
                for declared, result in cases.items()
            ]
        )

    return struct(
        declaration.field_name.alias("field_name"),
        declaration.is_optional.alias("is_optional"),
        match_type(_STORED_TYPES).alias("stored_type"),
        match_type(
            {
                declared: typed_values[sql_type].cast("string")
                for declared, sql_type in SQL_TYPES.items()
            }
        ).alias("text"),
        (value.isNull() | is_variant_null(value)).alias("is_absent"),
    )


def parse_typed_messages(messages: DataFrame) -> DataFrame:
    """Add each message's declared `fields` with their values as text, and a rejection `reason` if it is invalid.

    Types are not coerced: a value must match its declared type, or be null or missing and declared optional.
    """
    parsed = json.with_parsed_json(messages)
    parsed = evaluate_once(
        parsed, "payload", json.get_member(".payload", "map<string, variant>")
    )
    parsed = evaluate_once(
        parsed,
        "fields",
        transform(
            json.get_member(".schema.fields", DEFINITIONS_TYPE), _parse_field_definition
        ),
    )
    fields = col("fields")
    values = transform(
        fields, lambda declaration: col("payload")[declaration.field_name]
    )
    parsed = evaluate_once(
        parsed, "fields", zip_with(fields, values, _parse_field_value)
    )
    reason = coalesce(
        json.parse_error_reason(),
        when(~json.is_object(".schema") | col("payload").isNull(), "no_envelope")
        .when(
            ~json.get_member(".schema.type", "string").eqNullSafe("struct"),
            "not_struct",
        )
        .when(fields.isNull() | (size(fields) == 0), "no_fields")
        .when(
            exists(
                fields,
                lambda field: field.field_name.isNull() | field.stored_type.isNull(),
            ),
            "bad_definition",
        )
        .when(size(array_distinct(fields.field_name)) < size(fields), "declared_twice")
        .when(
            exists(fields, lambda field: field.is_absent & ~field.is_optional),
            "missing_value",
        )
        .when(
            exists(fields, lambda field: ~field.is_absent & field.text.isNull()),
            "wrong_type",
        ),
    )
    validated = evaluate_once(parsed, "reason", reason).select(
        *messages.columns, "reason", "fields"
    )
    return validated.withColumn(
        "msg_value", when(col("reason").isNotNull(), col("msg_value"))
    )


def _extend_columns(
    columns: list[FieldColumn], declared_fields: set[tuple[str, str]]
) -> list[FieldColumn]:
    columns, used_names = list(columns), {
        *_RESERVED_NAMES,
        *(column.name for column in columns),
    }
    for field_name, stored_type in sorted(
        declared_fields - {column[:2] for column in columns}
    ):
        name = re.sub(r"[^a-z0-9]+", "_", field_name.lower()).strip("_") or "field"
        while name in used_names:
            name = f"{name}_{len(columns) + 1}"
        used_names.add(name)
        columns.append(FieldColumn(field_name, stored_type, name))
    return columns


class SchemaDrivenTable:
    """A table under `output`, with a `quarantine` for messages that fail validation against their embedded schema."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._table = BatchTable(spark, f"{output}/records", POSITION_SCHEMA)
        self._scratch = f"{output}/_typed"
        self.quarantine = BatchTable(
            spark, f"{output}/unfit_messages", f"{MESSAGE_SCHEMA}, reason string"
        )

    def start(self, job: StreamingJob, messages: DataFrame) -> None:
        """Start loading a stream of messages."""
        job.start(
            "records",
            parse_typed_messages(messages).writeStream.foreachBatch(self._load),
        )

    def columns(self, before_batch_id: int | None = None) -> list[FieldColumn]:
        """Return the columns declared by valid messages so far, or in batches before `before_batch_id`."""
        saved_columns = self._table.note(
            (
                self._table.next_batch_id()
                if before_batch_id is None
                else before_batch_id
            )
            - 1
        )
        return [FieldColumn(*column) for column in saved_columns or ()]

    def read(self) -> DataFrame:
        """Return one row per valid message, with its position and a value or null for each of the `columns`."""
        return self._with_columns(self.columns()).read().drop("batch_id")

    def profile(self) -> DataFrame:
        """Return each column's non-null count (`filled`), null count (`nulls`) and exact `distinct_values` count."""

        def to_cell_struct(column: FieldColumn) -> Column:
            value = (
                normalize_negative_zero(column.name)
                if column.stored_type == "double"
                else col(column.name)
            )
            return struct(
                lit(column.field_name), lit(column.stored_type), value.cast("string")
            )

        cells = array(*map(to_cell_struct, self.columns()))
        cells = inline(
            cells.cast(
                "array<struct<field_name: string, stored_type: string, value: string>>"
            )
        )
        value_counts = (
            self.read()
            .select(cells)
            .groupBy("field_name", "stored_type", "value")
            .count()
        )
        return value_counts.groupBy("field_name", "stored_type").agg(
            sum_or_zero(when(col("value").isNotNull(), col("count"))).alias("filled"),
            sum_or_zero(when(col("value").isNull(), col("count"))).alias("nulls"),
            count("value").alias("distinct_values"),
        )

    def _with_columns(self, columns: list[FieldColumn]) -> BatchTable:
        definitions = [f"`{column.name}` {column.stored_type}" for column in columns]
        return replace(self._table, schema=", ".join([POSITION_SCHEMA, *definitions]))

    @contextmanager
    def _set_aside(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Materialize a batch as temporary Parquet files during the load, so that it is parsed only once.

        Caching would repeat every field's name and type in every row, and each pass would scan all of them again.
        """
        staging_table = BatchTable(
            batch_df.sparkSession, self._scratch, batch_df.schema.toNullable().toDDL()
        )
        staged_batch = staging_table.stage(batch_df, batch_id)
        try:
            yield staged_batch.rows()
        finally:
            staged_batch.discard()

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            return

        def extract_value(column: FieldColumn) -> Column:
            field = get(
                "fields",
                (array_position("fields.field_name", column.field_name) - 1).cast(
                    "int"
                ),
            )
            return when(field.stored_type == column.stored_type, field.text).try_cast(
                column.stored_type
            )

        with self._set_aside(batch_df, batch_id) as parsed:
            self.quarantine.write(parsed.dropna(subset="reason"), batch_id)
            valid = parsed.where(col("reason").isNull())
            declared_fields = (
                valid.select(inline("fields"))
                .select("field_name", "stored_type")
                .distinct()
                .collect()
            )
            columns = _extend_columns(
                self.columns(batch_id), set(map(tuple, declared_fields))
            )
            records = valid.select(
                *POSITION_COLUMNS,
                *[extract_value(column).alias(column.name) for column in columns],
            )
            self._with_columns(columns).stage(records, batch_id).commit(columns)
