"""Read and write Parquet files stored in a binary column, using Arrow inside Spark tasks."""

from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wardbeat.functions.object_names import is_data_object
from wardbeat.operators.arrow_groups import group_starts, register_pickle_by_value
from wardbeat.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA

register_pickle_by_value(__name__)

# Values of the `content` column returned by `unpack_objects`.
READING = "reading"
EMPTY_FILE = "empty_file"
BROKEN_FILE = "broken_file"

_ARCHIVE_FIELDS = pa.schema(
    zip(
        ARCHIVE_COLUMNS,
        [
            pa.string(),
            pa.string(),
            pa.string(),
            pa.string(),
            pa.float32(),
            pa.string(),
            pa.int32(),
        ],
    )
)
_BATCH_ROWS = 65_536
_BATCH_BYTES = 16 << 20
_ROW_GROUP_ROWS = 4 * _BATCH_ROWS


def is_reading() -> Column:
    """Return whether a row from `unpack_objects` is a reading."""
    return col("content") == READING


def is_broken() -> Column:
    """Return whether a row from `unpack_objects` represents an invalid or truncated Parquet file."""
    return col("content") == BROKEN_FILE


def _open(file_bytes: pa.BinaryScalar) -> pa.Table | None:
    try:
        return pq.ParquetFile(pa.BufferReader(file_bytes.as_buffer())).read(
            use_threads=False
        )
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError, UnicodeDecodeError):
        return None


def _serialize(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression="snappy", store_schema=False)
    return sink.getvalue().to_pybytes()


def _conform_to_archive_schema(table: pa.Table) -> pa.Table:
    """Select and cast the seven archive columns, since other writers use wider numeric types.

    Columns that are missing or cannot be cast become null.
    """
    if table.schema.equals(_ARCHIVE_FIELDS):
        return table

    def cast_or_null(field: pa.Field) -> pa.Array | pa.ChunkedArray:
        with suppress(KeyError, pa.ArrowInvalid, pa.ArrowNotImplementedError):
            return table[field.name].cast(field.type)
        return pa.nulls(table.num_rows, field.type)

    return pa.table(
        [cast_or_null(field) for field in _ARCHIVE_FIELDS], schema=_ARCHIVE_FIELDS
    )


def _flatten(
    metadata: pa.RecordBatch, content_types: list[str], tables: list[pa.Table]
) -> list[pa.RecordBatch]:
    """Concatenate per-file tables into record batches, attaching the source file's metadata to each row."""
    row_counts = [table.num_rows for table in tables]
    metadata = metadata.append_column("content", pa.array(content_types)).append_column(
        "file_rows", pa.array(row_counts)
    )
    metadata = metadata.take(np.repeat(np.arange(len(tables)), row_counts))
    rows = pa.concat_tables(tables).combine_chunks()
    return pa.table(
        [*metadata.columns, *rows.columns], [*metadata.schema.names, *ARCHIVE_COLUMNS]
    ).to_batches(_BATCH_ROWS)


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    null_row = pa.Table.from_pylist([{}], schema=_ARCHIVE_FIELDS)
    for batch in batches:
        metadata = batch.drop_columns("object_bytes")
        content_types, tables, row_count = [], [], 0
        for files_read, file_bytes in enumerate(batch["object_bytes"], start=1):
            table = _open(file_bytes)
            content_types.append(
                BROKEN_FILE
                if table is None
                else READING if table.num_rows else EMPTY_FILE
            )
            tables.append(
                _conform_to_archive_schema(table)
                if content_types[-1] == READING
                else null_row
            )
            row_count += tables[-1].num_rows
            if row_count >= _BATCH_ROWS or files_read == batch.num_rows:
                yield from _flatten(
                    metadata[files_read - len(tables) : files_read],
                    content_types,
                    tables,
                )
                content_types, tables, row_count = [], [], 0


def unpack_objects(
    objects: DataFrame, *passthrough_cols: str, counted: bool = False
) -> DataFrame:
    """Extract readings from data objects, keeping each source object's `object_name` and `passthrough_cols`.

    A file without readings yields one row of nulls; `content` distinguishes readings, empty files and corrupt files.
    If `counted` is true, `file_rows` holds the number of rows produced by the source file.
    """
    metadata_ddl = (
        objects.select("object_name", *passthrough_cols).schema.toNullable().toDDL()
    )
    files = objects.where(is_data_object()).select(
        "object_name", *passthrough_cols, "object_bytes"
    )
    rows = files.mapInArrow(
        _unpack_batches,
        f"{metadata_ddl}, content string, file_rows bigint, {ARCHIVE_SCHEMA}",
    )
    return rows if counted else rows.drop("file_rows")


def _object_parts(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield (object key, readings) chunks of bounded size. Expanding rows by `copies` is deferred until this step."""
    for batch in filter(len, batches):
        readings = (
            pa.Table.from_batches([batch]).select(ARCHIVE_COLUMNS).cast(_ARCHIVE_FIELDS)
        )
        cumulative_copies = batch["copies"].to_numpy().cumsum()
        start_indices = group_starts(batch, keys)
        bounds = np.append(0, cumulative_copies)[
            [*start_indices, batch.num_rows]
        ].tolist()
        for key, group_start, group_end in zip(
            batch.select(keys).take(start_indices).to_pylist(), bounds, bounds[1:]
        ):
            for start in range(group_start, group_end, _BATCH_ROWS):
                indices = cumulative_copies.searchsorted(
                    np.arange(start, min(start + _BATCH_ROWS, group_end)), "right"
                )
                yield tuple(key.values()), readings.take(indices)


def _write_row_groups(chunks: Iterable[pa.Table]) -> bytes:
    """Serialize chunks to Parquet, with row groups independent of chunk boundaries.

    Only one uncompressed row group is buffered at a time.
    """
    sink = pa.BufferOutputStream()
    buffered = _ARCHIVE_FIELDS.empty_table()
    with pq.ParquetWriter(
        sink, _ARCHIVE_FIELDS, compression="snappy", store_schema=False
    ) as writer:
        for chunk in chunks:
            buffered = pa.concat_tables([buffered, chunk])
            if buffered.num_rows > _ROW_GROUP_ROWS:
                writer.write_table(buffered[:_ROW_GROUP_ROWS].combine_chunks())
                buffered = buffered[_ROW_GROUP_ROWS:]
        writer.write_table(buffered.combine_chunks())
    return sink.getvalue().to_pybytes()


def _pack_batches(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    output_type = pa.struct(
        [*((key, pa.string()) for key in keys), ("object_bytes", pa.binary())]
    )
    files, buffered_bytes = [], 0
    for key, chunks in groupby(_object_parts(batches, keys), key=itemgetter(0)):
        files.append((*key, _write_row_groups(map(itemgetter(1), chunks))))
        buffered_bytes += len(files[-1][-1])
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(files, output_type))
            files, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(files, output_type))


def pack_objects(readings: DataFrame, *keys: str) -> DataFrame:
    """Group readings by the string columns `keys` and serialize each group as Snappy Parquet in `object_bytes`.

    If a `copies` column is present, each row is written that many times.
    """
    sort_cols = list(dict.fromkeys([*keys, "timestamp", *ARCHIVE_COLUMNS]))
    copies = col("copies") if "copies" in readings.columns else lit(1).alias("copies")
    schema = ", ".join([*(f"{key} string" for key in keys), "object_bytes binary"])
    grouped = (
        readings.select(*sort_cols, copies)
        .repartition(*keys)
        .sortWithinPartitions(*sort_cols)
    )
    return grouped.mapInArrow(partial(_pack_batches, keys=list(keys)), schema)


def _remove_patient_rows(
    batches: Iterable[pa.RecordBatch], patient_id: str
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "object_name": pa.string(),
            "row_count": pa.int64(),
            "removed": pa.int64(),
            "new_bytes": pa.binary(),
        }
    )
    target_id = pc.ascii_upper(pc.ascii_trim(pa.scalar(patient_id), " "))
    for batch in batches:
        results = []
        for object_name, file_bytes in zip(
            batch["object_name"].to_pylist(), batch["object_bytes"]
        ):
            result = {"object_name": object_name}
            if (table := _open(file_bytes)) is not None:
                normalized_ids = pc.ascii_upper(
                    pc.ascii_trim(_conform_to_archive_schema(table)["patient_id"], " ")
                )
                matches = pc.equal(normalized_ids, target_id).fill_null(False)
                result |= {
                    "row_count": table.num_rows,
                    "removed": pc.sum(matches, min_count=0).as_py(),
                }
                if result["removed"]:
                    result["new_bytes"] = _serialize(table.filter(pc.invert(matches)))
            results.append(result)
        yield pa.RecordBatch.from_pylist(results, schema=schema)


def rewrite_without_patient(objects: DataFrame, patient_id: str) -> DataFrame:
    """Remove a patient's rows from each data object, ignoring ASCII case and surrounding spaces in the ID.

    Returns each object's original `row_count`, the number of rows `removed`, and `new_bytes` if any were removed.
    All three are null for a corrupt file.
    """
    files = objects.where(is_data_object()).select("object_name", "object_bytes")
    schema = "object_name string, row_count bigint, removed bigint, new_bytes binary"
    return files.mapInArrow(
        partial(_remove_patient_rows, patient_id=patient_id), schema
    )
