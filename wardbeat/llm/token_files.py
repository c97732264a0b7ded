"""Binary shard files of token ids, compressed after a byte or bit shuffle.

The low and high bits of token ids have very different distributions, so they compress better separately. A shard is
split into chunks with a fixed number of ids. Each chunk is transposed into byte planes or bit planes, and each plane
becomes one zstandard frame. A shard file has the following layout, with all numbers little-endian:

    frames    in chunk order, least significant plane first; all-zero planes are omitted
    index     frame size for each chunk and plane, as uint32
    trailer   number of ids (uint64), ids per chunk (uint32), bits per plane (uint32), "TOKPLANE"

A token store is a directory with `shards/` and the Parquet table `documents/`, which indexes each document's location.
Each task attempt writes shards under new names, and only shards referenced by the document index belong to the store.
An executor failure therefore leaves at most orphaned files that are never read.
"""

import re
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, xxhash64

from wardbeat import storage
from wardbeat.llm.arrays import binary_array, blocks, lengths_to_offsets
from wardbeat.llm.tasks import (
    WorkerSingleton,
    shuffle_partitions,
    text_blocks,
    sanitize_text,
)
from wardbeat.llm.tokenizer import ID_TYPE, encode_documents, unpack_ids, load_tokenizer
from wardbeat.operators.joins import lookup_join

_MAGIC = b"TOKPLANE"
_TRAILER_FORMAT = "<QII8s"
_IDS_PER_BATCH = 1 << 20
_DOC_LOCATION_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, shard string, shard_start bigint"
)


class ShardLayout(NamedTuple):
    """Shard size and compression settings.

    A shard is closed after the document that brings it to at least `shard_ids` ids. `plane_bits` is 8 for byte planes
    and 1 for bit planes.
    """

    shard_ids: int = 1 << 28
    chunk_ids: int = 1 << 16
    plane_bits: int = 8
    level: int = 3


def _ids_to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    planes = np.ascontiguousarray(ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T)
    return (
        planes
        if plane_bits == 8
        else np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    )


def _planes_to_ids(planes: dict[int, bytes], plane_bits: int, count: int) -> np.ndarray:
    ids = np.zeros(count, ID_TYPE)
    for plane_index, plane in planes.items():
        values = np.frombuffer(plane, np.uint8)
        values = values if plane_bits == 8 else np.unpackbits(values, count=count)
        ids |= values.astype(ID_TYPE) << plane_index * plane_bits
    return ids


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(r"(\w+):(//[^/]*)?(/.*)", uri).groups()
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}/"
    )
    return fs, root.rstrip("/") + path


class ShardWriter:
    """Appends token ids to a new shard file, buffering less than one chunk."""

    def __init__(self, folder: str, layout: ShardLayout) -> None:
        self.name, self.n_ids = f"{uuid4().hex}.bin", 0
        fs, path = _locate(f"{folder}/{self.name}")
        self._file = fs.open_output_stream(path)
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(layout.level, write_checksum=True)
        self._waiting = np.empty(0, ID_TYPE)
        self._frame_sizes = []

    def _write_chunks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self._layout.chunk_ids):
            for plane in _ids_to_planes(
                ids[start : start + self._layout.chunk_ids], self._layout.plane_bits
            ):
                self._frame_sizes.append(
                    self._file.write(self._compressor.compress(plane))
                    if plane.any()
                    else 0
                )

    def write(self, ids: np.ndarray) -> None:
        """Append token ids to the shard."""
        self.n_ids += len(ids)
        ids = np.concatenate([self._waiting, ids])
        full_chunks, self._waiting = np.split(
            ids, [len(ids) - len(ids) % self._layout.chunk_ids]
        )
        self._write_chunks(full_chunks)

    def close(self) -> None:
        """Flush the last chunk, write the index and trailer, and close the file."""
        self._write_chunks(self._waiting)
        self._file.write(np.array(self._frame_sizes, "<u4").tobytes())
        self._file.write(
            struct.pack(
                _TRAILER_FORMAT,
                self.n_ids,
                self._layout.chunk_ids,
                self._layout.plane_bits,
                _MAGIC,
            )
        )
        self._file.close()


class ShardReader:
    """Provides random access to the token ids in an open shard file. Corrupt frames fail checksum validation."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = max(0, file.size() - struct.calcsize(_TRAILER_FORMAT))
        trailer = file.read_at(file.size() - trailer_offset, trailer_offset)
        if not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        self.n_ids, self._chunk_ids, self._plane_bits, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        n_planes = 8 * ID_TYPE.itemsize // self._plane_bits
        index_bytes = 4 * n_planes * -(-self.n_ids // self._chunk_ids)
        index = np.frombuffer(
            file.read_at(index_bytes, trailer_offset - index_bytes), "<u4"
        )
        self._frame_sizes = index.reshape(-1, n_planes)
        self._chunk_offsets = lengths_to_offsets(self._frame_sizes.sum(axis=1))
        self._last_number, self._last_chunk = None, None

    def _chunk(self, chunk_index: int) -> np.ndarray:
        if chunk_index != self._last_number:
            offsets = lengths_to_offsets(self._frame_sizes[chunk_index])
            frames = self._file.read_at(offsets[-1], self._chunk_offsets[chunk_index])
            nonzero_planes = np.flatnonzero(self._frame_sizes[chunk_index]).tolist()
            planes = {
                i: self._decompressor.decompress(frames[offsets[i] : offsets[i + 1]])
                for i in nonzero_planes
            }
            count = min(self._chunk_ids, self.n_ids - chunk_index * self._chunk_ids)
            self._last_number, self._last_chunk = chunk_index, _planes_to_ids(
                planes, self._plane_bits, count
            )
        return self._last_chunk

    def read(self, start: int, count: int) -> np.ndarray:
        """Return `count` ids from offset `start`, reading only the chunks that contain them."""
        chunk_size, end = self._chunk_ids, start + count
        chunk_starts = range(start - start % chunk_size, end, chunk_size)
        parts = [
            self._chunk(offset // chunk_size)[max(0, start - offset) : end - offset]
            for offset in chunk_starts
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *parts])


def _encode_batches(
    tokenizer: WorkerSingleton, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_blocks(batch["text"]):
            yield batch[: len(texts)].append_column(
                "ids", encode_documents(tokenizer, end_id, texts)
            )
            batch = batch[len(texts) :]


def _write_shards(
    folder: str, layout: ShardLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    writer, shard_index = None, 0
    for batch in batches:
        while batch.num_rows:
            writer = writer or ShardWriter(folder, layout)
            ids, offsets = unpack_ids(batch["ids"])
            n_docs = int(np.searchsorted(offsets[:-1], layout.shard_ids - writer.n_ids))
            locations = {
                "doc_id": batch["doc_id"][:n_docs],
                "n_tokens": np.diff(offsets[: n_docs + 1]),
                "shard": pa.repeat(writer.name, n_docs),
                "shard_start": writer.n_ids + offsets[:n_docs],
                "number": pa.repeat(shard_index, n_docs),
            }
            writer.write(ids[: offsets[n_docs]])
            if writer.n_ids >= layout.shard_ids:
                writer.close()
                writer, shard_index = None, shard_index + 1
            batch = batch[n_docs:]
            yield pa.RecordBatch.from_pydict(locations)
    if writer:
        writer.close()


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Encode each row of `docs`, append `end_id`, and write the token ids in ascending doc_id order.

    Null or empty text is stored as just `end_id`, and long text spans as many chunks as needed. Null doc_ids sort
    first. Rows with the same doc_id are all stored, ordered by text hash. Empty input produces an empty store, and
    columns other than doc_id and text are ignored. Raises FileExistsError instead of overwriting an existing store.
    """
    spark = docs.sparkSession
    if layout.plane_bits not in (1, 8) or min(layout.shard_ids, layout.chunk_ids) < 1:
        raise ValueError(
            "planes have 1 or 8 bits, and shards and chunks at least one id"
        )
    if storage.exists(spark, f"{path}/documents"):
        raise FileExistsError(f"{path} already holds a token store")
    shards_dir = storage.qualify_path(spark, f"{path}/shards")
    storage.make_folder(spark, shards_dir)

    # Range partitioning samples its input in a separate pass, so encode afterwards to avoid tokenizing twice.
    sort_keys = [col("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange(
        shuffle_partitions(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    tokenizer = load_tokenizer(spark, tokenizer_path)
    written = sorted_texts.withColumn("text", sanitize_text()).mapInArrow(
        lambda batches: _write_shards(
            shards_dir, layout, _encode_batches(tokenizer, end_id, batches)
        ),
        "doc_id bigint, n_tokens bigint, shard string, shard_start bigint, number bigint",
    )
    locations = storage.materialize(written.withColumn("task", spark_partition_id()))

    # The unpartitioned window runs in a single task, but its input has only one row per shard file.
    shard_sizes = locations.groupBy("task", "number", "shard").agg(
        F.sum("n_tokens").alias("size")
    )
    shard_offset = F.sum("size").over(Window.orderBy("task", "number")) - col("size")
    locations = lookup_join(
        locations, shard_sizes.select("shard", shard_offset.alias("before")), ["shard"]
    )
    start = (col("before") + col("shard_start")).alias("start")
    locations.select("doc_id", start, "n_tokens", "shard", "shard_start").write.parquet(
        f"{path}/documents"
    )


def _read_shards(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, rows in groupby(batch["shard"].to_pylist()):
            n_docs = len(list(rows))
            locations, batch = batch[:n_docs], batch[n_docs:]
            fs, path = _locate(f"{folder}/{shard}")
            with fs.open_input_file(path) as file:
                reader = ShardReader(file)
                for block in blocks(locations["n_tokens"], _IDS_PER_BATCH):
                    starts, lengths = (
                        locations[name][block].to_pylist()
                        for name in ("shard_start", "n_tokens")
                    )
                    ids = binary_array(
                        np.concatenate(list(map(reader.read, starts, lengths))),
                        lengths_to_offsets(lengths),
                    )
                    yield locations[block].append_column("ids", ids.cast(pa.binary()))


def read_document_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's location: doc_id, start (global token offset), n_tokens, shard and shard_start."""
    return spark.read.schema(_DOC_LOCATION_SCHEMA).parquet(f"{path}/documents")


def read_token_store(
    spark: SparkSession, path: str, locations: DataFrame | None = None
) -> DataFrame:
    """Return the document index with each document's `ids` as little-endian unsigned 32-bit integers.

    To read only some documents, pass a subset of the rows from `read_document_index` as `locations`.
    """
    locations = read_document_index(spark, path) if locations is None else locations
    offset_bucket = floor(col("shard_start") / _IDS_PER_BATCH)
    partitioned = locations.repartition(
        shuffle_partitions(locations), "shard", offset_bucket
    )
    partitioned = partitioned.sortWithinPartitions("shard", "shard_start")
    return partitioned.mapInArrow(
        partial(_read_shards, storage.qualify_path(spark, f"{path}/shards")),
        f"{_DOC_LOCATION_SCHEMA}, ids binary",
    )
