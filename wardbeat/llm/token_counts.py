"""Exact token counts, using overlapping chunks for long texts.

A tokenizer runs on one core and needs about a hundred times a text's size in memory, so long texts are split into
overlapping chunks that are encoded with offsets on different executors. Tokens near a chunk's edges may be wrong, so
adjacent chunks are aligned at a token boundary that both contain and that the tokenizer guarantees is stable: no
token can span it, regardless of context. Between two stable boundaries, a chunk's tokens match those of the full text.
If any overlap has no such boundary, the text is retried with wider overlaps, until at worst it is a single chunk.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    min_by,
    octet_length,
    posexplode_outer,
    sequence,
    sha2,
    size,
)

from wardbeat.llm.tasks import (
    WorkerSingleton,
    map_text_blocks,
    shuffle_partitions,
    sanitize_text,
)
from wardbeat.llm.tokenizer import load_tokenizer
from wardbeat.operators.joins import lookup_join
from wardbeat.storage import materialize

_OVERLAP_GROWTH_FACTOR = 16
_DOCUMENT_COLUMNS = ["key", "doc_id", "n_bytes", "n_chunks"]

# `seam` i is the overlap at the end of chunk i. `left` and `right` count tokens before `offset` in chunks i and i + 1.
_BOUNDARY_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("seam", "offset", "left", "right")]
)
_BOUNDARIES_SQL_TYPE = (
    "array<struct<seam: bigint, offset: bigint, left: bigint, right: bigint>>"
)


def _split_into_chunks(stride: int, overlap: int, texts: pa.Array) -> pa.Array:
    chunks = [
        [
            text[start : start + stride + overlap]
            for start in range(0, max(1, len(text) - overlap), stride)
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(chunks, pa.list_(pa.string()))


def _overlap_boundaries(
    tokenizer: WorkerSingleton,
    stride: int,
    overlap: int,
    text: str,
    chunk_index: int,
    is_last: bool,
) -> Iterator:
    """Yield the stable token boundaries in a chunk's two overlaps, with offsets relative to each overlap's start."""
    n_tokens, tokens_before = tokenizer.get().stable_boundaries(text)
    context = tokenizer.get().context
    for offset in range(context, overlap - context + 1):
        if chunk_index and offset in tokens_before:
            yield chunk_index - 1, offset, None, tokens_before[offset]
        if not is_last and stride + offset in tokens_before:
            yield chunk_index, offset, tokens_before[stride + offset], None
    if is_last:
        yield chunk_index, 0, n_tokens, 0


def _merge_chunk_counts(
    texts: DataFrame, tokenizer: WorkerSingleton, stride: int, overlap: int
) -> DataFrame:
    """Return token counts for texts whose chunks align in every overlap. `copies` counts the identical input rows."""

    @arrow_udf(_BOUNDARIES_SQL_TYPE)
    def find_boundaries(
        chunk_texts: pa.Array, chunk_indices: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        rows = zip(chunk_texts, chunk_indices.to_pylist(), is_last.to_pylist())
        results = [
            list(
                _overlap_boundaries(tokenizer, stride, overlap, text.as_py(), *position)
            )
            for text, *position in rows
        ]
        return pa.array(results, pa.list_(_BOUNDARY_ARROW_TYPE))

    chunks = (
        texts.withColumn(
            "chunks",
            map_text_blocks(
                partial(_split_into_chunks, stride, overlap), "array<string>"
            ),
        )
        .withColumn("n_chunks", size("chunks"))
        .select(*_DOCUMENT_COLUMNS, posexplode_outer("chunks").alias("chunk", "text"))
        .repartition(shuffle_partitions(texts), "key", "chunk")
    )
    boundaries = chunks.select(
        *_DOCUMENT_COLUMNS,
        inline(find_boundaries("text", "chunk", col("chunk") == col("n_chunks") - 1)),
    )
    matched = (
        boundaries.groupBy(*_DOCUMENT_COLUMNS, "seam", "offset")
        .agg(
            (F.max("left") - F.max("right")).alias("tokens"),
            count("left").alias("copies"),
        )
        .where(col("tokens").isNotNull())
    )
    seam_counts = matched.groupBy(*_DOCUMENT_COLUMNS, "copies", "seam").agg(
        min_by("tokens", "offset").alias("tokens")
    )
    totals = seam_counts.groupBy(*_DOCUMENT_COLUMNS, "copies").agg(
        F.sum("tokens").alias("n_tokens"), count("*").alias("spliced")
    )
    return totals.where(col("spliced") == col("n_chunks"))


def _count_long_texts(
    texts: DataFrame, tokenizer: WorkerSingleton, chunk_chars: int, overlap: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame of token counts per attempt, retrying unaligned texts with a wider overlap."""
    pending = materialize(
        texts.withColumn("key", concat_ws(":", "doc_id", sha2("text", 256)))
    )
    while not pending.isEmpty():
        aligned = materialize(
            _merge_chunk_counts(
                pending, tokenizer, max(chunk_chars - overlap, 2 * overlap), overlap
            )
        )
        exploded = aligned.withColumn("copy", explode(sequence(lit(1), "copies")))
        yield exploded.select("doc_id", "n_bytes", "n_tokens", "n_chunks")
        pending = materialize(
            lookup_join(pending, aligned.select("key"), ["key"], "left_anti")
        )
        overlap *= _OVERLAP_GROWTH_FACTOR


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 24_000, overlap: int = 128
) -> DataFrame:
    """Count tokens, returning one row (doc_id, n_bytes, n_tokens, n_chunks) per row of `docs`.

    `n_tokens` matches the tokenizer library's count for the full text, excluding BOS and EOS tokens. Null or empty
    text has zero bytes and zero tokens. Duplicate rows and null ids are counted like any others. Empty input yields no
    rows, and columns other than doc_id and text are ignored.
    """
    if not 0 < overlap < chunk_chars:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", octet_length(sanitize_text()).cast("bigint"))
    is_one_chunk = octet_length("text") <= chunk_chars
    n_tokens = map_text_blocks(
        lambda block: pa.array(np.diff(tokenizer.get().encode(block)[1])), "bigint"
    )
    short_counts = (
        texts.where(is_one_chunk)
        .withColumns({"n_tokens": n_tokens, "n_chunks": lit(1)})
        .drop("text")
    )
    long_counts = _count_long_texts(
        texts.where(~is_one_chunk), tokenizer, chunk_chars, overlap
    )
    return reduce(DataFrame.unionByName, long_counts, short_counts)
