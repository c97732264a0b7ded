"""Near-duplicate detection with SimHash: documents match when their fingerprints are within a small Hamming distance.

Exact duplicates share a fingerprint, which is searched only once. The search (`pigeonhole`) returns spanning edges
instead of all pairs, so even a very large near-duplicate group produces only a few rows per member.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    min_by,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wardbeat.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
)
from wardbeat.llm.pigeonhole import find_spanning_edges
from wardbeat.llm.tasks import map_text_blocks
from wardbeat.operators.components import connected_components
from wardbeat.operators.joins import attach, lookup_join, size_in_bytes
from wardbeat.storage import materialize

_SEED = 42


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    separator = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    buffer, word_starts = to_byte_buffer(
        pc.binary_join_element_wise(words, empty, separator)
    )
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first = concat_ranges(offsets[:-1], n_shingles)
    starts = word_starts[first]
    ends = (
        word_starts[first + np.minimum(n_words, shingle_words).repeat(n_shingles)] - 1
    )
    text_bytes = buffer.tobytes()
    hashes = (
        xxh64_intdigest(text_bytes[start:end], _SEED)
        for start, end in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, "<u8", len(starts)), lengths_to_offsets(n_shingles)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes, offsets = _shingle_hashes(texts, shingle_words)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    # Building a histogram of byte values first takes an eighth as many steps as counting bits directly.
    bin_starts = 256 * offsets_to_row_indices(offsets)
    histograms = (
        np.bincount(bin_starts + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None], bitorder="little").view(
            "<i8"
        )
    )


def simhash(shingle_words: int = 4) -> Column:
    """Return the SimHash of `text` as a bigint: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than `shingle_words` words
    forms a single shingle. Null text and text without words have fingerprint 0.
    """
    return map_text_blocks(partial(_compute_fingerprints, shingle_words), "bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near duplicates, returning one row (doc_id, fingerprint, component_id) per row of `docs`.

    component_id is the minimum doc_id in the document's connected component. Texts without words have fingerprint 0 and
    are matched like any others. Duplicate rows are preserved. A row with a null id can connect other rows, but is
    ignored when choosing component_id. Empty input yields no rows, and columns other than doc_id and text are ignored.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance can't be negative")
    fingerprints = materialize(
        docs.select("doc_id", simhash(shingle_words).alias("fingerprint"))
    )
    groups = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least"), count("*").alias("size")
        )
    )
    components = connected_components(
        find_spanning_edges(groups.select("fingerprint"), max_distance)
    )
    members = components.union(
        components.select("root", "root").distinct()
    ).withColumnRenamed("node", "fingerprint")

    # Most documents have no duplicates, so leave them out of the component_id lookup.
    duplicates = groups.join(members, "fingerprint", "left").where(
        col("root").isNotNull() | (col("size") > 1)
    )
    duplicates = materialize(
        duplicates.select(
            "fingerprint", "least", coalesce("root", "fingerprint").alias("root")
        )
    )
    labels = lookup_join(
        duplicates,
        duplicates.groupBy("root").agg(F.min("least").alias("component_id")),
        ["root"],
    )
    labeled = lookup_join(
        fingerprints,
        labels.select("fingerprint", "component_id"),
        ["fingerprint"],
        "left",
    )
    return labeled.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the minimum doc_id in each of the `near_duplicate_groups`, preserving all columns.

    At most one row is kept per (doc_id, fingerprint), with null ids treated as equal. Texts are shuffled only if the
    list of ids to drop is too large to broadcast.
    """
    # A struct is never null, so wrapping doc_id in one makes the join key null-safe.
    key = struct("doc_id").alias("key")
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("leads")
    groups = near_duplicate_groups(docs, shingle_words, max_distance).select(
        key, "fingerprint", is_canonical
    )
    key_stats = groups.groupBy("key").agg(
        bool_or("leads").alias("leads"), count("*").alias("rows")
    )
    duplicates = materialize(key_stats.where(~col("leads") | (col("rows") > 1)))
    keyed_docs = docs.select(key, struct("*").alias("row"))
    deduped = attach(
        keyed_docs,
        duplicates.select("key"),
        ["key"],
        "left_anti",
        size_in_bytes(duplicates),
    ).select("row")
    if not duplicates.where("leads").isEmpty():
        candidates = lookup_join(
            keyed_docs, duplicates.where("leads").select("key"), ["key"], "left_semi"
        )
        versions = candidates.withColumn("text", col("row.text")).withColumn(
            "fingerprint", simhash(shingle_words)
        )
        selected = versions.groupBy("key", "fingerprint").agg(
            min_by("row", xxhash64("text")).alias("row")
        )
        deduped = deduped.union(
            selected.join(
                groups.where("leads").distinct(), ["key", "fingerprint"]
            ).select("row")
        )
    return deduped.select("row.*")
