"""Similarity digests from statistically improbable features (Roussev, "Data Fingerprinting with Similarity Digests").

Each 64-byte window gets an entropy score and is ranked by how rare that score is in the corpus. A window becomes a
feature if it is the rarest of 64 neighbours at least 16 times. Selection is local, so an edit only changes nearby
features. Features are inserted in order into a sequence of 256-byte Bloom filters. The digest is that sequence in
Base64, about 4% of the size of a long text. Digests are only comparable if they were built with the same ranks.
"""

import base64
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from wardbeat.functions.columns import ColumnOrName
from wardbeat.llm.arrays import (
    blocks,
    lengths_to_offsets,
    to_byte_buffer,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
)
from wardbeat.llm.tasks import map_text_blocks, text_blocks, sanitize_text

WINDOW = 64
NEIGHBOURS = 64
MIN_POPULARITY = 16
MAX_SCORE = 1000
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Overlap up to this many standard deviations above chance is treated as zero.
_NOISE_DEVIATIONS = 3

# Score windows in chunks that fit in the CPU cache, and compare filters in bounded blocks.
_STRETCH = 1 << 16
_PAIRS_PER_BLOCK = 1 << 14

# c * log2(c) for each byte count c, in fixed point so running sums don't depend on their starting position.
_ENTROPY_WEIGHTS = np.rint(
    np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1)) * 4096
).astype(np.int32)


def entropy_scores(data: np.ndarray) -> np.ndarray:
    """Compute each sliding window's Shannon entropy, from 0 to `MAX_SCORE`. Requires at least `WINDOW` bytes."""
    # Each slide changes two counts: the outgoing byte has `later_counts` duplicates, the incoming `earlier_counts`.
    later_counts, earlier_counts = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW):
        matches = (data[distance:] == data[:-distance]).view(np.uint8)
        later_counts[:-distance] += matches
        earlier_counts[distance:] += matches
    weight_deltas = np.diff(_ENTROPY_WEIGHTS)
    window_deltas = weight_deltas.take(earlier_counts[WINDOW:]) - weight_deltas.take(
        later_counts[:-WINDOW]
    )
    initial_entropy = int(
        _ENTROPY_WEIGHTS[WINDOW] - _ENTROPY_WEIGHTS[np.bincount(data[:WINDOW])].sum()
    )
    return (
        (
            initial_entropy
            - np.cumulative_sum(window_deltas, dtype=np.int32, include_initial=True)
        )
        * MAX_SCORE
        // _ENTROPY_WEIGHTS[WINDOW]
    )


def _valid_window_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the start positions whose window fits within a single text."""
    tail_lengths = np.minimum(np.diff(offsets), WINDOW - 1)
    is_valid = np.ones(offsets[-1], bool)
    is_valid[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_valid


def _count_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(MAX_SCORE + 1, np.int64)
    for texts in (texts for batch in batches for texts in text_blocks(batch[0])):
        data, offsets = to_byte_buffer(texts)
        is_valid = _valid_window_mask(offsets)
        for start in range(0, len(data) - WINDOW + 1, _STRETCH):
            scores = entropy_scores(data[start : start + _STRETCH + WINDOW - 1])
            counts += np.bincount(
                scores[is_valid[start : start + len(scores)]], minlength=len(counts)
            )
    yield pa.record_batch({"score": np.arange(len(counts)), "windows": counts})


def rarity_ranks(docs_df: DataFrame) -> np.ndarray:
    """Rank entropy scores by frequency across all windows, with 0 the rarest. Higher scores come first in a tie."""
    partial_counts_df = docs_df.select(sanitize_text().alias("text")).mapInArrow(
        _count_scores, "score bigint, windows bigint"
    )
    window_counts = dict(partial_counts_df.groupBy("score").sum("windows").collect())
    return np.argsort(
        sorted(
            range(MAX_SCORE + 1),
            key=lambda score: (window_counts.get(score, 0), -score),
        )
    )


def select_features(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the start positions of features in concatenated texts. Ties in rarity go to the earliest window."""
    # Neighbourhoods extend past text boundaries into masked windows, but never reach another text's valid windows.
    padding = WINDOW + NEIGHBOURS + MIN_POPULARITY - 2
    scale = 2 * _STRETCH
    sentinel = np.iinfo(np.int32).max
    data = np.pad(data, padding)
    is_valid = np.pad(_valid_window_mask(offsets), padding)
    rank_keys = ranks.astype(np.int32) * scale
    is_feature = np.zeros(len(data), bool)
    for start in range(0, len(data) - padding + 1, _STRETCH):
        min_keys = rank_keys.take(
            entropy_scores(data[start : start + _STRETCH + padding - 1])
        )
        min_keys = np.where(
            is_valid[start : start + len(min_keys)],
            min_keys + np.arange(len(min_keys), dtype=np.int32),
            sentinel,
        )
        for shift in 1 << np.arange(NEIGHBOURS.bit_length() - 1):
            min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
        # A window is the minimum of consecutive neighbourhoods, so checking both ends of a MIN_POPULARITY run suffices.
        first = min_keys[: 1 - MIN_POPULARITY]
        last = min_keys[MIN_POPULARITY - 1 :]
        is_feature[start + first[(first == last) & (first != sentinel)] % scale] = True
    return np.flatnonzero(is_feature) - padding


def _compute_digests(ranks: np.ndarray, texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    starts = select_features(data, offsets, ranks)
    raw_bytes = data.tobytes()
    hashes = [
        xxh64_intdigest(raw_bytes[start : start + WINDOW]) for start in starts.tolist()
    ]
    features = [
        list(dict.fromkeys(hashes[first:last]))
        or [xxh64_intdigest(raw_bytes[start:end])]
        for (first, last), (start, end) in zip(
            pairwise(np.searchsorted(starts, offsets)), pairwise(offsets)
        )
    ]
    counts = np.array(list(map(len, features)))
    filter_offsets = lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
    filter_indices = (
        filter_offsets[:-1].repeat(counts)
        + concat_ranges(0, counts) // FEATURES_PER_FILTER
    )
    filters = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    hash_bits = np.array([h for row in features for h in row], np.uint64)
    for _ in range(BITS_PER_FEATURE):
        hash_bits, bit_indices = np.divmod(hash_bits, FILTER_BITS)
        filters[filter_indices, bit_indices] = True
    packed = np.packbits(filters, axis=1)
    return pa.array(
        [
            base64.b64encode(packed[first:last])
            for first, last in pairwise(filter_offsets)
        ],
        pa.string(),
    )


def similarity_digest(ranks: np.ndarray, text: ColumnOrName = "text") -> Column:
    """Compute the digest of an entire text. The result depends only on the text and the `rarity_ranks`.

    Features are deduplicated. A text without features, such as one under 64 bytes, is hashed as a single feature and
    so matches only exact duplicates. Null text is treated as empty.
    """
    return map_text_blocks(partial(_compute_digests, ranks), "string", text)


def _decode_bloom_filters(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(
        pa.array(
            map(base64.b64decode, digests.fill_null("").to_pylist()), pa.large_binary()
        )
    )
    return data.view(np.uint64).reshape(-1, FILTER_BITS // 64), offsets // (
        FILTER_BITS // 8
    )


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int64)


def _chance_adjusted_overlap(
    overlap: np.ndarray, left_bits: np.ndarray, right_bits: np.ndarray
) -> np.ndarray:
    """Rescale filter overlap so that chance maps to 0 and full containment to the smaller set-bit count."""
    max_overlap = np.minimum(left_bits, right_bits)
    expected = left_bits * right_bits / FILTER_BITS
    stddev = np.sqrt(
        expected * (1 - left_bits / FILTER_BITS) * (1 - right_bits / FILTER_BITS)
    )
    noise_floor = np.minimum(
        np.maximum(expected + _NOISE_DEVIATIONS * stddev, BITS_PER_FEATURE - 1),
        max_overlap - 1,
    )
    return max_overlap * np.maximum(
        (overlap - noise_floor) / (max_overlap - noise_floor), 0
    )


def _compute_similarity(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
    (left, left_offsets), (right, right_offsets) = _decode_bloom_filters(
        left_digests
    ), _decode_bloom_filters(right_digests)
    left_bits = _count_set_bits(left)
    right_bits = _count_set_bits(right)
    left_best = np.zeros(len(left))
    right_best = np.zeros(len(right))
    right_starts = right_offsets[offsets_to_row_indices(left_offsets)]
    pair_counts = np.diff(right_offsets)[offsets_to_row_indices(left_offsets)]
    for block in blocks(pair_counts, _PAIRS_PER_BLOCK):
        i = np.r_[block].repeat(pair_counts[block])
        j = concat_ranges(right_starts[block], pair_counts[block])
        overlap = _chance_adjusted_overlap(
            _count_set_bits(left[i] & right[j]), left_bits[i], right_bits[j]
        )
        np.maximum.at(left_best, i, overlap)
        np.maximum.at(right_best, j, overlap)
    matched_bits = reduce_rows(left_best, left_offsets) + reduce_rows(
        right_best, right_offsets
    )
    total_bits = reduce_rows(left_bits, left_offsets) + reduce_rows(
        right_bits, right_offsets
    )
    return pa.array(matched_bits / np.maximum(total_bits, 1))


def digest_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the chance-adjusted fraction of set bits that filters share with their best match in the other digest.

    The score is symmetric: 1 for identical texts, about 0.5 if half is shared, and 0 if unrelated or either is null.
    """
    return arrow_udf(_compute_similarity, "double")(left, right)


def fingerprint_documents(
    docs_df: DataFrame, ranks: np.ndarray | None = None
) -> DataFrame:
    """Add each text's `similarity_digest` as `fingerprint`. By default, ranks are computed from `docs_df`.

    All rows and columns are preserved, including duplicates; an existing `fingerprint` column is overwritten. Only the
    1,001 entropy score counts are shuffled.
    """
    return docs_df.withColumn(
        "fingerprint",
        similarity_digest(rarity_ranks(docs_df) if ranks is None else ranks),
    )
