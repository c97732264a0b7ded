"""SentencePiece encoding (by suffix-array matching) and decoding.

The distinct words in a batch are concatenated and indexed by a suffix array. Two binary searches find the range of
occurrences of each vocabulary piece. Sorted by position, the occurrences form the edges of a lattice of all possible
segmentations. The model type determines how a segmentation is chosen: unigram models take the highest-scoring path
(Viterbi), while BPE models repeatedly apply the best-ranked merge, because their scores are ranks and can't be summed.
"""

import heapq
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from wardbeat.llm.arrays import (
    binary_array,
    blocks,
    lengths_to_offsets,
    to_byte_buffer,
    code_points,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    struct_array,
)
from wardbeat.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
    read_piece_model,
)
from wardbeat.llm.tasks import WorkerSingleton, map_text_blocks, with_fields
from wardbeat.llm.tokenizer import ID_TYPE, WordCache

# Vectorized merging takes one pass per merge, so segments longer than this use a heap instead.
_MAX_VECTORIZED_LENGTH = 64

_IDS_PER_BLOCK = 1 << 19

# SentencePiece's penalty for an unknown character (subtracted from the lowest piece score) and its decoded text.
_UNKNOWN_PENALTY = 10
_UNKNOWN_TEXT = " ⁇ "


class Lattice(NamedTuple):
    """Segmentation lattice with edges sorted by start and end.

    `segments` holds the offsets of the segments that are solved independently; no edge crosses them. `table` has one
    row per start position, delimited by `table_bounds`, with the piece id (or -1) for each length up to the longest
    edge at that position.
    """

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    segments: np.ndarray
    table: np.ndarray
    table_bounds: np.ndarray

    def piece_at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the id of the piece that exactly matches each span, or -1 if there is none."""
        indices = self.table_bounds[starts] + ends - starts - 1
        return np.where(
            indices < self.table_bounds[1:][starts],
            self.table.take(indices, mode="clip"),
            -1,
        )


def _build_lattice(
    starts: np.ndarray, lengths: np.ndarray, pieces: np.ndarray
) -> Lattice:
    """Build a lattice from sorted edges. At least one edge must start at each position."""
    ends = starts + lengths
    longest_edges = np.cumsum(np.bincount(starts)) - 1
    table_bounds = lengths_to_offsets(lengths[longest_edges])
    table = np.full(table_bounds[-1], -1, np.int32)
    table[table_bounds[starts] + lengths - 1] = pieces
    max_ends = np.maximum.accumulate(ends[longest_edges])
    segments = np.append(0, max_ends[max_ends == 1 + np.arange(len(max_ends))])
    return Lattice(starts, ends, pieces, segments, table, table_bounds)


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first `depth` symbols.

    Uses a variant of prefix doubling in which each pass packs as many ranks as fit into an integer sort key.
    """
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_len = 1
    while True:
        bits = int(ranks.max()).bit_length()
        keys = np.zeros(len(ranks), np.int64)
        for step in range(63 // bits):
            shifted_ranks = ranks[step * prefix_len :]
            keys <<= bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_len = prefix_len * (63 // bits)
        if prefix_len >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0)


class PieceMatcher:
    """Finds all occurrences of all pieces. Characters are numbered from 1; 0 marks an out-of-vocabulary character."""

    def __init__(self, model: PieceModel) -> None:
        ids = sorted(
            np.flatnonzero(np.equal(model.kinds, NORMAL)), key=model.pieces.__getitem__
        )
        characters, offsets = code_points(pa.array(model.pieces).take(ids))
        alphabet = np.unique(characters)
        lengths = np.diff(offsets)
        self._numbers = np.zeros(
            0x110000, np.dtype(np.min_scalar_type(len(alphabet) + 1)).newbyteorder(">")
        )
        self._numbers[alphabet] = 1 + np.arange(len(alphabet))
        self._width = lengths.max()
        # Entry 0 is the unknown token. The rest are in lexicographic order, so matches at one position sort by length.
        self._ids, self._lengths = np.array(
            [[model.kinds.index(UNKNOWN), *ids], [1, *lengths]], np.int32
        )
        # The binary search bounds for a piece are the piece padded with the minimum symbol and with the maximum symbol.
        self._limits = []
        for padding in (0, len(alphabet) + 1):
            padded = np.full((len(ids), self._width), padding)
            padded[offsets_to_row_indices(offsets), concat_ranges(0, lengths)] = (
                self._numbers[characters]
            )
            self._limits.append(self._sort_keys(padded))

    def _sort_keys(self, rows: np.ndarray) -> np.ndarray:
        return (
            np.ascontiguousarray(rows, self._numbers.dtype)
            .view(f"S{self._width * self._numbers.itemsize}")
            .ravel()
        )

    def _occurrences(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start and entry index. Suffixes only need sorting up to the maximum piece length."""
        symbols = self._numbers[characters]
        order = suffix_array(symbols, self._width)
        suffixes = self._sort_keys(
            sliding_window_view(np.pad(symbols, (0, self._width)), self._width)[order]
        )
        lo = np.searchsorted(suffixes, self._limits[0])
        hi = np.searchsorted(suffixes, self._limits[1], "right")
        return order[concat_ranges(lo, hi - lo)], np.arange(1, len(self._ids)).repeat(
            hi - lo
        )

    def lattice(self, characters: np.ndarray, offsets: np.ndarray) -> Lattice:
        """Build the lattice for concatenated words. Every character gets an edge, falling back to the unknown token."""
        starts, entries = self._occurrences(characters)
        lengths = self._lengths[entries]
        positions = np.arange(len(characters))
        max_lengths = (offsets[1:].repeat(np.diff(offsets)) - positions).astype(
            np.int32
        )
        unknown = np.delete(positions, starts[lengths == 1])
        edges = np.concatenate(
            [(starts << 32 | entries)[lengths <= max_lengths[starts]], unknown << 32]
        )
        edges.sort()
        entries = edges & 0xFFFFFFFF
        return _build_lattice(edges >> 32, self._lengths[entries], self._ids[entries])


def _viterbi_path(lattice: Lattice, scores: np.ndarray) -> np.ndarray:
    """Run Viterbi on all segments at once and return the token boundaries.

    Edges with the same start and end relative to their segments never conflict, so they are relaxed together.
    """
    starts, ends, pieces, segments, *_ = lattice
    segment_starts = segments[:-1].repeat(np.diff(segments))[starts]
    relative_spans = (starts - segment_starts) << 32 | ends - segment_starts
    order = np.argsort(relative_spans)
    best = np.full(segments[-1] + 1, -np.inf)
    backpointers = np.zeros(segments[-1] + 1, np.int64)
    for edges in np.split(order, np.flatnonzero(np.diff(relative_spans[order])) + 1):
        path_scores = (
            np.where(starts[edges] > segment_starts[edges], best[starts[edges]], 0)
            + scores[pieces[edges]]
        )
        better = path_scores > best[ends[edges]]
        best[ends[edges[better]]], backpointers[ends[edges[better]]] = (
            path_scores[better],
            starts[edges[better]],
        )
    is_boundary = np.zeros(segments[-1] + 1, bool)
    frontier = segments
    while len(frontier):
        is_boundary[frontier] = True
        frontier = backpointers[frontier][~is_boundary[backpointers[frontier]]]
    return np.flatnonzero(is_boundary)


def _merge_by_heap(
    lattice: Lattice, scores: np.ndarray, start: int, end: int, is_boundary: np.ndarray
) -> None:
    edges = slice(*np.searchsorted(lattice.starts, [start, end]))
    spans = lattice.starts[edges] << 32 | lattice.ends[edges]
    cost_by_span = dict(zip(spans.tolist(), (-scores[lattice.pieces[edges]]).tolist()))
    prev_boundary = {pos: max(pos - 1, start) for pos in range(start, end + 1)}
    next_boundary = {pos: min(pos + 1, end) for pos in range(start, end + 1)}
    heap = []

    def push_candidate(middle: int) -> None:
        span = prev_boundary[middle] << 32 | next_boundary[middle]
        if start < middle < end and span in cost_by_span:
            heapq.heappush(
                heap,
                (
                    cost_by_span[span],
                    prev_boundary[middle],
                    middle,
                    next_boundary[middle],
                ),
            )

    for middle in range(start, end):
        push_candidate(middle)
    while heap:
        _, left, middle, right = heapq.heappop(heap)
        if is_boundary[middle] and (prev_boundary[middle], next_boundary[middle]) == (
            left,
            right,
        ):
            is_boundary[middle], next_boundary[left], prev_boundary[right] = (
                False,
                right,
                left,
            )
            push_candidate(left)
            push_candidate(right)


def _apply_bpe_merges(lattice: Lattice, scores: np.ndarray) -> np.ndarray:
    """Repeatedly merge each segment's best-ranked adjacent pair (leftmost on ties) and return the token boundaries."""
    segments = lattice.segments
    sizes = np.diff(lattice.segments)
    is_boundary = np.ones(segments[-1] + 1, bool)
    is_long = sizes > _MAX_VECTORIZED_LENGTH
    for segment in np.flatnonzero(is_long):
        _merge_by_heap(
            lattice, scores, *segments[segment : segment + 2].tolist(), is_boundary
        )

    # `boundaries` holds the token boundaries of the segments that are still merging, including both ends.
    counts = sizes[~is_long] + 1
    boundaries = concat_ranges(segments[:-1][~is_long], counts)
    scores = np.append(scores, -np.inf)
    while len(counts):
        offsets = lengths_to_offsets(counts)
        merge_scores = np.pad(
            scores[lattice.piece_at(boundaries[:-2], boundaries[2:])], 1
        )
        merge_scores[offsets[:-1]] = merge_scores[offsets[1:] - 1] = -np.inf
        best = reduce_rows(merge_scores, offsets, np.maximum)
        can_merge = best > -np.inf
        candidates = np.flatnonzero(merge_scores == best.repeat(counts))
        merged = candidates[np.searchsorted(candidates, offsets[:-1][can_merge])]
        keep_mask = can_merge.repeat(counts)
        keep_mask[merged] = is_boundary[boundaries[merged]] = False
        boundaries = boundaries[keep_mask]
        counts = counts[can_merge] - 1
    return np.flatnonzero(is_boundary)


def _space_run_starts(data: np.ndarray) -> np.ndarray:
    first, second, third = SPACE.encode()
    spaces = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return spaces[np.diff(spaces, prepend=-4) > 3]


class PieceEncoder:
    """Encodes text to the same ids as the sentencepiece library, which is used here only for text normalization."""

    def __init__(self, model_bytes: bytes) -> None:
        model = read_piece_model(model_bytes)
        self._normalize = SentencePieceProcessor(model_proto=model_bytes).normalize
        self._matcher = PieceMatcher(model)
        self._relax = _apply_bpe_merges if model.algorithm == BPE else _viterbi_path
        self._unknown = model.kinds.index(UNKNOWN)
        self._scores = np.array(model.scores)
        self._scores[self._unknown] = (
            self._scores[np.equal(model.kinds, NORMAL)].min() - _UNKNOWN_PENALTY
        )
        self._byte_ids = np.array(
            sorted(
                np.flatnonzero(np.equal(model.kinds, BYTE)),
                key=model.pieces.__getitem__,
            )
        )
        self._by_words = SPACE in model.pieces and not any(
            SPACE in piece.lstrip(SPACE) for piece in model.pieces
        )
        self._cache = WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        characters, offsets = code_points(words)
        lattice = self._matcher.lattice(characters, offsets)
        boundaries = self._relax(lattice, self._scores)
        ids = lattice.piece_at(boundaries[:-1], boundaries[1:]).astype(ID_TYPE)
        id_offsets = np.searchsorted(boundaries, offsets)
        # Use byte fallback for unknown characters if the model supports it; otherwise collapse consecutive unknowns.
        unknown = np.flatnonzero(ids == self._unknown)
        counts = np.ones(len(ids), np.int64)
        if len(self._byte_ids):
            unknown_bytes = [
                chr(character).encode() for character in characters[boundaries[unknown]]
            ]
            counts[unknown] = list(map(len, unknown_bytes))
            ids = ids.repeat(counts)
            ids[ids == self._unknown] = self._byte_ids[
                np.frombuffer(b"".join(unknown_bytes), np.uint8)
            ]
        else:
            counts[unknown] = (ids[unknown - 1] != self._unknown) | np.isin(
                unknown, id_offsets
            )
            ids = ids.repeat(counts)
        return binary_array(ids, lengths_to_offsets(counts)[id_offsets])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = to_byte_buffer(
            pa.array(self._normalize(texts.to_pylist()), pa.large_string())
        )
        ids, id_offsets = self._cache.encode(
            data, offsets, _space_run_starts(data) if self._by_words else offsets
        )
        return pa.ListArray.from_arrays(id_offsets, ids.view(np.int32))


class PieceDecoder:
    """Decodes SentencePiece ids to text."""

    def __init__(self, model_bytes: bytes) -> None:
        model = read_piece_model(model_bytes)
        self._unknown = model.kinds.index(UNKNOWN)
        self._is_control = np.equal(model.kinds, CONTROL)
        dummy_prefix = SPACE if model.adds_leading_space else ""
        # The second half of the lookup table omits the dummy prefix, and is used for the first piece of a text.
        pieces = [
            *model.pieces,
            *(piece.removeprefix(dummy_prefix) for piece in model.pieces),
        ]
        self._spellings = pa.array(
            map(self._spell, pieces, 2 * model.kinds), pa.large_binary()
        )

    @staticmethod
    def _spell(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes.fromhex(piece[3:5])
        return (
            {CONTROL: "", UNKNOWN: _UNKNOWN_TEXT}
            .get(kind, piece.replace(SPACE, " "))
            .encode()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        vocab_size = len(self._is_control)
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0))
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        is_control = self._is_control[ids]
        non_control = np.append(np.flatnonzero(~is_control), len(ids))
        first_tokens = non_control[np.searchsorted(non_control, offsets[:-1])]
        ids[first_tokens[first_tokens < offsets[1:]]] += vocab_size
        data, byte_offsets = to_byte_buffer(self._spellings.take(ids))
        # Split at control ids so that the bytes on either side aren't decoded as one character.
        split_points = np.union1d(offsets, np.flatnonzero(is_control))
        data, part_offsets = to_byte_buffer(
            _decode_utf8(binary_array(data, byte_offsets[split_points]))
        )
        return binary_array(
            data, part_offsets[np.searchsorted(split_points, offsets)]
        ).cast(pa.string())


def _decode_utf8(parts: pa.Array) -> pa.Array:
    try:
        return parts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (part.decode(errors="surrogateescape") for part in parts.to_pylist())
        return pa.array(
            [re.sub(r"[\udc80-\udcff]", "\ufffd", part) for part in escaped]
        )


def _read_model_bytes(path: str) -> bytes:
    model_bytes = Path(path).read_bytes()
    model = read_piece_model(model_bytes)
    if model.algorithm not in (UNIGRAM, BPE) or not set(model.kinds) <= {
        NORMAL,
        UNKNOWN,
        CONTROL,
        BYTE,
    }:
        raise ValueError(
            "only unigram and BPE models without user-defined or unused pieces are supported"
        )
    return model_bytes


def encode_pieces(
    docs: DataFrame, model_path: str, output_col: str = "ids"
) -> DataFrame:
    """Encode each row's `text` as an array of token ids, without BOS or EOS ids. Requires no shuffle.

    Null or empty text yields an empty array, and long text is never truncated. Ties between merges go to the leftmost.
    All rows and columns are preserved, including duplicate rows; an existing `output_col` is overwritten.
    """
    encoder = WorkerSingleton(
        docs.sparkSession, PieceEncoder, _read_model_bytes(model_path)
    )
    return docs.withColumn(
        output_col,
        map_text_blocks(lambda texts: encoder.get().encode(texts), "array<int>"),
    )


def decode_pieces(
    df: DataFrame, model_path: str, output_col: str = "decoded"
) -> DataFrame:
    """Decode each row's `ids` array to text; an existing `output_col` is overwritten.

    A null or empty array yields an empty string. Control ids are skipped, null and out-of-vocabulary ids decode as the
    unknown token, and each invalid UTF-8 byte becomes U+FFFD.
    """
    decoder = WorkerSingleton(
        df.sparkSession, PieceDecoder, _read_model_bytes(model_path)
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for block in blocks(
                pc.list_value_length(id_lists).fill_null(0), _IDS_PER_BLOCK
            ):
                yield decoder.get().decode(id_lists[block])

    return df.withColumn(output_col, decode("ids"))


def encode_with_round_trip_check(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode like `encode_pieces` and, in the same pass, add `round_trip`: whether the ids decode back to the text."""
    model_bytes = _read_model_bytes(model_path)
    codecs = WorkerSingleton(
        docs.sparkSession,
        lambda model: (PieceEncoder(model), PieceDecoder(model)),
        model_bytes,
    )

    def encode(texts: pa.Array) -> pa.Array:
        encoder, decoder = codecs.get()
        ids = encoder.encode(texts)
        return struct_array(ids=ids, round_trip=pc.equal(decoder.decode(ids), texts))

    return with_fields(
        docs, map_text_blocks(encode, "ids array<int>, round_trip boolean")
    )
