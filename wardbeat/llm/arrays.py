"""Ragged arrays stored as flat `values` and `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

# Hashing words uses about 100 bytes of memory per input byte, so the vocabulary is processed in chunks of this size.
_VOCABULARY_BYTES = 64 << 10


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.cumulative_sum(np.asarray(lengths), dtype=np.int64, include_initial=True)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_rows(
    values: np.ndarray, offsets: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row with `operation` (sum by default). Empty rows yield 0."""
    is_nonempty = offsets[:-1] < offsets[1:]
    reduced = operation.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros(len(is_nonempty), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def blocks(sizes: ArrayLike, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most `max_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and row offsets for a string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the rows' raw bytes in an Arrow binary array without copying them."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and row offsets of a string array without nulls."""
    joined = to_byte_buffer(strings)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(strings)
    )


def struct_array(**fields: ArrayLike) -> pa.StructArray:
    """Build a struct array from named columns."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


class WordIndex(NamedTuple):
    """Dictionary-encoded words: `codes` index into `vocabulary`, and `bounds` holds each text's offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def features(
        self, extract: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply `extract` to the vocabulary in chunks and return the feature values and per-word offsets."""
        chunks = list(blocks(pc.binary_length(self.vocabulary), _VOCABULARY_BYTES)) or [
            slice(0, 0)
        ]
        values, offsets = zip(*(extract(self.vocabulary[chunk]) for chunk in chunks))
        return np.concatenate(values), lengths_to_offsets(
            np.concatenate(list(map(np.diff, offsets)))
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0)
    )


def index_words(texts: pa.Array) -> WordIndex:
    """Split texts into words and dictionary-encode them, so each distinct word is processed only once."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return WordIndex(encoded.dictionary, encoded.indices.to_numpy(), offsets)
