"""Pretrained tokenizers for executors: `.json` files load with tokenizers, `.model` files with sentencepiece."""

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardbeat.llm.arrays import binary_array, blocks, lengths_to_offsets, to_byte_buffer
from wardbeat.llm.piece_model import BPE, SPACE, read_piece_model
from wardbeat.llm.tasks import WorkerSingleton

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 256 << 10
_WORDS_PER_RUN = 128

# Pre-tokenizers that inspect at most `_SPLIT_CONTEXT` characters on either side of a split point.
_LOCAL_SPLITTERS = ("ByteLevel", "Whitespace", "WhitespaceSplit", "BertPreTokenizer")
_LOCAL_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_SPLIT_CONTEXT = 4

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. `folder` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _pack_ids(rows: list[list[int]]) -> pa.Array:
    return binary_array(
        np.fromiter(chain.from_iterable(rows), ID_TYPE),
        lengths_to_offsets(list(map(len, rows))),
    )


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array of little-endian 32-bit integers into token IDs and row offsets."""
    data, offsets = to_byte_buffer(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


class WordCache:
    """Encodes texts word by word and caches each word's token IDs, since most words repeat."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]) -> None:
        self._encode_words = encode_words
        self._known = pa.schema(
            [("word", pa.large_binary()), ("ids", pa.large_binary())]
        ).empty_table()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and row offsets for UTF-8 texts. Splitting at `split_points` must not change any token."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = unpack_ids(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids, id_offsets[np.searchsorted(word_offsets, offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._known.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached early.
            self._known = self._known.slice(0, self._known.num_rows // 2)
        indices = pc.index_in(self._known["word"], words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        ids = [self._known["ids"].filter(indices.is_valid()).combine_chunks()]
        if len(new_words := words.take(misses)):
            batches = blocks(pc.binary_length(new_words), _BYTES_PER_CALL)
            ids.append(
                pa.concat_arrays(
                    [
                        self._encode_words(new_words[batch].cast(pa.large_string()))
                        for batch in batches
                    ]
                )
            )
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": ids[-1]})]
            )
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate([hits, misses])))


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where a space or newline follows non-whitespace, or a comma or period follows a letter."""
    before, after = data[:-1], data[1:]
    spaces = (
        np.flatnonzero(
            ((after == ord(" ")) | (after == ord("\n"))) & (before > ord(" "))
        )
        + 1
    )
    follows_unicode_space = np.isin(
        data[spaces - 2].astype(np.int32) << 8 | data[spaces - 1], _WIDE_SPACE_ENDS
    )
    punctuation = (
        np.flatnonzero(
            ((after == ord(",")) | (after == ord(".")))
            & ((before | 0x20) - ord("a") < 26)
        )
        + 1
    )
    return np.concatenate([spaces[~follows_unicode_space], punctuation])


class JsonTokenizer:
    """Wraps a Hugging Face tokenizer with special-token insertion, truncation and padding disabled."""

    def __init__(self, content: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(content) | {
            "post_processor": None,
            "truncation": None,
            "padding": None,
        }
        self._library = Tokenizer.from_str(json.dumps(config))
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        added_tokens_are_plain = not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s,.]", token["content"])
            for token in added_tokens
        )
        self._splits_locally = added_tokens_are_plain and all(
            step.get("type") in _LOCAL_SPLITTERS
            or step.get("pattern") == _LOCAL_PATTERN
            for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        )
        # The byte-level regex always splits at `_word_ends` and has no lookbehind.
        cacheable = (
            pre_tokenizer.get("use_regex")
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
        )
        cacheable = cacheable and None not in map(
            self._library.token_to_id, ByteLevel.alphabet()
        )
        self._cache = (
            WordCache(self._encode_words)
            if cacheable and added_tokens_are_plain
            else None
        )
        # A byte-level vocabulary represents each byte as one character.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._library.get_vocab().items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)
        self.context = _SPLIT_CONTEXT + max(
            (len(token["content"]) for token in added_tokens), default=0
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._library.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return _pack_ids([encoding.ids for encoding in encodings])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating those that can't merge, since per-word call overhead exceeds the BPE cost."""
        data, offsets = to_byte_buffer(words)
        is_boundary = ~np.isin(offsets, _word_ends(data)) | (
            np.arange(len(offsets)) % _WORDS_PER_RUN == 0
        )
        ids, _ = unpack_ids(
            self._encode_whole(
                binary_array(data, offsets[is_boundary]).cast(pa.large_string())
            )
        )
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode full texts and return their token IDs and row offsets."""
        if self._cache is None:
            return unpack_ids(self._encode_whole(texts))
        data, offsets = to_byte_buffer(texts)
        return self._cache.encode(data, offsets, _word_ends(data))

    def stable_boundaries(self, text: str) -> tuple[int, dict[int, int]]:
        """Return the token count and a map from each offset no token can span to the number of preceding tokens.

        Offsets at least `context` characters from either end of `text` are stable regardless of the surrounding text.
        They are word starts, since each word is encoded independently. The map is empty if the pre-tokenizer may need
        more context, as stability can't be guaranteed.
        """
        encoding = self._library.encode(text, add_special_tokens=False)
        if not self._splits_locally:
            return len(encoding), {}
        offsets = encoding.offsets
        word_starts = np.flatnonzero(np.diff(encoding.word_ids)) + 1
        return len(encoding), {
            offsets[idx][0]: idx for idx in word_starts[::-1].tolist()
        }


class SentencePieceTokenizer:
    """Wraps a SentencePiece tokenizer without adding BOS or EOS tokens."""

    context = 1

    def __init__(self, content: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=content)
        model = read_piece_model(content)
        self._merges_locally = model.algorithm == BPE and model.keeps_text_as_is
        decoded_pieces = (piece.replace(SPACE, " ") for piece in model.pieces)
        self._joinable = {
            piece[i : i + 2] for piece in decoded_pieces for i in range(len(piece) - 1)
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode full texts and return their token IDs and row offsets."""
        return unpack_ids(
            _pack_ids(self._library.encode(texts.to_pylist(), num_threads=1))
        )

    def stable_boundaries(self, text: str) -> tuple[int, dict[int, int]]:
        """See `JsonTokenizer.stable_boundaries`. Boundaries fall between characters never adjacent in any piece."""
        offsets = self._library.encode_as_offset_mapping(text)["offsets"]
        if not self._merges_locally:
            return len(offsets), {}
        text = text.replace(SPACE, " ")
        starts = {start: idx for idx, (start, _) in reversed(list(enumerate(offsets)))}
        return len(offsets), {
            pos: idx
            for pos, idx in starts.items()
            if text[pos - 1 : pos + 1] not in self._joinable
        }


def load_tokenizer(spark: SparkSession, path: str) -> WorkerSingleton:
    """Read a vocabulary file on the driver and distribute it, so executors don't need a local copy."""
    return WorkerSingleton(
        spark,
        SentencePieceTokenizer if path.endswith(".model") else JsonTokenizer,
        Path(path).read_bytes(),
    )


def encode_documents(
    tokenizer: WorkerSingleton, end_id: int, texts: pa.Array
) -> pa.Array:
    """Tokenize each text, append `end_id` and pack the IDs as little-endian unsigned 32-bit integers."""
    ids, offsets = tokenizer.get().encode(texts)
    return binary_array(
        np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
    )
