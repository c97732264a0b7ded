import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_DOCS, create_df
from tests.support.comparing import assert_same_rows, rows_of
from wardbeat.llm import queries
from wardbeat.llm.arrays import code_points
from wardbeat.llm.piece_model import (
    BPE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    read_piece_model,
)
from wardbeat.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    PieceMatcher,
    decode_pieces,
    encode_pieces,
    suffix_array,
)
from wardbeat.llm.tables import read_corpus
from wardbeat.llm.tokenizer import tokenizer_file


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def build_tiny_model(algorithm, last_piece_type=NORMAL):
    """Serialize a small SentencePiece model with synthetic scores, no byte fallback and a piece spanning two words."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = "<unk> ▁ a b c ab ba aa abc bca aaaa ▁a ▁ab cab b▁a cc".split()
    scores = [0, *(-random.Random(piece).uniform(1, 9) for piece in pieces[1:])]
    types = [UNKNOWN, *[NORMAL] * (len(pieces) - 2), last_piece_type]
    entries = [
        encode_field(1, p.encode()) + struct.pack("<BfBB", 0x15, s, 0x18, t)
        for p, s, t in zip(pieces, scores, types)
    ]
    specs = encode_field(2, bytes([0x18, algorithm])) + encode_field(
        3, encode_field(1, b"identity")
    )
    return b"".join(encode_field(1, entry) for entry in entries) + specs


def random_texts(fragments, count, max_fragments):
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("alphabet", [1, 2, 300])
@pytest.mark.parametrize("size, depth", [(1, 16), (700, 3), (700, 16), (700, 700)])
def test_suffix_array_is_sorted_to_requested_depth(alphabet, size, depth):
    symbols = np.resize(np.random.default_rng(0).integers(alphabet, size=250), size)
    prefixes = [symbols[start : start + depth].tolist() for start in range(size)]
    assert [prefixes[start] for start in suffix_array(symbols, depth)] == sorted(
        prefixes
    )


def test_lattice_contains_all_piece_matches_in_order():
    model = read_piece_model(build_tiny_model(BPE))
    words = ["▁abcab", "aaaaa?b", "a"]
    expected, offset = [], 0
    for word in words:
        for start in range(len(word)):
            matches = [
                (len(piece), piece_id)
                for piece_id, piece in enumerate(model.pieces)
                if word.startswith(piece, start)
            ]
            expected += [
                (offset + start, offset + start + size, piece_id)
                for size, piece_id in sorted(matches or [(1, 0)])
            ]
        offset += len(word)
    lattice = PieceMatcher(model).lattice(*code_points(pa.array(words)))
    assert list(zip(lattice.starts, lattice.ends, lattice.pieces)) == expected
    spans = np.triu_indices(offset + 1, 1)
    piece_by_span = {(start, end): piece for start, end, piece in expected}
    assert lattice.piece_at(*spans).tolist() == [
        piece_by_span.get(span, -1) for span in zip(*spans)
    ]


def test_bpe_matches_sentencepiece_on_random_text(model_path, library):
    fragments = [
        *"   \n\t=-.aeé漢字🫠▁\x00",
        "the",
        "tion",
        "in",
        "er",
        "<s>",
        "=" * 40,
        " " * 40,
        "ha" * 50,
    ]
    texts = random_texts(fragments, 2000, 20)
    assert PieceEncoder(Path(model_path).read_bytes()).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_bpe_matches_sentencepiece_without_byte_fallback():
    texts = random_texts("aaabbc ?!", 1000, 90)
    model_proto = build_tiny_model(BPE)
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert PieceEncoder(model_proto).encode(pa.array(texts)).to_pylist() == expected


def test_unigram_encoding_finds_best_path():
    texts = random_texts("aaabbc ?!", 1000, 90)
    model_proto = build_tiny_model(UNIGRAM)
    reference = SentencePieceProcessor(model_proto=model_proto)
    ids = PieceEncoder(model_proto).encode(pa.array(texts)).to_pylist()
    # Permutations of the same pieces have equal scores, so only floating-point rounding breaks the tie.
    assert list(map(sorted, ids)) == list(map(sorted, reference.encode(texts)))
    assert reference.decode(ids) == reference.decode(reference.encode(texts))


def test_decoding_matches_sentencepiece_on_random_ids(model_path, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(300), *[0, 1, 2, 28705] * 10], k=rng.randint(1, 8))
        for _ in range(3000)
    ]
    decoded = PieceDecoder(Path(model_path).read_bytes()).decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == library.decode(id_lists)


def test_edge_case_rows_match_sentencepiece_and_round_trip(
    odd_docs, model_path, library
):
    result = decode_pieces(encode_pieces(odd_docs, model_path), model_path)
    assert result.columns == odd_docs.columns
    expected = [
        (doc_id, library.encode(text or ""), text or "")
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(result.select("doc_id", "ids", "decoded"), expected)


def test_decodes_null_arrays_as_empty_and_invalid_ids_as_unknown(spark, model_path):
    df = create_df(spark, [(None,), ([],), ([None, -1, 32_000],)], "ids array<int>")
    assert_same_rows(
        decode_pieces(df, model_path).select("decoded"), [("",), ("",), (" ⁇ " * 3,)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text_returns_no_ids(spark, model_path, rows):
    result = decode_pieces(
        encode_pieces(create_df(spark, rows), model_path), model_path
    )
    assert_same_rows(result, [(*row, [], "") for row in rows])


def test_rejects_model_with_user_defined_pieces(no_docs, tmp_path):
    (tmp_path / "own.model").write_bytes(build_tiny_model(BPE, USER_DEFINED))
    with pytest.raises(ValueError, match="user-defined"):
        encode_pieces(no_docs, str(tmp_path / "own.model"))


def test_query_matches_sentencepiece_on_recorded_documents(spark, corpus_dir, library):
    encoded = [
        (row[0], library.encode(row[1]))
        for row in rows_of(read_corpus(spark, corpus_dir))
    ]
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    assert_same_rows(queries.sentence_piece_ids(spark, corpus_dir), expected)
