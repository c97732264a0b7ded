import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCS, create_df, generate_text
from tests.support.comparing import assert_same_rows, rows_of
from wardbeat.llm import queries, tokenizer
from wardbeat.llm.tables import read_corpus
from wardbeat.llm.token_counts import count_tokens
from wardbeat.llm.tokenizer import JsonTokenizer, SentencePieceTokenizer, tokenizer_file

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"  \n\n\t'.,|<s1éà漢🫠▁\u00a0\u3000\x85\x1c\u0301",
    "'ll",
    "'s",
    "the",
    "ing",
    "A",
    "<|endoftext|>",
]


def make_reference_counter(name):
    if name.endswith(".model"):
        sp_processor = SentencePieceProcessor(model_file=tokenizer_file(name))
        return lambda text: len(sp_processor.encode(text))
    hf_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: len(hf_tokenizer.encode(text, add_special_tokens=False))


def random_texts(count, max_fragments):
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def test_per_word_encoding_matches_full_text_encoding_on_cache_overflow(
    byte_bpe, library_ids, monkeypatch
):
    monkeypatch.setattr(tokenizer, "_CACHE_BYTES", 50_000)
    encoder = JsonTokenizer(Path(byte_bpe).read_bytes())
    texts = random_texts(6000, 25)
    for start in range(0, len(texts), 500):
        ids, offsets = encoder.encode(pa.array(texts)[start : start + 500])
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(
            map(library_ids, texts[start : start + 500])
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_stable_boundaries_are_independent_of_surrounding_text(name):
    adapter = (SentencePieceTokenizer if name.endswith(".model") else JsonTokenizer)(
        Path(tokenizer_file(name)).read_bytes()
    )
    num_checked = 0
    for text in random_texts(1500, 80):
        start, end = len(text) // 5, len(text) * 4 // 5
        full_boundaries, slice_boundaries = (
            adapter.stable_boundaries(span)[1] for span in (text, text[start:end])
        )
        inner_offsets = [
            offset
            for offset in slice_boundaries
            if adapter.context <= offset <= end - start - adapter.context
        ]
        assert (
            len(
                {
                    full_boundaries[start + offset] - slice_boundaries[offset]
                    for offset in inner_offsets
                }
            )
            <= 1
        )
        num_checked += len(inner_offsets)
    assert num_checked > 3000


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_counts_match_full_text_counts(odd_docs, name):
    reference_counter = make_reference_counter(name)
    result = count_tokens(odd_docs, tokenizer_file(name), chunk_chars=200, overlap=60)
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(result.drop("n_chunks"), expected)


def test_overlap_increases_only_for_texts_that_fail_to_align(
    spark, byte_bpe, library_ids
):
    base_text = generate_text(1, 1500)
    texts = [
        base_text,
        base_text[:4000] + "z" * 500 + base_text[4500:],
        *random_texts(40, 600),
    ]
    rows = sorted(
        rows_of(
            count_tokens(
                create_df(spark, enumerate(texts)),
                byte_bpe,
                chunk_chars=200,
                overlap=60,
            )
        )
    )
    assert [row[2] for row in rows] == [len(library_ids(text)) for text in texts]
    assert rows[0][3] > 50 and 1 < rows[1][3] < 10


def test_empty_input_returns_no_counts(no_docs, byte_bpe):
    assert count_tokens(no_docs, byte_bpe).collect() == []


def test_rejects_overlap_equal_to_chunk_size(no_docs, byte_bpe):
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(no_docs, byte_bpe, chunk_chars=100, overlap=100)


def test_token_counts_query_covers_all_corpus_documents(spark, corpus_dir, library_ids):
    docs = rows_of(read_corpus(spark, corpus_dir))
    sizes = [
        (doc_id, len(text.encode()), len(library_ids(text)))
        for doc_id, text, *_ in docs
    ]
    assert_same_rows(
        queries.token_counts(spark, corpus_dir).drop("n_chunks"),
        [(*row, row[2] > 1024) for row in sizes],
    )
