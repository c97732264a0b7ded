import base64
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, create_df, generate_text
from wardbeat.llm import digests
from wardbeat.llm.arrays import to_byte_buffer
from wardbeat.llm.digests import (
    entropy_scores,
    fingerprint_documents,
    digest_similarity,
    rarity_ranks,
    select_features,
    similarity_digest,
)


def compute_entropy_scores(text):
    data = np.frombuffer((text or "").encode(), np.uint8)
    return entropy_scores(data).tolist() if len(data) >= 64 else []


def test_rolling_scores_match_window_entropy():
    data = np.frombuffer(
        generate_text(0, 100).encode() + b"a" * 80 + bytes(range(256)), np.uint8
    )
    probabilities = [
        np.unique(data[i : i + 64], return_counts=True)[1] / 64
        for i in range(len(data) - 63)
    ]
    scores = entropy_scores(data)
    assert (
        np.abs(scores + 0.5 - [-1000 / 6 * p @ np.log2(p) for p in probabilities]).max()
        < 0.52
    )
    assert (scores.min(), scores.max()) == (0, 1000)


def test_selects_windows_that_repeatedly_rank_rarest(monkeypatch):
    monkeypatch.setattr(digests, "_STRETCH", 500)
    ranks = np.random.default_rng(0).permutation(1001)
    texts = [generate_text(1, 400), "", "short", "ab" * 32, generate_text(2, 30)]
    data, offsets = to_byte_buffer(pa.array(texts))
    expected = []
    for text, offset in zip(texts, offsets):
        windows = [
            (ranks[score], i) for i, score in enumerate(compute_entropy_scores(text))
        ]
        votes = Counter(
            min(windows[max(0, end - 64) : end])[1]
            for end in range(1, len(windows) + 64)
            if windows
        )
        expected += sorted(offset + i for i, count in votes.items() if count >= 16)
    assert select_features(data, offsets, ranks).tolist() == expected


def test_rarity_ranks_follow_corpus_score_frequency(odd_docs):
    counts = Counter(
        score for _, text in EDGE_CASE_DOCS for score in compute_entropy_scores(text)
    )
    counts_by_rank = [counts[score] for score in np.argsort(rarity_ranks(odd_docs))]
    assert counts_by_rank == sorted(counts_by_rank) and len(counts_by_rank) == 1001


@pytest.mark.parametrize("n_words", [300, 20_000])
def test_similarity_tracks_content_overlap(spark, n_words):
    text = generate_text(1, n_words)
    other = generate_text(2, n_words)
    size = len(text)
    variants = [
        text,
        "A new start. " + text,
        text[: size // 2] + other[size // 2 :],
        text[: size // 8] + other,
        other,
    ]
    docs = create_df(
        spark,
        [(*row, text) for row in enumerate(variants)],
        "i int, text string, original string",
    )
    ranks = rarity_ranks(docs)
    pairs = fingerprint_documents(docs, ranks).withColumn(
        "other", similarity_digest(ranks, "original")
    )
    rows = sorted(
        pairs.select(
            "i",
            digest_similarity("fingerprint", "other"),
            digest_similarity("other", "fingerprint"),
        ).collect()
    )
    identical, shifted, half, eighth, unrelated = (row[1] for row in rows)
    assert (
        identical == 1
        and shifted > 0.9
        and 0.35 < half < 0.65
        and 0.03 < eighth < 0.2
        and unrelated < 0.02
    )
    assert all(row[1] == pytest.approx(row[2]) for row in rows)


def test_edge_case_digests_are_equal_iff_texts_are_equal(odd_docs):
    result = fingerprint_documents(odd_docs)
    assert result.columns == odd_docs.columns
    rows = result.select(
        "text", "fingerprint", digest_similarity("fingerprint", "fingerprint")
    ).collect()
    pairs = {(text or "", digest) for text, digest, _ in rows}
    assert len(rows) == len(EDGE_CASE_DOCS) and len(pairs) == len(dict(pairs)) == len(
        {digest for _, digest in pairs}
    )
    assert {row[2] for row in rows} == {1}
    sizes = {len(base64.b64decode(digest)) for _, digest in pairs}
    assert (
        min(sizes) == 256
        and max(sizes) > 2000
        and not any(size % 256 for size in sizes)
    )


def test_null_digest_has_zero_similarity(spark):
    assert (
        create_df(spark, [(None,)], "digest string")
        .select(digest_similarity("digest", "digest"))
        .first()[0]
        == 0
    )


def test_empty_input_returns_no_digests(no_docs):
    assert fingerprint_documents(no_docs).collect() == []
