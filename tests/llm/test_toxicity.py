import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from wardbeat.llm import queries, toxicity
from wardbeat.llm.tables import read_corpus
from wardbeat.llm.toxicity import fit_toxicity_chain, score_toxicity

# Nonsense words serve as placeholders for abusive language.
INSULTS = ["grumpf", "snorgle", "blargh"]
THREATS = ["zappify", "zappified", "zappifier"]
CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, severe int"


def example(doc_id):
    """Generate a labeled document, marked severe if it contains both an insult and a threat."""
    rng = random.Random(-doc_id)
    words = generate_text(doc_id, 60).split()
    has_insult = rng.random() < 0.3
    has_threat = rng.random() < 0.3
    words += rng.choices(INSULTS, k=2 * has_insult) + rng.choices(
        THREATS, k=2 * has_threat
    )
    return (
        doc_id,
        " ".join(rng.sample(words, len(words))),
        int(has_insult),
        int(has_threat),
        int(has_insult and has_threat),
    )


@pytest.fixture(scope="module")
def chain(spark):
    rows = list(map(example, range(1000, 1400)))
    labels = [(row[0], *row[2:]) for row in rows] + [
        (0, 0, None, 0),
        (1, None, None, None),
        (None, 1, 1, 1),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [row[:2] for row in rows] + EDGE_CASE_DOCS)
    )
    return fit_toxicity_chain(
        docs,
        with_conflicting_columns(create_df(spark, labels * 2, LABELS_SCHEMA)),
        CATEGORIES,
    )


def test_predicts_each_category_on_unseen_texts(spark, chain):
    rows = list(map(example, range(2000, 2300)))
    scored = sorted(
        score_toxicity(
            create_df(spark, [row[:2] for row in rows]), chain, reject=["severe"]
        ).collect()
    )
    is_correct = (np.array([row[2:5] for row in scored]) > 0.5) == np.array(
        [row[2:] for row in rows]
    )
    assert is_correct.mean(axis=0).min() > 0.98
    assert all(row.rejected == (row.severe_score > 0.5) for row in scored)


def test_chained_models_use_earlier_probabilities_as_features(chain):
    assert [len(model.context) for model in chain.values()] == [1, 2, 3]
    assert chain["severe"].context[1:].min() > 0


def test_earlier_probabilities_are_predicted_out_of_fold(monkeypatch):
    # The labels are random, so only a model trained on them can predict them.
    labels = np.random.default_rng(0).integers(2, size=300).astype(float)
    original_fit = toxicity._fit_link
    fit_calls = []
    monkeypatch.setattr(
        toxicity,
        "_fit_link",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    chain = toxicity._fit_chain(
        pa.array([generate_text(i, 100) for i in range(300)]),
        {"first": labels, "second": labels},
        4,
    )
    counts, context, _ = fit_calls[-1]
    assert (
        np.mean((chain["first"].predict(counts, context[:, :1]) > 0.5) == labels) > 0.95
    )
    assert np.mean((context[:, 1] > 0.5) == labels) < 0.6


def test_detects_toxic_words_with_unseen_suffixes_or_at_end_of_long_text(spark, chain):
    texts = [
        "I will be ZAPPIFYING, zappifying!",
        generate_text(1, 20_000) + " grumpf snorgle" * 200,
    ]
    assert all(
        row.rejected
        for row in score_toxicity(create_df(spark, enumerate(texts)), chain).collect()
    )


def test_edge_case_docs_are_preserved_and_not_rejected(odd_docs, chain):
    rows = score_toxicity(odd_docs, chain).collect()
    assert (
        len(rows) == len(EDGE_CASE_DOCS)
        and not any(row.rejected for row in rows)
        and rows[0].result == "mine"
    )


def test_empty_training_set_rejects_nothing(spark, no_docs, odd_docs):
    chain = fit_toxicity_chain(no_docs, create_df(spark, [], LABELS_SCHEMA), CATEGORIES)
    assert score_toxicity(no_docs, chain).collect() == []
    assert score_toxicity(odd_docs, chain).where("rejected").collect() == []


def test_predicts_held_out_corpus_labels(spark, corpus_dir):
    labels = read_corpus(spark, corpus_dir, "labels")
    is_held_out = xxhash64("doc_id") % 4 == 0
    scored = queries.classify_toxicity(
        read_corpus(spark, corpus_dir), labels.where(~is_held_out)
    )
    rows = scored.join(labels.where(is_held_out), "doc_id").collect()
    assert np.mean([row.rejected == row.toxic for row in rows]) > 0.95
    assert np.mean([row.rejected for row in rows if row.toxic]) > 0.75


def test_toxicity_scores_query_covers_all_corpus_documents(spark, corpus_dir):
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    assert len(rows) == read_corpus(spark, corpus_dir).count()
    assert all(row.toxic == (row.toxic_score > 0.5) for row in rows)
