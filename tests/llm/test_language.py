import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from wardbeat.llm import queries
from wardbeat.llm.language import fit_language_model, identify_language
from wardbeat.llm.tables import read_corpus
from wardbeat.llm.training import SampleLimits, sample_texts

# Synthetic languages; the first two share half their syllables.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [*SYLLABLES[:6], *"schü ter ang ox yl qua".split()],
    "cc": "ко ра ми ту".split(),
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 80, LANGUAGES[lang]), lang)
        for i, lang in enumerate(["aa"] * 200 + ["bb", "cc"] * 40)
    ]
    edge_cases = [
        (1000, None, "aa"),
        (1001, "123", "digits"),
        (1002, "text", None),
        (None, "text", "nameless"),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(create_df(spark, rows + edge_cases, LABELLED_SCHEMA)),
        steps=4000,
    )


def test_model_includes_only_languages_with_training_text(model):
    assert model.languages == list(LANGUAGES)


def test_scores_are_calibrated_for_single_words(model):
    labels = np.array(list(LANGUAGES) * 700)
    texts = pa.array(
        [generate_text(10_000 + i, 1, LANGUAGES[lang]) for i, lang in enumerate(labels)]
    )
    predicted, scores = model.predict(texts)
    is_correct = predicted.to_numpy(zero_copy_only=False) == labels
    assert (
        0.8 < is_correct.mean() < 0.99 and abs(scores.mean() - is_correct.mean()) < 0.04
    )
    assert (
        is_correct[scores >= 0.9].mean()
        > 0.97
        > 0.75
        > is_correct[scores < 0.65].mean()
    )


def test_prediction_uses_full_text(model):
    text = (
        generate_text(1, 500, LANGUAGES["cc"])
        + " "
        + generate_text(2, 20_000, LANGUAGES["bb"])
    )
    assert model.predict(pa.array([text]))[0].to_pylist() == ["bb"]


def test_rejects_unknown_script(spark, model):
    row = identify_language(
        create_df(spark, [(1, "漢字かな交じり文 " * 30)]), model
    ).first()
    assert row.rejected and row.lang_pred in LANGUAGES


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    odd_docs, model
):
    rows = identify_language(odd_docs, model).collect()
    assert (
        len(rows) == len(EDGE_CASE_DOCS) and list(rows[0].asDict()) == odd_docs.columns
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in LANGUAGES) == has_letter and 0 <= row.score <= 1
        assert has_letter or (row.lang_pred, row.score, row.rejected) == (
            "und",
            0,
            True,
        )


def test_model_without_labels_predicts_undetermined(spark, no_docs):
    model = fit_language_model(no_docs)
    assert identify_language(no_docs, model).collect() == []
    assert identify_language(create_df(spark, [(1, "text")]), model).first()[2:] == (
        "und",
        0,
        True,
    )


def test_sample_is_balanced_and_respects_row_and_size_limits(spark):
    rows = [
        (i, f"text {i:05}", "rare" if i < 40 else "common") for i in range(3000)
    ] + [(-1, "x" * 5000, "huge")]
    docs = create_df(spark, rows, LABELLED_SCHEMA)
    row_limited = sample_texts(docs, docs, ["lang"], SampleLimits(60, 10**6))
    assert (
        row_limited.num_rows == 60
        and 20 < row_limited["label"].to_pylist().count({"lang": "rare"}) < 40
    )
    assert sample_texts(docs, docs, ["lang"], SampleLimits(60, 205)).num_rows == 20


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    rows = (
        queries.language_predictions(spark, corpus_dir)
        .join(read_corpus(spark, corpus_dir), "doc_id")
        .collect()
    )
    assert len(rows) == read_corpus(spark, corpus_dir).count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == row.lang and not row.rejected
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )
