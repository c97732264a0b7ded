import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_df,
    generate_text,
    unpack_ids,
    with_conflicting_columns,
)
from wardbeat.llm.tables import CORPUS_SCHEMAS, read_corpus
from wardbeat.storage import materialize

# Syllables of a second synthetic language, and placeholder words for toxic content.
OTHER = "schü ter ang ox yl qua".split()
TOXIC_SUFFIX = " grumpf snorgle grumpf"


def write_corpus(spark, output_dir, **tables):
    for name, rows in tables.items():
        create_df(spark, rows, CORPUS_SCHEMAS[name]).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def test_each_stage_drops_exactly_the_expected_documents(spark, output, library_ids):
    clean = {
        i: generate_text(i, 50, OTHER) if i % 2 else generate_text(i, 50)
        for i in range(80)
    } | {80: generate_text(80, 6000)}
    expected_drops = {
        "language_id": {100: None, 102: "", 104: "123 456", 106: "漢字かな"},
        "toxicity": {
            i: generate_text(i, 50) + TOXIC_SUFFIX for i in range(200, 240, 2)
        },
        "simhash_near_dedup": {
            300: clean[0],
            302: clean[2].upper(),
            304: clean[80] + " more",
        },
    }
    texts = clean | {
        doc_id: text
        for group in expected_drops.values()
        for doc_id, text in group.items()
    }
    rows = [
        (i, text, None if i in (4, 106) else "ab"[i % 2], None, None)
        for i, text in texts.items()
    ]
    labels = [(i, 1, int(i >= 200)) for i in [*range(60), *range(200, 230, 2)]] + [
        (None, None, None)
    ]
    write_corpus(spark, output, documents=[*rows, rows[7]], labels=labels)

    docs = with_conflicting_columns(read_corpus(spark, output))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, output))
        assert filtered_df.dtypes == docs.dtypes
        assert {row.doc_id for row in docs.subtract(filtered_df).collect()} == set(
            expected_drops[name]
        )
        docs = filtered_df

    ids_by_doc = {doc_id: [] for doc_id in clean}
    for piece in sorted(corpus_pipeline.STAGES[-1][1](spark, docs, output).collect()):
        ids_by_doc[piece.doc_id] += unpack_ids(piece.ids)
    assert ids_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in clean.items()
    }


@pytest.mark.parametrize("documents", [[], [(None, None, None, None, None)]])
def test_corpus_without_text_returns_no_sequences(spark, output, documents):
    write_corpus(spark, output, documents=documents, labels=[])
    assert corpus_pipeline.run(spark, output).collect() == []
