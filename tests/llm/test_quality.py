import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_DOCS, create_df
from tests.support.comparing import assert_same_rows, rows_of
from wardbeat.llm import queries
from wardbeat.llm.quality import (
    LEVELS,
    QualityRule,
    allowed_rejections,
    apply_cutoffs,
    calibrate_cutoffs,
    measure_quality,
)
from wardbeat.llm.tables import read_corpus

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"
NOISE_RULE = QualityRule("noise", "noise", "n_words", 4.0, 0.25)


def reference_counts(doc_id, text, *_):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.mark.parametrize("n_good", [0, 58, 59, 200, 1000])
def test_allowed_rejections_match_exact_binomial_bound(n_good):
    rate = Fraction(1, 20)
    cdf = np.cumsum(
        [math.comb(n_good, k) * rate**k * (1 - rate) ** (n_good - k) for k in range(60)]
    )
    assert allowed_rejections(n_good, 0.05, 0.05) == np.count_nonzero(cdf <= rate) - 1


@pytest.mark.parametrize(
    "rule", [NOISE_RULE, QualityRule("quiet", "noise", "n_words", 0.25, 4.0)]
)
def test_first_level_matches_first_violated_cutoff(spark, rule):
    df = spark.range(500).select(col("id").alias("noise"), lit(99.7).alias("n_words"))
    for noise, level in (
        df.select("noise", rule.first_level()).where("noise > 0").collect()
    ):
        violated = [
            n
            for n in range(1, LEVELS + 1)
            if (noise / 99.7 - rule.cutoff(n)) * (rule.loose - rule.tight) > 0
        ]
        assert level == min(violated, default=LEVELS + 1)


def test_calibrates_cutoff_per_stratum_within_risk_bound(spark):
    # Noise is uniform over (0, upper) for good documents and (upper / 2, upper) for bad ones, so only the risk
    # bound limits how tight a cutoff can be.
    rng = np.random.default_rng(0)
    max_noise = {"calm": 0.5, "loud": 3.0, None: 1.0, "thin": 1.0, "slim": 1.0}
    rows = []
    for source, upper in max_noise.items():
        for quality in [0, 1] * (70 if source in ("thin", "slim") else 3000):
            noise = rng.uniform(0 if quality else upper / 2, upper)
            rows.append((len(rows), quality, len(rows), source, noise, 1, False))
    # Duplicates of one text must count as a single calibration sample.
    rows += [(-i, 1, -1, "thin", 0.0, 1, False) for i in range(1, 500)]
    schema = f"{LABELS_SCHEMA}, text_hash bigint, source string, noise double, n_words int, base_failed boolean"
    metrics = create_df(spark, rows, schema)

    cutoffs = calibrate_cutoffs(
        metrics, metrics, "source", risk=0.06, rules=[NOISE_RULE]
    )
    by_stratum = {row.stratum: row for row in cutoffs.table.collect()}
    for stratum, source in {
        '["calm"]': "calm",
        '["loud"]': "loud",
        "[null]": None,
    }.items():
        row = by_stratum[stratum]
        assert not row.pooled and row.good_rejected <= allowed_rejections(
            3000, 0.06, 0.05 / 5
        )
        assert 0 < 1 - NOISE_RULE.cutoff(row.level) / max_noise[source] <= 0.06
    assert (
        by_stratum['["thin"]'][1:] == by_stratum['["slim"]'][1:]
        and by_stratum['["thin"]'].pooled
    )
    assert by_stratum['["thin"]'].n_good == 141

    false_rejections = (
        apply_cutoffs(metrics, cutoffs)
        .where("source = 'loud' AND quality = 1 AND NOT kept")
        .collect()
    )
    assert [row.reason for row in false_rejections] == ["noise"] * by_stratum[
        '["loud"]'
    ].good_rejected


def test_measures_edge_case_rows_and_applies_only_base_rules_without_good_labels(
    spark, odd_docs
):
    metrics = measure_quality(odd_docs)
    labels = create_df(
        spark, [(100, 0), (100, 0), (101, None), (None, 1)], LABELS_SCHEMA
    )
    result = apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels, "stratum"))
    expected = [
        (*row, not row[-1], "mine")
        for row in (reference_counts(*doc) for doc in EDGE_CASE_DOCS)
    ]
    assert_same_rows(result.select(*BASE_COLUMNS, "kept", "level"), expected)


def test_empty_input_returns_no_rows(spark, no_docs):
    metrics = measure_quality(no_docs)
    assert (
        apply_cutoffs(
            metrics,
            calibrate_cutoffs(metrics, create_df(spark, [], LABELS_SCHEMA), "lang"),
        ).collect()
        == []
    )


def test_query_keeps_good_and_rejects_low_quality_recorded_documents(spark, corpus_dir):
    result = queries.quality_verdicts(spark, corpus_dir)
    assert_same_rows(
        result.select(BASE_COLUMNS),
        [reference_counts(*row) for row in rows_of(read_corpus(spark, corpus_dir))],
    )
    rows = (
        result.join(read_corpus(spark, corpus_dir, "labels"), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality]) > 0.95
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.1
