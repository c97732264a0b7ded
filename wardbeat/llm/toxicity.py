"""Multi-label toxicity scoring with a classifier chain.

Each category has a sparse logistic regression over a text's words, word stems and symbols, plus the probabilities of
the preceding categories (Read et al., "Classifier Chains for Multi-label Classification", 2011). Training uses
out-of-fold predictions for those probabilities to avoid label leakage, so later models learn how reliable they are on
unseen texts.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col

from wardbeat.llm.arrays import (
    lengths_to_offsets,
    code_points,
    index_words,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
    split_words,
    struct_array,
)
from wardbeat.llm.tasks import (
    map_text_blocks,
    release_arrow_memory,
    text_blocks,
    with_fields,
)
from wardbeat.llm.training import SampleLimits, sample_texts

_FEATURE_BITS = 22
_STEM_LENGTHS = np.arange(4, 9)

# Each model selects from at most this many features, those most strongly associated with its category.
_MAX_CANDIDATE_FEATURES = 2000

# Feature counts are normalized per this many words (shorter texts use raw counts) and saturate at about this count.
_SHORT_TEXT_WORDS = 100
_SATURATION = 3

# Elastic-net regularization strengths and the number of gradient steps.
_L1_PENALTY = 0.03
_L2_PENALTY = 0.1
_TRAINING_STEPS = 200


class _Counts(NamedTuple):
    """A sparse document-feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def restricted(self, features: np.ndarray) -> "_Counts":
        """Select the given features and reindex them by their position in `features`."""
        col_index = np.full(1 << _FEATURE_BITS, -1, np.int32)
        col_index[features] = np.arange(len(features))
        selected = np.flatnonzero(col_index[self.features] >= 0)
        return _Counts(
            self.rows[selected].astype(np.intp),
            col_index[self.features[selected]].astype(np.intp),
            self.values[selected],
        )


def _word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's alphanumeric runs, symbol runs and their stems. Return the hashes and per-word offsets."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+", r" \0 "
    )
    tokens, token_offsets = split_words(spaced)
    characters, char_offsets = code_points(tokens)
    starts = char_offsets[:-1]
    lengths = np.diff(char_offsets)
    hash_cumsum = np.cumulative_sum(
        mix64(concat_ranges(1, lengths) << 21 | characters), include_initial=True
    )
    prefix_lengths = np.column_stack(
        [lengths, np.where(_STEM_LENGTHS < lengths[:, None], _STEM_LENGTHS, 0)]
    )
    token, kind = np.nonzero(prefix_lengths)
    hashes = (
        hash_cumsum[starts[token] + prefix_lengths[token, kind]]
        - hash_cumsum[starts[token]]
        + (kind > 0)
    )
    return (mix64(hashes) >> 64 - _FEATURE_BITS).astype(np.int32), np.searchsorted(
        token, token_offsets
    )


def _count_features(
    texts: pa.Array, feature_subset: np.ndarray | None = None
) -> _Counts:
    """Compute length-normalized feature counts per text, saturating at 1, optionally only for `feature_subset`."""
    words = index_words(texts)
    features, offsets = words.features(_word_features)
    if feature_subset is not None:
        selected = np.flatnonzero(np.isin(features, feature_subset, kind="table"))
        features = features[selected]
        offsets = np.searchsorted(selected, offsets)
    sizes = np.diff(offsets)[words.codes]
    pairs = (
        offsets_to_row_indices(words.bounds).repeat(sizes) << _FEATURE_BITS
        | features[concat_ranges(offsets[words.codes], sizes)]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    rows, features = (
        part.astype(np.int32) for part in np.divmod(pairs, 1 << _FEATURE_BITS)
    )
    density = counts / np.maximum(1, np.diff(words.bounds) / _SHORT_TEXT_WORDS)[rows]
    return _Counts(rows, features, np.tanh(density / _SATURATION, dtype=np.float32))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class CategoryModel(NamedTuple):
    """The model for one category. `context` holds the intercept, then weights for earlier categories' probabilities."""

    features: np.ndarray
    weights: np.ndarray
    context: np.ndarray

    def predict(self, counts: _Counts, context: np.ndarray) -> np.ndarray:
        """Predict the category's probability for each text."""
        rows, cols, values = counts.restricted(self.features)
        return _sigmoid(
            np.bincount(rows, values * self.weights[cols], len(context))
            + context @ self.context
        )


def _select_candidate_features(
    counts: _Counts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most predictive of the positive class and the log ratios of their rates in the two classes."""
    n_positive = np.count_nonzero(labels == 1)
    n_negative = np.count_nonzero(labels == 0)
    doc_freq = np.zeros((2, 1 << _FEATURE_BITS), np.int32)
    for label, class_freq in enumerate(doc_freq):
        np.add.at(
            class_freq, counts.features[(labels == label)[counts.rows]], np.int32(1)
        )
    features = np.flatnonzero(doc_freq[1] >= 2)
    positive_freq = doc_freq[1][features]
    negative_freq = doc_freq[0][features]
    log_ratio = np.log(
        (positive_freq + 0.5) / (negative_freq * n_positive / max(n_negative, 1) + 0.5)
    )
    top_indices = np.argsort(-positive_freq * log_ratio, kind="stable")
    top_indices = top_indices[log_ratio[top_indices] > 1][:_MAX_CANDIDATE_FEATURES]
    return features[top_indices], log_ratio[top_indices]


def _fit_link(
    counts: _Counts, context: np.ndarray, labels: np.ndarray
) -> CategoryModel:
    """Fit an elastic-net logistic regression by accelerated proximal gradient, ignoring texts with NaN labels.

    Class weights are balanced. Features are scaled by their log ratio, so discriminative ones are penalized less (Wang
    and Manning, "Baselines and Bigrams", 2012). Weights for words and earlier categories are non-negative, so a text
    can't evade detection by also looking like spam.
    """
    features, scales = _select_candidate_features(counts, labels)
    rows, cols, values = counts.restricted(features)
    values = values * scales[cols]
    class_masks = np.array([labels == 0, labels == 1])
    sample_weights = (
        class_masks.sum()
        / 2
        * (class_masks / np.maximum(class_masks.sum(axis=1, keepdims=True), 1)).sum(
            axis=0
        )
    )

    def matvec(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, values * weights[cols], len(labels))
            + context @ weights[len(features) :]
        )

    def rmatvec(errors: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.bincount(cols, values * errors[rows], len(features)), errors @ context]
        )

    weights = lookahead = np.zeros(len(features) + context.shape[1])
    is_intercept = np.arange(len(weights)) == len(features)
    # The row sums of a non-negative matrix bound the curvature, which gives a safe step size for each weight.
    step_sizes = 1 / (rmatvec(sample_weights * matvec(weights + 1)) / 4 + _L2_PENALTY)
    for step in range(_TRAINING_STEPS):
        gradient = (
            rmatvec(sample_weights * (_sigmoid(matvec(lookahead)) - class_masks[1]))
            + _L2_PENALTY * lookahead
        )
        updated = lookahead - step_sizes * gradient
        updated = np.where(
            is_intercept, updated, np.maximum(updated - step_sizes * _L1_PENALTY, 0)
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    nonzero = np.flatnonzero(weights[: len(features)])
    return CategoryModel(
        features[nonzero], weights[nonzero] * scales[nonzero], weights[len(features) :]
    )


def _count_sample_features(texts: pa.Array) -> _Counts:
    batches = list(text_blocks(texts)) or [texts]
    batch_counts = [_count_features(batch) for batch in batches]
    release_arrow_memory()
    for counts, row_offset in zip(
        batch_counts, lengths_to_offsets(list(map(len, batches)))
    ):
        counts.rows[:] += row_offset
    return _Counts(*map(np.concatenate, zip(*batch_counts)))


def _fit_chain(
    texts: pa.Array, labels: dict[str, np.ndarray], folds: int
) -> dict[str, CategoryModel]:
    counts = _count_sample_features(texts)
    context = np.ones((len(texts), 1))
    fold_ids = np.arange(len(texts)) % folds
    chain = {}
    for category, targets in labels.items():
        chain[category] = _fit_link(counts, context, targets)
        if len(chain) < len(labels):
            out_of_fold = np.empty(len(texts))
            for holdout_mask in (fold_ids == fold for fold in range(folds)):
                fold_model = _fit_link(
                    counts, context, np.where(holdout_mask, np.nan, targets)
                )
                out_of_fold[holdout_mask] = fold_model.predict(counts, context)[
                    holdout_mask
                ]
            context = np.column_stack([context, out_of_fold])
    return chain


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limits: SampleLimits = SampleLimits(5000, 20 << 20),
    folds: int = 4,
) -> dict[str, CategoryModel]:
    """Fit a classifier chain over `categories`, in order, on a sample of the labelled `docs` capped by `limits`.

    `labels` has doc_id and a 0/1 column per category. A null label excludes the text from that category only. Texts
    are deduplicated to avoid leakage between training and holdout folds. A category with no positive examples never
    scores above 0.5.
    """
    if not categories or folds < 2:
        raise ValueError("a chain needs a category and two folds")
    label_cols = [
        col(category).cast("boolean").cast("double").alias(category)
        for category in categories
    ]
    valid_labels = labels.select("doc_id", *label_cols).dropna(
        how="all", subset=categories
    )
    sample = sample_texts(
        docs,
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        categories,
        limits,
    )
    targets = {
        category: pc.struct_field(sample["label"], category).to_numpy()
        for category in categories
    }
    return _fit_chain(sample["text"].combine_chunks(), targets, folds)


def _predict(chain: dict[str, CategoryModel], texts: pa.Array) -> pa.Array:
    counts = _count_features(
        texts, np.concatenate([model.features for model in chain.values()])
    )
    context = np.ones((len(texts), 1))
    for model in chain.values():
        context = np.column_stack([context, model.predict(counts, context)])
    return struct_array(
        **{
            f"{category}_score": scores
            for category, scores in zip(chain, context.T[1:])
        }
    )


def score_toxicity(
    docs: DataFrame,
    chain: dict[str, CategoryModel],
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `<category>_score` columns and set `rejected` if any category in `reject` (default: all) exceeds `threshold`.

    Each full text is scored independently, without a shuffle. Null and empty texts score the same as texts with only
    benign words. All rows, including duplicates, and all columns are preserved; columns with the same name as an
    output column are overwritten.
    """
    schema = ", ".join(f"`{category}_score` double" for category in chain)
    scored = with_fields(docs, map_text_blocks(partial(_predict, chain), schema))
    max_score = array_max(array([f"{category}_score" for category in reject or chain]))
    return scored.withColumn("rejected", max_score > threshold)
