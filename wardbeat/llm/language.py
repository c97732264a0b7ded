"""Language identification with averaged subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Each character n-gram of a
word (n = 1 to 4, including word boundaries) is hashed to a row of an embedding table, and a text is represented by the
mean of these rows. The softmax is then calibrated on held-out texts, with a higher temperature for short texts. A score
therefore approximates the probability that the prediction is correct, and low-scoring texts can be rejected.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardbeat.llm.arrays import (
    WordIndex,
    code_points,
    index_words,
    concat_ranges,
    reduce_rows,
    mix64,
    struct_array,
)
from wardbeat.llm.tasks import (
    WorkerSingleton,
    map_text_blocks,
    release_arrow_memory,
    with_fields,
)
from wardbeat.llm.training import SampleLimits, sample_texts

UNDETERMINED = "und"

_LONGEST_SUBWORD = 4
_BUCKETS = 1 << 17
_DIMENSIONS = 16
_LEARNING_RATE = 0.5
_CALIBRATE_EVERY = 5
_CALIBRATION_SPANS = 3000


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return subword hash buckets and per-word offsets. Characters other than letters and marks are word boundaries."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"^\pM+|[^\pL\pM]\PL*", " "
    )
    space = pa.scalar(" ", letters.type)
    separator = pa.scalar("", letters.type)
    characters, offsets = code_points(
        pc.binary_join_element_wise(space, letters, space, separator)
    )
    size = len(characters)
    characters = np.pad(characters, (0, _LONGEST_SUBWORD), constant_values=ord(" "))
    is_letter = characters != ord(" ")
    buckets = np.empty((size, _LONGEST_SUBWORD), np.int32)
    is_valid = np.empty((size, _LONGEST_SUBWORD), bool)
    hashes = np.zeros(size, np.uint64)
    within_word = is_letter[:size] | is_letter[1 : size + 1]
    for shift in range(_LONGEST_SUBWORD):
        hashes = mix64(hashes + characters[shift : size + shift])
        buckets[:, shift], is_valid[:, shift] = hashes & _BUCKETS - 1, (
            within_word if shift else is_letter[:size]
        )
        if shift:
            within_word &= is_letter[shift : size + shift]
    valid_indices = np.flatnonzero(is_valid)
    return buckets.ravel()[valid_indices], np.searchsorted(
        valid_indices, offsets * _LONGEST_SUBWORD
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted, fixed-size model. Logits for n subwords are scaled by `sharpness * sqrt(n / (n + short_size))`."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    short_size: float = 1.0

    def probabilities(self, means: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return calibrated language probabilities, given mean embeddings and their subword counts."""
        return _softmax(
            means
            @ self.weights
            * self.sharpness
            * np.sqrt(sizes / (sizes + self.short_size))[:, None]
        )

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        words = index_words(texts)
        buckets, offsets = words.features(_hash_subwords)
        buckets, codes = buckets.astype(np.intp), words.codes.astype(np.intp)
        sizes = reduce_rows(np.diff(offsets)[codes], words.bounds)
        sums = [
            reduce_rows(reduce_rows(dim[buckets], offsets)[codes], words.bounds)
            for dim in self.embeddings.T
        ]
        probs = self.probabilities((np.array(sums) / np.maximum(sizes, 1)).T, sizes)
        predicted = np.where(sizes > 0, probs.argmax(axis=1), len(self.languages))
        return pa.array([*self.languages, UNDETERMINED]).take(predicted), np.where(
            sizes > 0, probs.max(axis=1), 0
        )


class _SpanSampler:
    """Samples random spans, from a single word to the full text, so the model also learns to classify short texts."""

    def __init__(self, words: WordIndex, rng: np.random.Generator) -> None:
        self._buckets, self._bucket_bounds = words.features(_hash_subwords)
        self._sizes = np.diff(self._bucket_bounds)
        with_letters = np.flatnonzero(self._sizes[words.codes])
        self._codes = words.codes[with_letters]
        self._bounds = np.searchsorted(with_letters, words.bounds)
        self._random = rng
        self.usable = np.flatnonzero(np.diff(self._bounds))

    def draw(self, text_index: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Sample a span and return its distinct buckets, their relative frequencies, and its subword count."""
        codes = self._codes[self._bounds[text_index] : self._bounds[text_index + 1]]
        length = min(len(codes), int((len(codes) + 1) ** self._random.random()))
        codes = codes[self._random.integers(len(codes) - length + 1) :][:length]
        subwords = self._buckets[
            concat_ranges(self._bucket_bounds[codes], self._sizes[codes])
        ]
        buckets, counts = np.unique(subwords, return_counts=True)
        return buckets, (counts / len(subwords)).astype(np.float32), len(subwords)


def _run_sgd(
    model: LanguageModel, sampler: _SpanSampler, texts: np.ndarray, targets: np.ndarray
) -> None:
    """Run one SGD step on the cross-entropy loss for each index in `texts`, with a linearly decaying learning rate."""
    for text_index, learning_rate in zip(
        texts, np.linspace(_LEARNING_RATE, 0, len(texts), dtype=np.float32)
    ):
        buckets, freqs, _ = sampler.draw(text_index)
        embeddings = model.embeddings[buckets]
        mean = freqs @ embeddings
        logit_grad = _softmax(mean @ model.weights)
        logit_grad[targets[text_index]] -= 1
        # Scale up the step for long spans, whose mean embedding would otherwise barely change.
        step = learning_rate * freqs / np.linalg.norm(freqs)
        model.embeddings[buckets] = embeddings - np.outer(
            step, model.weights @ logit_grad
        )
        model.weights[:] -= learning_rate / 10 * np.outer(mean, logit_grad)


def _calibrate_temperature(
    model: LanguageModel, sampler: _SpanSampler, texts: np.ndarray, targets: np.ndarray
) -> LanguageModel:
    """Return the model with the temperature that maximizes the likelihood of spans from `texts`, using grid search."""
    spans = [
        (freqs @ model.embeddings[buckets], size)
        for buckets, freqs, size in map(sampler.draw, texts)
    ]
    means, sizes = map(np.array, zip(*spans))

    def log_likelihood(candidate: LanguageModel) -> float:
        return np.log(
            candidate.probabilities(means, sizes)[np.arange(len(texts)), targets[texts]]
            + 1e-9
        ).sum()

    grid = product(
        np.geomspace(0.25, 16, 25).tolist(), np.geomspace(1, 1024, 11).tolist()
    )
    return max(
        (
            replace(model, sharpness=sharpness, short_size=size)
            for sharpness, size in grid
        ),
        key=log_likelihood,
    )


def fit_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(4000, 16 << 20),
    steps: int = 12_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on `text` and `lang` from a sample of `docs` capped by `limits`, weighting all languages equally.

    Rows with a null id, a null language or no letters are ignored. If no rows remain, the model has no languages.
    Use about 3,000 `steps` per language.
    """
    labelled = docs.where(col("lang").isNotNull())
    sample = sample_texts(labelled, labelled, ["lang"], limits)
    rng = np.random.default_rng(seed)
    words = index_words(sample["text"].combine_chunks())
    release_arrow_memory()
    sampler = _SpanSampler(words, rng)
    labels = pc.struct_field(sample["label"], "lang").to_numpy()
    languages = sorted(set(labels[sampler.usable]))
    # Initialize embeddings to zero so that unseen subwords do not favour any language.
    weights = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, len(languages))).astype(
        np.float32
    )
    model = LanguageModel(
        languages, np.zeros((_BUCKETS, _DIMENSIONS), np.float32), weights
    )

    def sample_balanced(groups: list[np.ndarray], n_samples: int) -> np.ndarray:
        return rng.permutation(
            np.concatenate(
                [rng.choice(texts, 1 + n_samples // len(groups)) for texts in groups]
            )
        )

    by_language = [
        sampler.usable[labels[sampler.usable] == language] for language in languages
    ]
    targets = np.searchsorted(languages, labels)
    holdout = slice(_CALIBRATE_EVERY - 1, None, _CALIBRATE_EVERY)
    if languages:
        _run_sgd(
            model,
            sampler,
            sample_balanced(
                [np.delete(texts, holdout) for texts in by_language], steps
            ),
            targets,
        )
    if holdout_groups := [
        texts[holdout] for texts in by_language if len(texts) >= _CALIBRATE_EVERY
    ]:
        model = _calibrate_temperature(
            model, sampler, sample_balanced(holdout_groups, _CALIBRATION_SPANS), targets
        )
    return replace(model, embeddings=np.asfortranarray(model.embeddings))


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Add lang_pred, score and rejected columns, based only on each row's full `text`. Requires no shuffle.

    A text is rejected if its score is below `min_score`. Null texts and texts without letters get `und` with score 0
    and are always rejected, as are all texts if the model has no languages. Ties are broken by language name.
    All rows, including duplicates, and all columns are preserved; columns named like the new ones are overwritten.
    """
    shared_model = WorkerSingleton(
        docs.sparkSession, lambda fields: LanguageModel(**fields), vars(model)
    )

    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = shared_model.get().predict(texts)
        return struct_array(
            lang_pred=languages,
            score=scores,
            rejected=(scores < min_score) | (scores == 0),
        )

    return with_fields(
        docs,
        map_text_blocks(predict, "lang_pred string, score double, rejected boolean"),
    )
