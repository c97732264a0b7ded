import numpy as np
import pyarrow as pa
import pytest

from wardbeat.llm import arrays
from wardbeat.llm.language import _hash_subwords
from wardbeat.llm.toxicity import _word_features


@pytest.mark.parametrize("extract", [_hash_subwords, _word_features])
@pytest.mark.parametrize(
    "texts",
    [[], ["", " "], ["Größe a-b 42 ... 東京 état", "x" * 100 + " again again"]],
)
def test_word_features_are_independent_of_vocabulary_batching(
    monkeypatch, extract, texts
):
    monkeypatch.setattr(arrays, "_VOCABULARY_BYTES", 8)
    words = arrays.index_words(pa.array(texts, pa.string()))
    for batched, unbatched in zip(
        words.features(extract), extract(words.vocabulary), strict=True
    ):
        np.testing.assert_array_equal(batched, unbatched)
