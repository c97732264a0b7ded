import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, create_df, unpack_ids
from tests.support.comparing import assert_same_rows, rows_of
from wardbeat.llm import queries
from wardbeat.llm.packing import assemble_sequences, pack_documents
from wardbeat.llm.packing_plan import fit_repeats, enumerate_full_patterns, plan_packing
from wardbeat.llm.tables import read_corpus


def expected_pieces(docs, library_ids, capacity):
    for doc_id, text, *_ in docs:
        ids = np.array([*library_ids(text), 0], "<u4")
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end])


def sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that offsets and sequence ids are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_enumerates_all_patterns_of_up_to_three_parts():
    expected = [
        [a, b, 12 - a - b]
        for a in range(13)
        for b in range(a + 1)
        if 0 <= 12 - a - b <= b
    ]
    assert sorted(enumerate_full_patterns(12).tolist()) == expected


@pytest.mark.parametrize("seed", range(5))
def test_fitted_repeats_satisfy_kkt_conditions(seed):
    patterns = enumerate_full_patterns(40)
    weights = np.linspace(0, 1, 41) ** 2
    histogram = np.random.default_rng(seed).integers(0, 1000, 41) * (
        np.arange(41) % (seed + 1) == 0
    )
    repeats = fit_repeats(patterns, histogram, weights)
    matrix = np.array([np.bincount(pattern, minlength=41) for pattern in patterns])
    gradient = matrix @ (weights * (histogram - repeats @ matrix))
    assert (
        repeats.min() >= 0
        and gradient.max() < 1e-3
        and np.abs(gradient[repeats > 0]).max() < 1e-3
    )


@pytest.mark.parametrize(
    "capacity, scale", [(1, 5), (7, 3), (100, 1), (100, 10**9), (777, 20)]
)
def test_plan_has_one_slot_per_piece_and_respects_capacity(capacity, scale):
    histogram = np.append(
        0, np.random.default_rng(capacity).integers(0, scale + 1, capacity)
    )
    slot_counts = np.zeros_like(histogram)
    for pattern in plan_packing(histogram):
        assert 0 < sum(pattern.slots.elements()) <= capacity and pattern.repeats > 0
        slot_counts[list(pattern.slots)] += pattern.repeats * np.array(
            list(pattern.slots.values())
        )
    assert slot_counts.tolist() == histogram.tolist()


def test_plan_finds_optimal_packing_that_best_fit_misses():
    # Best-fit packing would pair the 40-token pieces and need 1,167 sequences.
    assert plan_packing(np.bincount([40] * 1000 + [30] * 2000, minlength=101)) == [
        (Counter({40: 1, 30: 2}), 1000)
    ]


def test_packs_and_assembles_edge_case_rows_without_token_loss(
    odd_docs, byte_bpe, library_ids
):
    packed_df = pack_documents(odd_docs, byte_bpe, capacity=64)
    pieces = packed_df.collect()
    assert_same_rows(
        [piece[:5] for piece in pieces],
        expected_pieces(EDGE_CASE_DOCS, library_ids, 64),
    )
    assert max(sequence_lengths(pieces)) == 64
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert unpack_ids(sequence.ids)[piece.offset :][: piece.length] == unpack_ids(
            piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_equal_length_pieces_fill_sequences_exactly(spark, byte_bpe):
    pieces = pack_documents(
        create_df(spark, enumerate(["a b c"] * 1000)), byte_bpe, capacity=32
    ).collect()
    assert sequence_lengths(pieces) == [32] * 125


def test_empty_input_returns_no_pieces(no_docs, byte_bpe):
    assert pack_documents(no_docs, byte_bpe).collect() == []


def test_query_sequence_count_is_near_optimal(spark, corpus_dir, library_ids):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    docs = rows_of(read_corpus(spark, corpus_dir))
    assert_same_rows(
        [piece[:5] for piece in pieces], expected_pieces(docs, library_ids, 2048)
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and len(lengths) <= 1.005 * sum(lengths) / 2048 + 1
