from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_DOCS, create_df, generate_text
from tests.support.comparing import assert_same_rows, rows_of
from wardbeat.llm import queries
from wardbeat.llm.pigeonhole import (
    allocate_thresholds,
    group_bits,
    partition_count,
    find_spanning_edges,
)
from wardbeat.llm.simhash import drop_near_duplicates, near_duplicate_groups
from wardbeat.llm.tables import read_corpus


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_edges(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in product(fingerprints, fingerprints)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(docs):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in docs]
    fingerprints = {value for _, value in rows}
    components = find_components(fingerprints, brute_force_edges(fingerprints, 4))
    for doc_id, value in rows:
        yield doc_id, value, min(
            (i for i, other in rows if i is not None and other in components[value]),
            default=None,
        )


@pytest.mark.parametrize(
    "max_distance, n_partitions", [(4, None), (4, 2), (3, 3), (6, 5)]
)
def test_spanning_edges_match_brute_force_components(spark, max_distance, n_partitions):
    rng, fingerprints = np.random.default_rng(max_distance), {0, 2**64 - 1, 2**63}
    for centre, size in zip(
        rng.integers(2**64, size=60, dtype=np.uint64).tolist(), [400] + [6] * 59
    ):
        for _ in range(size):
            fingerprints.add(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.choice(64, rng.integers(7), replace=False).tolist()
                )
            )
    fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    df = create_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = rows_of(find_spanning_edges(df, max_distance, n_partitions, cell_side=16))
    assert all(node > parent for node, parent in edges)
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, brute_force_edges(fingerprints, max_distance)
    )


def test_allocated_thresholds_are_valid_and_minimize_cost():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all() and len(
        np.unique(thresholds, axis=1).T
    ) > 5
    valid = [alloc for alloc in product(range(6), repeat=3) if sum(alloc) == 5]
    for i in range(50):
        assert costs[range(3), thresholds[:, i] + 1, i].sum() == min(
            costs[range(3), alloc, i].sum() for alloc in valid
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.integers(2, size=(500, 4)), 16) ^ (rng.random((500, 64)) < 0.1)
    augmented = np.column_stack([bits, np.ones(500)])
    assert sorted(map(sorted, group_bits(augmented.T @ augmented, 4))) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_partition_count_decreases_with_corpus_size():
    assert [partition_count(size, 4) for size in (0, 10**6, 10**8, 10**11)] == [
        4,
        4,
        3,
        2,
    ]


def test_edge_case_groups_match_brute_force(odd_docs):
    rows = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in rows_of(near_duplicate_groups(odd_docs))
    ]
    assert_same_rows(rows, expected_groups(EDGE_CASE_DOCS))


def test_keeps_one_row_per_group_and_preserves_columns(spark, odd_docs):
    near_duplicate_df = create_df(
        spark, [(500, generate_text(0, 12_000).upper() + " and a little more")]
    )
    deduplicated_df = drop_near_duplicates(
        odd_docs.unionByName(near_duplicate_df, allowMissingColumns=True)
    )
    assert deduplicated_df.columns == odd_docs.columns
    expected = {row for row in EDGE_CASE_DOCS if row[0] not in (1, 2, 3, 101)} - {
        (None, None)
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_query_matches_brute_force_on_recorded_documents(spark, corpus_dir):
    groups = expected_groups(rows_of(read_corpus(spark, corpus_dir)))
    expected = [(doc_id, f"{value:016x}", group) for doc_id, value, group in groups]
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)
