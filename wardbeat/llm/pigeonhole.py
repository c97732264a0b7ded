"""Link 64-bit fingerprints within a small Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold of at least -1, so that the thresholds sum to
`max_distance - m + 1`. Two fingerprints within `max_distance` are then within the threshold in at least one partition
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such allocation finds every match, so each
fingerprint uses its own lowest-cost allocation and can skip a partition where it falls into a hot bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wardbeat.llm.arrays import blocks, concat_ranges
from wardbeat.llm.tasks import WorkerSingleton, shuffle_partitions
from wardbeat.operators.arrow_groups import rebatch_by_group
from wardbeat.operators.joins import lookup_join

BITS = 64

# Hot buckets are split across tasks as a grid, with about this many members and this many probes per cell.
CELL_SIDE = 1024

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 100

# Candidate counts are estimated from histograms of a partition's lower and upper 16 bits.
_HALF_BITS = 16

_ROWS_PER_BLOCK = 1 << 18


def _unpack_fingerprints(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = batch["fingerprint"].to_numpy()
    return fingerprints, np.unpackbits(
        fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _partition_keys(bits: np.ndarray, partition: list[int]) -> np.ndarray:
    return bits[:, partition] @ (1 << np.arange(len(partition)))


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(math.comb(width, flips) for flips in range(threshold + 1))


def _hamming_ball_masks(width: int, threshold: int) -> np.ndarray:
    """Return the XOR masks that flip up to `threshold` bits, ordered by the number of flipped bits."""
    flips = (
        positions
        for count in range(threshold + 1)
        for positions in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in flips], np.int64
    )


def _aggregate_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a fixed-shape array of counts over all fingerprints."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            count_fn(counts, _unpack_fingerprints(batch)[1])
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"place": indices, "count": counts.flat[indices]})

    sums = (
        fingerprints.mapInArrow(count_batches, "place bigint, count bigint")
        .groupBy("place")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def _count_bit_pairs(counts: np.ndarray, bits: np.ndarray) -> None:
    """Accumulate bit co-occurrence counts. An extra, always-set last bit provides the totals."""
    padded = np.pad(bits, ((0, 0), (0, 1)), constant_values=1).astype(float)
    counts += (padded.T @ padded).astype(np.int64)


def _count_halves(
    partitions: list[list[int]], counts: np.ndarray, bits: np.ndarray
) -> None:
    for index, partition in enumerate(partitions):
        for half, values in enumerate(
            np.divmod(_partition_keys(bits, partition), 1 << _HALF_BITS)
        ):
            np.add.at(counts[index, half], values, 1)


def partition_count(n_fingerprints: float, max_distance: int) -> int:
    """Return the lowest-cost partition count for uniform fingerprints. Larger inputs get fewer, wider partitions."""

    def estimate_cost(count: int) -> float:
        width = BITS // count
        thresholds = [(max_distance - index) // count for index in range(count)]
        return sum(_hamming_ball_size(width, threshold) for threshold in thresholds) * (
            _PROBE_COST + n_fingerprints / 2**width
        )

    return min(range(2, max(2, max_distance) + 1), key=estimate_cost)


def group_bits(pair_counts: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Group bits into near-equal partitions, greedily adding the unassigned bit most correlated with the partition.

    This confines skew to a few partitions, which fingerprints in hot buckets then skip, and keeps the others selective.
    """
    freqs = pair_counts / max(pair_counts[-1, -1], 1)
    covariance = freqs[:-1, :-1] - np.outer(freqs[-1, :-1], freqs[-1, :-1])
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(n_partitions, 0, -1):
        partition = []
        for _ in range(len(unassigned) // remaining):
            partition.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, partition or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(partition)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return optimal valid thresholds (partition, fingerprint), given `costs[partition, threshold + 1, fingerprint]`.

    Counted from -1, the thresholds must sum to a budget of `max_distance + 1`, the last threshold index of `costs`.
    Dynamic programming finds the minimum cost per budget and partition prefix, then backtracks from the full budget.
    """
    n_budgets, n_fingerprints = costs.shape[1:]
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(n_budgets)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        choices.append(np.array([option.argmin(axis=0) for option in options]))
    remaining = np.full(n_fingerprints, n_budgets - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(n_fingerprints)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


class _ProbeGenerator:
    """Generates the bucket entries for each fingerprint: one member entry per partition, plus its probes."""

    def __init__(
        self, partitions: list[list[int]], max_distance: int, histograms: np.ndarray
    ) -> None:
        self._partitions = partitions
        self._distances = range(max_distance + 1)
        self._balls = [
            _hamming_ball_masks(len(partition), max_distance)
            for partition in partitions
        ]
        self._ball_sizes = np.array(
            [
                [0, *(_hamming_ball_size(len(bits), d) for d in self._distances)]
                for bits in partitions
            ]
        )
        self._n_prints = max(histograms[0, 0].sum(), 1)
        # Count the fingerprints at each exact Hamming distance from each value, one bit at a time.
        self._around = np.zeros((max_distance + 1, *histograms.shape), np.float32)
        self._around[0] = histograms
        for bit in range(_HALF_BITS):
            pairs = self._around.reshape(max_distance + 1, -1, 2, 1 << bit)
            pairs[1:] += pairs[:-1, :, ::-1].copy()

    def _costs(self, index: int, keys: np.ndarray) -> np.ndarray:
        """Return probe cost plus expected candidates per threshold, assuming a key's two halves are independent."""
        upper, lower = (
            self._around[:, index, i, half]
            for i, half in enumerate(np.divmod(keys, 1 << _HALF_BITS))
        )
        counts_by_distance = [
            (upper[: d + 1] * lower[d::-1]).sum(axis=0) / self._n_prints
            for d in self._distances
        ]
        candidates = np.cumulative_sum(counts_by_distance, axis=0, include_initial=True)
        return candidates + _PROBE_COST * self._ball_sizes[index, :, None]

    def entries(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield batches of (bucket, fingerprint, is_member). A bucket encodes a partition's index and its key."""

        def make_batch(
            buckets: np.ndarray, values: np.ndarray, is_member: bool
        ) -> pa.RecordBatch:
            return pa.record_batch(
                dict(
                    bucket=buckets,
                    fingerprint=values,
                    is_member=np.full(len(values), is_member),
                )
            )

        fingerprints, bits = _unpack_fingerprints(batch)
        keys = [_partition_keys(bits, partition) for partition in self._partitions]
        thresholds = allocate_thresholds(
            np.array([self._costs(index, key) for index, key in enumerate(keys)])
        )
        for index, key in enumerate(keys):
            buckets, n_probes = (
                index << 32 | key,
                self._ball_sizes[index, thresholds[index] + 1],
            )
            yield make_batch(buckets, fingerprints, True)
            for block in blocks(n_probes, _ROWS_PER_BLOCK):
                masks = self._balls[index][concat_ranges(0, n_probes[block])]
                yield make_batch(
                    buckets[block].repeat(n_probes[block]) ^ masks,
                    fingerprints[block].repeat(n_probes[block]),
                    False,
                )


def _assign_cells(entries: DataFrame, cell_side: int) -> DataFrame:
    """Assign entries to grid cells. In a hot bucket, each member slice is paired with each probe slice exactly once."""
    is_member = col("is_member")
    grid_sizes = entries.groupBy("bucket").agg(
        ceil(count_if(is_member) / cell_side).alias("rows"),
        ceil(count_if(~is_member) / cell_side).alias("columns"),
    )
    hot_buckets = grid_sizes.where(greatest("rows", "columns") > 1)
    joined = lookup_join(entries, hot_buckets, ["bucket"], "left").fillna(
        {"rows": 1, "columns": 1}
    )
    salt = pmod(
        xxhash64("fingerprint"), when(is_member, col("rows")).otherwise(col("columns"))
    )
    other_salts = sequence(
        lit(0), when(is_member, col("columns")).otherwise(col("rows")) - 1
    )
    replicated = joined.where(least("rows", "columns") > 0).withColumn(
        "other", explode(other_salts)
    )
    cell = when(is_member, xxhash64("bucket", salt, "other")).otherwise(
        xxhash64("bucket", "other", salt)
    )
    return replicated.select(cell.alias("cell"), "fingerprint", "is_member")


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union all pairs in bulk, compressing paths so that each node points directly to the smallest node in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _verify_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its cell's members, and emit only the edges needed to connect the matches."""
    for batch, _ in rebatch_by_group(batches, ["cell"]):
        cells, fingerprints, is_member = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        members, probes = np.flatnonzero(is_member), np.flatnonzero(~is_member)
        starts, ends = (
            np.searchsorted(cells[members], cells[probes], side)
            for side in ("left", "right")
        )
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for block in blocks(ends - starts, _ROWS_PER_BLOCK):
            counts = ends[block] - starts[block]
            left = probes[block].repeat(counts)
            right = members[concat_ranges(starts[block], counts)]
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            _union_sets(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    cell_side: int = CELL_SIDE,
) -> DataFrame:
    """Return edges (node > parent) connecting exactly the fingerprints transitively linked within `max_distance` bits.

    `fingerprints` is read several times and should be a materialized table of distinct `fingerprint` values. By
    default, the partition count is derived from the number of fingerprints. It never affects the result.
    """
    pair_counts = _aggregate_counts(
        fingerprints, _count_bit_pairs, (BITS + 1, BITS + 1)
    )
    partitions = group_bits(
        pair_counts, n_partitions or partition_count(pair_counts[-1, -1], max_distance)
    )
    histograms = _aggregate_counts(
        fingerprints,
        partial(_count_halves, partitions),
        (len(partitions), 2, 1 << _HALF_BITS),
    )
    generator = WorkerSingleton(
        fingerprints.sparkSession,
        partial(_ProbeGenerator, partitions, max_distance),
        histograms,
    )

    def generate_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from generator.get().entries(batch)

    repartitioned = fingerprints.repartition(
        shuffle_partitions(fingerprints), "fingerprint"
    )
    entries = repartitioned.mapInArrow(
        generate_entries, "bucket bigint, fingerprint bigint, is_member boolean"
    )
    cells = (
        _assign_cells(entries, cell_side)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells.mapInArrow(
        partial(_verify_candidates, max_distance), "node bigint, parent bigint"
    )
