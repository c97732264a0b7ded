"""Plan how to pack pieces into sequences, using only the histogram of piece lengths.

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The size of both the
problem and the plan depends on the sequence length, not on the number of pieces.
"""

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many size classes. n classes give about n^2 / 12 three-slot patterns.
_MAX_CLASSES = 512


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences, each holding `slots[length]` pieces of each length."""

    slots: Counter
    repeats: int


def enumerate_full_patterns(size: int) -> np.ndarray:
    """Return all integer partitions of `size` into at most three parts, largest part first and zero-padded."""
    second, third = np.tril_indices(size // 2 + 1)
    first = size - second - third
    return np.column_stack([first, second, third])[first >= second]


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by weighted non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are lengths, so rounding the counts
    adds little error. The inverse of the normal matrix is updated as patterns enter and leave the active set.
    """
    active = np.empty(0, int)
    counts = np.empty(0)
    inverse = np.empty((0, 0))
    rhs = (weights * histogram)[patterns].sum(axis=1)
    for _ in range(8 * len(histogram)):
        fitted = np.bincount(
            patterns[active].ravel(),
            np.repeat(counts, patterns.shape[1]),
            len(histogram),
        )
        gain = rhs - (weights * fitted)[patterns].sum(axis=1)
        gain[active] = 0
        entering = gain.argmax()
        column = weights * np.bincount(patterns[entering], minlength=len(histogram))
        cross_terms = column[patterns[active]].sum(axis=1)
        direction = np.append(inverse @ cross_terms, -1)
        schur_complement = (
            column[patterns[entering]].sum() - cross_terms @ direction[:-1]
        )
        if gain[entering] <= 1e-8 * rhs.max() or schur_complement <= 1e-10:
            break
        inverse = np.pad(inverse, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        active = np.append(active, entering)
        counts = np.append(counts, 0)
        while (
            negative := np.flatnonzero((solution := inverse @ rhs[active]) < 0)
        ).size:
            steps = counts[negative] / (counts[negative] - solution[negative])
            leaving = negative[steps.argmin()]
            inverse -= np.outer(
                inverse[leaving], inverse[leaving] / inverse[leaving, leaving]
            )
            inverse = np.delete(np.delete(inverse, leaving, axis=0), leaving, axis=1)
            active = np.delete(active, leaving)
            counts = np.delete(counts + steps.min() * (solution - counts), leaving)
        counts = solution
    return np.bincount(active, counts, len(patterns))


def _fit_patterns(remaining: np.ndarray, capacity: int) -> list[PackingPattern]:
    """Fit size-class patterns, round their counts, and fill as many as possible, decrementing `remaining` in place."""
    n_classes = min(capacity, _MAX_CLASSES)
    classes = -(-np.arange(capacity + 1) * n_classes // capacity)
    patterns = enumerate_full_patterns(n_classes)
    # Weight errors by length: a leftover long piece may need a whole sequence, while short ones can fill gaps.
    weights = np.linspace(0, 1, n_classes + 1) ** 2
    quotas = np.rint(
        fit_repeats(patterns, np.bincount(classes, remaining), weights)
    ).astype(np.int64)

    def fill_pattern(pattern: np.ndarray) -> Counter | None:
        """Pick the longest remaining piece for each slot, carrying unused space over from earlier slots."""
        slots, slack = Counter(), 0
        for size in pattern[pattern > 0]:
            shortest, longest = np.flatnonzero(classes == size)[[0, -1]]
            lengths = [
                length
                for length in range(shortest, longest + slack + 1)
                if remaining[length] > slots[length]
            ]
            if not lengths:
                return None
            slots[lengths[-1]] += 1
            slack += longest - lengths[-1]
        return slots

    plan = []
    for index in sorted(np.flatnonzero(quotas), key=lambda index: -patterns[index, 0]):
        while quotas[index] and (slots := fill_pattern(patterns[index])):
            repeats = int(
                min(
                    quotas[index],
                    *(remaining[length] // count for length, count in slots.items()),
                )
            )
            remaining[list(slots)] -= repeats * np.array(list(slots.values()))
            quotas[index] -= repeats
            plan.append(PackingPattern(slots, repeats))
    return plan


def _pack_residuals(
    plan: list[PackingPattern], remaining: np.ndarray, capacity: int
) -> list[PackingPattern]:
    """Pack the remaining pieces with best-fit decreasing, batching pieces by length and sequences by pattern."""
    by_slack = defaultdict(list)
    for pattern in plan:
        by_slack[capacity - sum(pattern.slots.elements())].append(pattern)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_pending = int(remaining[length])
        while n_pending:
            slack = min(
                (
                    slack
                    for slack, group in by_slack.items()
                    if group and slack >= length
                ),
                default=capacity,
            )
            slots, repeats = (
                by_slack[slack].pop() if slack < capacity else (Counter(), n_pending)
            )
            n_slots = min(slack // length, n_pending)
            n_filled = min(repeats, n_pending // n_slots)
            by_slack[slack - n_slots * length].append(
                PackingPattern(slots + Counter({length: n_slots}), n_filled)
            )
            if slots and n_filled < repeats:
                by_slack[slack].append(PackingPattern(slots, repeats - n_filled))
            n_pending -= n_slots * n_filled
    return [pattern for group in by_slack.values() for pattern in group]


def plan_packing(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns with exactly `histogram[length]` slots per length. The last index is the sequence capacity."""
    capacity = len(histogram) - 1
    remaining = histogram.copy()
    return _pack_residuals(_fit_patterns(remaining, capacity), remaining, capacity)
