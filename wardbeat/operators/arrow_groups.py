"""Helpers for running NumPy or Arrow code per group, for the few steps that SQL can't express.

`applyInPandas` builds a pandas DataFrame for every group, which costs far more than processing a ten-second window.
Instead, Spark shuffles and sorts as usual, and groups are read as zero-copy slices of large Arrow batches.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    """Return the start index of each group in a batch sorted by `keys`, using null-safe comparison."""
    is_boundary = np.zeros(batch.num_rows - 1, dtype=bool)
    for key in keys:
        current = batch[key][1:]
        previous = batch[key][:-1]
        key_changed = pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        )
        is_boundary |= key_changed.to_numpy(zero_copy_only=False)
    return [0, *(np.flatnonzero(is_boundary) + 1).tolist()]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by `keys` so that no group spans batches, and yield each batch with its group slices."""

    def build_batch(chunks: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, list[slice]]:
        batch = pa.concat_batches(chunks)
        return batch, [
            slice(*bounds)
            for bounds in pairwise([*group_starts(batch, keys), batch.num_rows])
        ]

    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last_start = group_starts(batch, keys)[-1]
        if last_start:
            yield build_batch([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield build_batch(pending)
