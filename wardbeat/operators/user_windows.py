"""Apply a user-defined Python function to all readings in each keyed window."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardbeat.functions.signals import SPIKE_MV
from wardbeat.functions.times import window_start
from wardbeat.operators.arrow_groups import register_pickle_by_value, rebatch_by_group

register_pickle_by_value(__name__)

SHAPE_SCHEMA = (
    "monitor_id string, start_ms bigint, end_ms bigint, readings bigint, median_signal double, "
    "line_length double, largest_step double, upward_crossings bigint"
)


@dataclass
class KeyedWindow:
    """All readings for one key in [start_ms, end_ms), as one NumPy array per column, sorted by time, then signal.

    `distinct` holds the deduplicated readings and `copies` their occurrence counts. A function that uses only
    these two needs no extra memory for duplicates, however many there are.
    """

    key: object
    start_ms: int
    end_ms: int
    distinct: Mapping[str, np.ndarray]
    copies: np.ndarray

    @property
    def readings(self) -> Mapping[str, np.ndarray]:
        """All readings, including duplicates."""
        return {
            name: values.repeat(self.copies) for name, values in self.distinct.items()
        }


WindowFunction = Callable[[KeyedWindow], Iterable[Sequence[object]] | None]


def _apply_window_function(
    batches: Iterable[pa.RecordBatch],
    key: str,
    length_ms: int,
    function: WindowFunction,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch, window_slices in rebatch_by_group(batches, ["_start_ms", key]):
        group_keys = (
            batch.select([key, "_start_ms"])
            .take([rows.start for rows in window_slices])
            .to_pydict()
            .values()
        )
        value_batch = batch.drop_columns([key, "_start_ms"])
        arrays = {
            name: value_batch[name].to_numpy(zero_copy_only=False)
            for name in value_batch.schema.names
        }
        counts, results = arrays.pop("_copies"), []
        for rows, key_value, start_ms in zip(window_slices, *group_keys):
            distinct = {name: values[rows] for name, values in arrays.items()}
            window = KeyedWindow(
                key_value, start_ms, start_ms + length_ms, distinct, counts[rows]
            )
            results.extend(function(window) or ())
        if results:
            columns = zip(zip(*results, strict=True), schema.types, strict=True)
            yield pa.record_batch(
                [pa.array(values, arrow_type) for values, arrow_type in columns],
                schema=schema,
            )


def apply_to_windows(
    readings: DataFrame,
    key: str,
    length_ms: int,
    function: WindowFunction,
    schema: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Call `function` once per non-null `key` and epoch-aligned window. Each tuple it returns or yields is one row.

    The function receives event_ms, ecg_signal and `extra_columns`. Duplicates are reduced to counts before the shuffle.
    A window's distinct readings must fit in a task's memory, so prefer built-in aggregates for long windows.
    """
    columns = dict.fromkeys([key, "event_ms", "ecg_signal", *extra_columns])
    sorted_readings = (
        readings.dropna(subset=key)
        .groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_start_ms", window_start("event_ms", length_ms))
        .repartition("_start_ms", key)
        .sortWithinPartitions("_start_ms", key, "event_ms", "ecg_signal")
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    map_batches = partial(
        _apply_window_function,
        key=key,
        length_ms=length_ms,
        function=function,
        schema=arrow_schema,
    )
    return sorted_readings.mapInArrow(map_batches, schema)


def shape_features(window: KeyedWindow) -> Iterator[tuple]:
    """Yield a window's waveform shape features in `SHAPE_SCHEMA`. Windows with a single reading are skipped.

    The difference between duplicate readings is 0, so duplicates affect only the count and the median.
    """
    signal = window.distinct["ecg_signal"].astype(np.float64)
    sort_order = signal.argsort()
    ranks = window.copies[sort_order].cumsum()
    count = int(ranks[-1])
    if count >= 2:
        lower, upper = (
            signal[sort_order[ranks.searchsorted(rank)]]
            for rank in ((count + 1) // 2, count // 2 + 1)
        )
        abs_diffs = np.abs(signal[1:] - signal[:-1])
        is_above = signal > SPIKE_MV
        crossings = np.count_nonzero(is_above[1:] > is_above[:-1])
        features = (
            count,
            (lower + upper) / 2,
            abs_diffs.sum(),
            abs_diffs.max(initial=0),
            crossings,
        )
        yield window.key, window.start_ms, window.end_ms, *features
