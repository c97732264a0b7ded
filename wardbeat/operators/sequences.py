"""Skew-resistant window operations that avoid processing all rows for a key in one task.

`Window.partitionBy(key)` would send a busy monitor's or partition's entire history to a single core. These
operators split each key's sequence into slices, process each slice separately, and exchange minimal data between
slices: overlapping rows, one aggregate, or the two runs at a slice's boundaries. Keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from wardbeat.functions.columns import ColumnOrName
from wardbeat.functions.times import MINUTE_MS, window_number

SLICE = "slice_no"
IS_OWN = "is_own"


def slice_with_overlap(
    df: DataFrame, order_col: str, width: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Slice rows by `order_col`, extending each slice with copies of rows within the `before` and `after` margins.

    A window over (key, `SLICE`) that stays within those margins is exact for rows flagged `IS_OWN`.
    """
    position = col(order_col)
    slice_ids = sequence(
        window_number(position - after, width), window_number(position + before, width)
    )
    return df.withColumn(SLICE, explode(slice_ids)).withColumn(
        IS_OWN, col(SLICE) == window_number(order_col, width)
    )


def slice_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    """Return a window partitioned by slice and `keys`, ordered by `order_col`."""
    return Window.partitionBy(SLICE, *keys).orderBy(order_col)


def _with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    width: int,
    value_col: ColumnOrName,
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Add aggregates over preceding rows in the same slice (`_within`) and over preceding slices (`_carried`)."""
    sliced = df.withColumn(SLICE, window_number(order_col, width))
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = sliced.groupBy(SLICE, *keys).agg(agg_func(value_col).alias("_total"))
    prefix_totals = slice_totals.select(
        SLICE, *keys, agg_func("_total").over(preceding_slices).alias("_carried")
    )
    preceding_rows = slice_window(keys, order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return sliced.withColumn("_within", agg_func(value_col).over(preceding_rows)).join(
        prefix_totals, [SLICE, *keys]
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    width: int,
    value_col: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the max of `value_col` over each key's preceding rows (null for the first row). Scans `df` twice."""
    aggregated = _with_prefix_aggregates(df, keys, order_col, width, value_col, F.max)
    return aggregated.select(
        *df.columns, greatest("_within", "_carried").alias(output_col)
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    width: int,
    value_col: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value_col` over each key's preceding rows (0 for the first row). Scans `df` twice."""
    aggregated = _with_prefix_aggregates(
        df, keys, order_col, width, value_col, F.sum
    ).fillna(0, ["_within", "_carried"])
    return aggregated.select(
        *df.columns, (col("_within") + col("_carried")).alias(output_col)
    )


def find_runs(
    events: DataFrame,
    key: str,
    state_col: str,
    max_gap_ms: int | None = None,
    firsts: Sequence[str] = (),
    width_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Collapse each key's consecutive events with the same state into runs with `first_ms`, `last_ms` and `instants`.

    `events` must have one row per key and `event_ms`. A gap longer than `max_gap_ms` also ends a run. The `firsts`
    columns are taken from each run's first event.
    """

    def merge_adjacent(intervals: DataFrame, can_merge: Column) -> DataFrame:
        window = slice_window([key], "first_ms")
        continues_run = can_merge & (lag(state_col).over(window) == col(state_col))
        if max_gap_ms is not None:
            continues_run &= col("first_ms") - lag("last_ms").over(window) <= max_gap_ms
        flagged = intervals.withColumns(
            {
                "_starts": ~continues_run.eqNullSafe(True),
                "_opens": lag("first_ms").over(window).isNull(),
                "_closes": lead("first_ms").over(window).isNull(),
            }
        )
        run_start = when(col("_starts"), struct("first_ms", *firsts))
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            flagged.withColumn(
                "_run", last(run_start, ignorenulls=True).over(running_window)
            )
            .groupBy(
                SLICE,
                key,
                state_col,
                *[col("_run")[name].alias(name) for name in ("first_ms", *firsts)]
            )
            .agg(
                F.max("last_ms").alias("last_ms"),
                F.sum("instants").alias("instants"),
                F.max("_opens").alias("_opens"),
                F.max("_closes").alias("_closes"),
            )
        )

    time = col("event_ms")
    interval_cols = {
        SLICE: window_number(time, width_ms),
        "first_ms": time,
        "last_ms": time,
        "instants": lit(1),
    }
    slice_runs = merge_adjacent(events.withColumns(interval_cols), can_merge=lit(True))
    # Null the slice number of boundary runs so they merge in one group per key. Interior runs are already complete.
    slice_runs = slice_runs.withColumn(
        SLICE, when(~(col("_opens") | col("_closes")), col(SLICE))
    )
    runs = merge_adjacent(slice_runs, can_merge=col("_opens"))
    return runs.select(key, state_col, "first_ms", "last_ms", "instants", *firsts)
