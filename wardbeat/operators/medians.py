"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, when

from wardbeat.operators.joins import lookup_join

_BINS_PER_OCTAVE = 64
_OCTAVES_BELOW_ONE = 1100


def _log_bin(value_col: str) -> Column:
    """Return an order-preserving logarithmic bin index, with bins about 1% wide."""
    magnitude = floor((log2(F.abs(value_col)) + _OCTAVES_BELOW_ONE) * _BINS_PER_OCTAVE)
    return (
        when(col(value_col) > 0, magnitude)
        .when(col(value_col) < 0, -magnitude)
        .otherwise(0)
    )


def exact_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of `value_col`, weighted by the `count` column, and the `total` weight per key.

    Spark's built-in `median` collects a group's values in one task. This uses a histogram to find the one or two
    narrow bins containing the median and sorts only those. For an even total, the two middle values are averaged.
    `counts` is scanned twice.
    """
    binned = counts.select(*keys, value_col, "count", _log_bin(value_col).alias("bin"))
    count_below = col("below")
    total = col("total")
    contains_median = (2 * count_below <= total) & (
        2 * (count_below + col("count")) >= total
    )

    by_key = Window.partitionBy(*keys)
    histogram = binned.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))
    ranked_bins = histogram.withColumns(
        {
            "below": F.sum("count").over(by_key.orderBy("bin")) - col("count"),
            "total": F.sum("count").over(by_key),
        }
    )
    candidates = lookup_join(
        binned, ranked_bins.where(contains_median).drop("count"), [*keys, "bin"]
    )

    running_window = (
        Window.partitionBy(*keys, "bin")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    median_rows = candidates.withColumn(
        "below", count_below + F.sum("count").over(running_window) - col("count")
    ).where(contains_median)
    double_value = col(value_col).cast("double")
    return median_rows.groupBy(*keys, "total").agg(
        ((F.min(double_value) + F.max(double_value)) / 2).alias(output_col)
    )
