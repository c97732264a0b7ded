"""Signal baseline and dispersion statistics per monitor or patient."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from wardbeat.functions.times import utc_day
from wardbeat.operators.joins import attach, lookup_join, size_in_bytes
from wardbeat.operators.medians import exact_median
from wardbeat.storage import IterationCheckpoint, materialize

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def _value_counts(readings: DataFrame) -> DataFrame:
    """Count readings per monitor and signal value. An ADC has few levels, so the result is far smaller than the lake."""
    counts = readings.groupBy("monitor_id", "ecg_signal").count()
    return materialize(counts).select(
        "monitor_id", col("ecg_signal").cast("double").alias("value"), "count"
    )


def daily_percentiles(readings: DataFrame) -> DataFrame:
    """Approximate the 1st, 50th and 99th percentiles per patient and day, using sketches merged across tasks."""
    percentiles = percentile_approx(
        "ecg_signal", [0.01, 0.5, 0.99], _PERCENTILE_ACCURACY
    )
    return readings.groupBy("patient_id", utc_day("event_ms").alias("day")).agg(
        F.count("*").alias("readings"),
        *[
            percentiles[index].alias(name)
            for index, name in enumerate(("p01", "p50", "p99"))
        ],
    )


def monitor_baselines(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute each monitor's exact median and median absolute deviation (MAD).

    Monitors with fewer than `min_readings` readings or a MAD of zero are excluded.
    """
    counts = _value_counts(readings)
    medians = exact_median(counts, ["monitor_id"], "value", "baseline").where(
        col("total") >= min_readings
    )
    deviations = lookup_join(counts, medians.drop("total"), ["monitor_id"])
    deviations = deviations.withColumn(
        "distance", F.abs(col("value") - col("baseline"))
    )
    median_deviations = exact_median(
        deviations, ["monitor_id", "baseline"], "distance", "spread"
    )
    return median_deviations.where(col("spread") > 0).drop("total")


def _moment_aggregates(origin: Column) -> list[Column]:
    """Build count, min, max, mean and standard deviation aggregates over frequency-weighted values.

    Values are shifted by a nearby `origin` before squaring to preserve numerical precision.
    """
    value, count = col("value"), col("count")
    n = F.sum(count)
    low = F.min(value)
    high = F.max(value)
    sum_squares = (
        F.sum(count * (value - origin) * (value - origin))
        - F.sum(count * (value - origin)) ** 2 / n
    )
    stddev = when(low < high, sqrt(greatest(sum_squares, lit(0)) / (n - 1))).when(
        n > 1, 0.0
    )
    mean = when(low < high, F.sum(count * value) / n).otherwise(low)
    return [
        n.alias("kept"),
        low.alias("low"),
        high.alias("high"),
        mean.alias("level"),
        stddev.alias("noise"),
    ]


def noise_floor(
    readings: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each monitor's mean and standard deviation after removing outliers by iterative sigma clipping.

    The retained values always form a single range, so the iteration state needs only one row per monitor.
    """

    def is_outlier(value_col: str) -> Column:
        return (
            F.abs(col(value_col) - col("level")) > num_stddevs * col("noise")
        ).eqNullSafe(True)

    counts = _value_counts(readings)
    state = counts.groupBy("monitor_id").agg(
        F.sum("count").alias("readings"), *_moment_aggregates(origin=lit(0.0))
    )
    checkpoint = IterationCheckpoint()
    state = checkpoint.advance(state.withColumn("rounds", lit(0)))
    state_bytes = size_in_bytes(state)
    has_outliers = is_outlier("low") | is_outlier("high")
    nearest_to_zero = greatest("low", least("high", lit(0.0)))
    for _ in range(max_iterations):
        unconverged = state.where(has_outliers).withColumn("rounds", col("rounds") + 1)
        if unconverged.isEmpty():
            break
        inliers = attach(counts, unconverged, ["monitor_id"], "inner", state_bytes)
        inliers = inliers.where(
            col("value").between(col("low"), col("high")) & ~is_outlier("value")
        )
        clipped = inliers.groupBy("monitor_id", "readings", "rounds").agg(
            *_moment_aggregates(origin=nearest_to_zero)
        )
        state = checkpoint.advance(
            state.where(~has_outliers).unionByName(clipped).hint("rebalance")
        )
    return state.select("monitor_id", "readings", "kept", "rounds", "level", "noise")
