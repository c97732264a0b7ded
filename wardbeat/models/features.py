"""Model features for ten-second windows, and labels derived from staff reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lower,
    max_by,
    stddev_pop,
    struct,
)

from wardbeat.functions.signals import SPIKE_MV, is_flat
from wardbeat.functions.times import window_start
from wardbeat.settings import ALERT_WINDOW_MS

WINDOW_KEY = ("monitor_id", "start_ms")
POINT_COLUMNS = ("mean_signal", "stddev_signal", "min_signal", "max_signal")
VERDICTS = ("normal", "artifact", "lead_off", "cardiac")

# Signal range of a resting trace, in mV.
_RESTING_LOW, _RESTING_HIGH = 0.45, 1.0

_RATIO_FEATURES = (
    "flat_share",
    "raised_share",
    "lowered_share",
    "high_share",
    "low_share",
)
FEATURES = (*POINT_COLUMNS, "readings", "raised_readings", *_RATIO_FEATURES)


def window_features(readings: DataFrame) -> DataFrame:
    """Compute `FEATURES` per monitor and window, using only the readings within that window."""
    signal = col("ecg_signal").cast("double")
    is_raised = signal > _RESTING_HIGH
    conditions = (
        is_flat(),
        is_raised,
        (signal < _RESTING_LOW) & ~is_flat(),
        signal > SPIKE_MV,
        signal < -SPIKE_MV,
    )
    return readings.groupBy(
        "monitor_id", window_start("event_ms", ALERT_WINDOW_MS).alias("start_ms")
    ).agg(
        avg(signal).alias("mean_signal"),
        stddev_pop(signal).alias("stddev_signal"),
        F.min(signal).alias("min_signal"),
        F.max(signal).alias("max_signal"),
        count("*").alias("readings"),
        count_if(is_raised).alias("raised_readings"),
        *[
            avg(condition.cast("int")).alias(name)
            for name, condition in zip(_RATIO_FEATURES, conditions)
        ],
    )


def window_points(readings: DataFrame, min_readings: int = 3) -> DataFrame:
    """Return the `POINT_COLUMNS` of each window with enough readings for a meaningful standard deviation."""
    return (
        window_features(readings)
        .where(col("readings") >= min_readings)
        .select(*WINDOW_KEY, *POINT_COLUMNS)
    )


def window_labels(reviews: DataFrame) -> DataFrame:
    """Return each window's `label`: its latest review verdict that matches one of `VERDICTS`, ignoring case."""
    verdict = lower("verdict")
    latest = max_by(verdict, struct("reviewed_ts", "review_id"))
    return (
        reviews.where(verdict.isin(*VERDICTS))
        .groupBy("start_ms", "monitor_id")
        .agg(latest.alias("label"))
    )
