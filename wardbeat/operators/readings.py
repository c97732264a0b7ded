"""Filter data lake rows to those usable in downstream calculations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from wardbeat.functions.columns import evaluate_once
from wardbeat.functions.signals import is_finite
from wardbeat.functions.times import parse_time_ms


def with_event_time(df: DataFrame, timestamp_col: str = "timestamp_text") -> DataFrame:
    """Parse the device timestamp into `event_ms`, which is null if parsing fails."""
    return evaluate_once(df, "event_ms", parse_time_ms(timestamp_col))


def filter_timestamped_rows(
    df: DataFrame, *required_cols: str, timestamp_col: str = "timestamp_text"
) -> DataFrame:
    """Add `event_ms` and keep rows with a valid timestamp and no nulls in `required_cols`."""
    for column in required_cols:
        df = df.where(col(column).isNotNull())
    return with_event_time(df, timestamp_col).where(col("event_ms").isNotNull())


def usable_readings(lake: DataFrame, key: str = "monitor_id") -> DataFrame:
    """Return lake rows with a non-null key, a valid timestamp and a finite signal, adding `event_ms`."""
    return filter_timestamped_rows(lake.where(is_finite()), key)


def unusable_reason() -> Column:
    """Return the reason a row is not a usable monitor reading, or null if it is usable. Requires `event_ms`."""
    return (
        when(col("monitor_id").isNull(), "no_monitor")
        .when(col("event_ms").isNull(), "bad_time")
        .when(col("ecg_signal").isNull() | ~is_finite(), "bad_signal")
    )
