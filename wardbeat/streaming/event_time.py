"""Watermarks and windows over event_ms.

Spark initializes every watermark to the epoch, so it would drop readings as late if a device clock was reset to
1970 or earlier. The watermark column is therefore shifted exactly 2,000 years ahead of event time. In Spark's
progress reports, 4024-03-07 means 2024-03-07.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_millis, unix_millis, window

from wardbeat.functions.columns import ColumnOrName
from wardbeat.functions.times import DAY_MS

WATERMARK_COLUMN = "clock"

_EVENT_TIME_OFFSET_MS = 730_485 * DAY_MS


def format_duration(ms: int) -> str:
    """Format milliseconds as a duration string for Spark windows and watermarks."""
    return f"{ms} milliseconds"


def with_watermark(readings: DataFrame, lateness_ms: int = 0) -> DataFrame:
    """Add `WATERMARK_COLUMN` with a watermark that lags the maximum event time by `lateness_ms`."""
    shifted = readings.withColumn(
        WATERMARK_COLUMN, timestamp_millis(col("event_ms") + _EVENT_TIME_OFFSET_MS)
    )
    return shifted.withWatermark(WATERMARK_COLUMN, format_duration(lateness_ms))


def to_event_ms(shifted_ts: ColumnOrName) -> Column:
    """Convert a `WATERMARK_COLUMN` value back to event time in epoch milliseconds."""
    return unix_millis(shifted_ts) - _EVENT_TIME_OFFSET_MS


def event_window(length_ms: int, slide_ms: int | None = None) -> Column:
    """Return the `window` grouping column for epoch-aligned windows, tumbling unless `slide_ms` is set."""
    slide_ms = slide_ms or length_ms
    return window(
        WATERMARK_COLUMN,
        format_duration(length_ms),
        format_duration(slide_ms),
        format_duration(_EVENT_TIME_OFFSET_MS % slide_ms),
    )


def with_window_bounds(windows: DataFrame) -> DataFrame:
    """Replace the `window` column with start_ms and end_ms."""
    bounds = {
        "start_ms": to_event_ms("window.start"),
        "end_ms": to_event_ms("window.end"),
    }
    return windows.withColumns(bounds).drop("window")
