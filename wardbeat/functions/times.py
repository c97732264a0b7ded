"""Device timestamp parsing and epoch arithmetic.

All times are epoch milliseconds and independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    octet_length,
    pmod,
    regexp_replace,
    unix_millis,
    when,
)

from wardbeat.functions.columns import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Device timestamps come in two formats: epoch milliseconds, or yyyy-MM-dd HH:mm:ss in UTC.
_EPOCH_PATTERN = r"\A\d++\z"
_MAX_EPOCH_DIGITS = 13
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Format of the window end in object names: yyyy-MM-dd_HH-mm-ss in UTC.
STAMP_PATTERN = r"\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d"


def utc_ms(text: str) -> int:
    """Convert an ISO date or datetime to epoch milliseconds, assuming UTC if no time zone is given."""
    dt = datetime.fromisoformat(text)
    return round(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp() * SECOND_MS)


def parse_time_ms(text: ColumnOrName) -> Column:
    """Parse a device timestamp to epoch milliseconds; null if invalid. No trimming or format inference is done."""
    text = as_column(text)
    datetime_ms = unix_millis(concat(text, lit("Z")).try_cast("timestamp"))
    epoch_ms = when(text.rlike(_EPOCH_PATTERN), text.try_cast("bigint"))
    fits_epoch_length = octet_length(text) <= _MAX_EPOCH_DIGITS
    return when(fits_epoch_length, epoch_ms).when(
        text.rlike(_DATETIME_PATTERN), datetime_ms
    )


def arrival_ms() -> Column:
    """Return the time the broker received the message, in epoch milliseconds."""
    return unix_millis("broker_ts")


def window_start(epoch_ms: ColumnOrName, length_ms: int | Column) -> Column:
    """Return the start of the epoch-aligned window containing `epoch_ms`."""
    epoch_ms = as_column(epoch_ms)
    return epoch_ms - pmod(epoch_ms, lit(length_ms))


def window_end(epoch_ms: ColumnOrName, length_ms: int) -> Column:
    """Return the exclusive end of the epoch-aligned window containing `epoch_ms`."""
    return window_start(epoch_ms, length_ms) + length_ms


def window_number(epoch_ms: ColumnOrName, length_ms: int) -> Column:
    """Return the number of complete windows between the epoch and `epoch_ms`."""
    return call_function("div", window_start(epoch_ms, length_ms), lit(length_ms))


def utc_day(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(window_number(epoch_ms, DAY_MS).cast("int"))


def format_stamp(epoch_ms: ColumnOrName) -> Column:
    """Format epoch milliseconds as the timestamp used in object names."""
    ms_since_midnight = pmod(epoch_ms, lit(DAY_MS))
    time_parts = [
        floor(ms_since_midnight / unit) % 60 for unit in (HOUR_MS, MINUTE_MS, SECOND_MS)
    ]
    time_text = concat_ws(
        "-", *[lpad(part.cast("string"), 2, "0") for part in time_parts]
    )
    return concat(utc_day(epoch_ms).cast("string"), lit("_"), time_text)


def parse_stamp_ms(stamp: ColumnOrName) -> Column:
    """Parse an object name's timestamp to epoch milliseconds; null if invalid."""
    return parse_time_ms(regexp_replace(stamp, r"_(\d\d)-(\d\d)-(\d\d)\z", " $1:$2:$3"))
