"""Column functions for individual ECG samples, in mV."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from wardbeat.functions.columns import ColumnOrName, as_column

SPIKE_MV = 2.0


def is_finite(signal: ColumnOrName = "ecg_signal") -> Column:
    """Check whether the signal is finite. False for NaN, which Spark sorts above infinity; null for null input."""
    return F.abs(signal) < float("inf")


def is_spike(
    signal: ColumnOrName = "ecg_signal", threshold: float | Column = SPIKE_MV
) -> Column:
    """Check whether the signal's absolute value is strictly greater than the threshold."""
    return F.abs(signal) > threshold


def is_flat(signal: ColumnOrName = "ecg_signal") -> Column:
    """Check whether the signal is 0 or -0. A plain `= 0` would be pushed down to Parquet, which distinguishes them."""
    return F.abs(signal) == 0


def normalize_negative_zero(signal: ColumnOrName = "ecg_signal") -> Column:
    """Replace -0 with 0. The streaming state store compares keys bitwise and would treat them as distinct."""
    return when(is_flat(signal), F.abs(signal)).otherwise(as_column(signal))
