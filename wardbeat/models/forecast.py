"""Forecast hourly alert counts from their daily seasonality."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, cos, explode, lit, pmod, sin

from wardbeat.functions.times import HOUR_MS, window_number
from wardbeat.storage import materialize

_HOURS_PER_DAY = 24
_HARMONICS = _HOURS_PER_DAY // 2 + 1


def _daily_profile(history: DataFrame, half_life_days: float) -> np.ndarray:
    """Estimate the expected count for each hour of the day from sparse historical (`hour`, `count`) rows.

    Alerts are bursty, so plain hourly means are noisy. Each daily harmonic is therefore shrunk according to the
    fraction of its power explained by day-to-day variance. The aggregation runs in Spark, and only the moments of
    the harmonics are collected to the driver.
    """
    day = window_number("hour", _HOURS_PER_DAY).alias("day")
    first_day, last_day = history.agg(F.min(day), F.max(day)).first()
    if last_day is None:
        return np.zeros(_HOURS_PER_DAY)
    decay = 0.5 ** (1 / half_life_days)
    num_days = last_day - first_day + 1
    weight_sum, squared_weight_sum = (
        (1 - rate**num_days) / (1 - rate) for rate in (decay, decay**2)
    )

    angle = (
        -2
        * math.pi
        * col("harmonic")
        * pmod("hour", lit(_HOURS_PER_DAY))
        / _HOURS_PER_DAY
    )
    daily_spectra = history.withColumn(
        "harmonic", explode(lit(list(range(_HARMONICS))))
    ).groupBy("harmonic", day)
    daily_spectra = daily_spectra.agg(
        *[
            F.sum(col("count") * basis(angle)).alias(name)
            for name, basis in (("x", cos), ("y", sin))
        ]
    )
    x = col("x")
    y = col("y")
    weight = F.pow(lit(decay), last_day - col("day")) / weight_sum
    moments = daily_spectra.groupBy("harmonic").agg(
        *[F.sum(weight * value) for value in (x, y, x * x + y * y)]
    )
    _, real, imaginary, mean_square = np.array(sorted(moments.collect())).T

    mean = real + 1j * imaginary
    power = np.abs(mean) ** 2
    noise = (
        (mean_square - power) / (weight_sum**2 / squared_weight_sum - 1)
        if num_days > 1
        else power
    )
    # Subtract twice the noise because, with twelve harmonics, some will look significant by chance.
    shrinkage_factor = np.clip(1 - 2 * noise / np.maximum(power, 1e-12), 0, 1)
    shrinkage_factor[0] = 1
    return np.fft.irfft(mean * shrinkage_factor, n=_HOURS_PER_DAY).clip(min=0)


def forecast_load(
    alerts: DataFrame, cut_ms: int, hours_ahead: int = 168, half_life_days: float = 56
) -> DataFrame:
    """Return forecast and actual alert counts for each hour from the cutoff on, fitting only on earlier data.

    Uses every day from the first alert to the last before the cutoff, with weights that halve every `half_life_days`.
    """
    hour = col("hour")
    counts = materialize(
        alerts.groupBy(
            (window_number("start_ms", HOUR_MS) - cut_ms // HOUR_MS).alias("hour")
        ).count()
    )
    profile = _daily_profile(counts.where(hour < 0), half_life_days)
    return (
        alerts.sparkSession.range(hours_ahead)
        .toDF("hour")
        .join(counts, "hour", "left")
        .select(
            ((hour + cut_ms // HOUR_MS) * HOUR_MS).alias("hour_ms"),
            coalesce("count", lit(0)).alias("actual"),
            lit(profile.tolist())[hour % _HOURS_PER_DAY].alias("forecast"),
        )
    )
