"""Approximate distinct counts of patients and patient-minutes per room, using mergeable daily sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from wardbeat.functions.text import has_text
from wardbeat.functions.times import MINUTE_MS, utc_day, window_start
from wardbeat.operators.readings import filter_timestamped_rows

# A HyperLogLog sketch of 2^14 registers has a standard error below 1%.
_SKETCH_BITS = 14


def daily_sketches(lake: DataFrame) -> DataFrame:
    """Compute the exact reading count and HLL sketches of patients and patient-minutes per room and day."""
    readings = filter_timestamped_rows(lake.where(has_text("patient_id")), "room")
    minutes = readings.groupBy(
        "room", "patient_id", window_start("event_ms", MINUTE_MS).alias("minute_ms")
    ).count()
    return minutes.groupBy("room", utc_day("minute_ms").alias("day")).agg(
        F.sum("count").alias("readings"),
        hll_sketch_agg("patient_id", _SKETCH_BITS).alias("patient_sketch"),
        hll_sketch_agg(xxhash64("patient_id", "minute_ms"), _SKETCH_BITS).alias(
            "minute_sketch"
        ),
    )


def weekly_coverage(sketches: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-day estimates for each row of `daily_sketches`."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("room", date_add("day", "age").alias("day"))
        .agg(
            F.max(when(is_current_day, col("readings"))).alias("readings"),
            F.max(when(is_current_day, hll_sketch_estimate("patient_sketch"))).alias(
                "patients"
            ),
            hll_sketch_estimate(hll_union_agg("patient_sketch")).alias("patients_7d"),
            hll_sketch_estimate(hll_union_agg("minute_sketch")).alias(
                "patient_minutes_7d"
            ),
        )
        .dropna(subset="readings")
    )
