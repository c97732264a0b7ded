"""Completeness and data quality checks for readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    lag,
    lit,
    percentile,
    struct,
    when,
)

from wardbeat.functions.columns import sum_or_zero
from wardbeat.functions.signals import is_finite, is_spike
from wardbeat.functions.text import has_text
from wardbeat.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    utc_ms,
    window_number,
    window_start,
)
from wardbeat.operators.joins import lookup_join
from wardbeat.operators.readings import with_event_time
from wardbeat.schemas import ICU_TOPIC, LAKE_COLUMNS, ROOM_TOPIC_SUFFIX
from wardbeat.storage import materialize
from wardbeat.task_sizes import small_tasks, estimate_task_count

KNOWN_ROOMS = ("ICU", "ICC")

# No monitor was in service before this date, so an earlier timestamp indicates a clock reset.
MIN_VALID_EVENT_MS = utc_ms("2020-01-01")


def quality_profile(lake: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check, and the duplicate rows, per monitor."""
    violations = {
        "no_patient": ~has_text("patient_id"),
        "unknown_room": ~col("room").isin(*KNOWN_ROOMS).eqNullSafe(True),
        "bad_time": col("event_ms").isNull(),
        "reset_clock": col("event_ms") < MIN_VALID_EVENT_MS,
        "bad_signal": ~is_finite().eqNullSafe(True),
        "no_lead": ~has_text("lead"),
        "bad_rate": ~(col("sampling_rate") > 0).eqNullSafe(True),
    }
    distinct_rows = with_event_time(lake.groupBy(*LAKE_COLUMNS).count())
    profile = distinct_rows.groupBy("monitor_id").agg(
        F.sum("count").alias("readings"),
        *[
            sum_or_zero(when(condition, col("count"))).alias(name)
            for name, condition in violations.items()
        ],
        F.sum(col("count") - 1).alias("repeated_rows"),
    )
    # Nearly all rows are distinct, so a task's hash table is as large as its input.
    with small_tasks(lake.sparkSession, estimate_task_count(lake)):
        return materialize(profile)


def sampling_report(readings: DataFrame) -> DataFrame:
    """Report completeness against the declared sampling rate, and the gaps between samples, per monitor and hour.

    One pass aggregates each hour to its distinct timestamps (at most 3.6 million) and a count per declared rate. The
    gaps within an hour have fewer than 2,700 distinct values, so their exact median needs little memory.
    """
    keys = ["hour_ms", "monitor_id"]
    time = col("event_ms")
    rate = col("sampling_rate")
    counts = (
        readings.withColumn("hour_ms", window_start(time, HOUR_MS))
        .groupingSets(
            [[*keys, "event_ms"], [*keys, "sampling_rate"]],
            *keys,
            "event_ms",
            "sampling_rate",
        )
        .count()
    )
    previous = col("previous_ms")
    is_new_second = time.isNotNull() & ~window_number(time, SECOND_MS).eqNullSafe(
        window_number(previous, SECOND_MS)
    )
    gaps = (
        counts.withColumn(
            "previous_ms", lag(time).over(Window.partitionBy(*keys).orderBy(time))
        )
        .groupBy(*keys, rate, (time - previous).alias("gap_ms"))
        .agg(
            count(time).alias("instants"),
            count_if(is_new_second).alias("seconds"),
            F.sum("count").alias("rows"),
        )
    )
    samples = F.sum("instants")
    seconds = F.sum("seconds")
    declared_rate = F.max(when(rate > 0, struct("rows", rate)))["sampling_rate"]
    return gaps.groupBy("monitor_id", "hour_ms").agg(
        samples.alias("samples"),
        seconds.alias("active_seconds"),
        declared_rate.alias("declared_rate"),
        (samples / (declared_rate * seconds)).alias("completeness"),
        percentile("gap_ms", 0.5, col("instants")).alias("median_gap_ms"),
        F.max("gap_ms").alias("longest_gap_ms"),
    )


def reconcile(topic_readings: DataFrame, lake_readings: DataFrame) -> DataFrame:
    """Compare distinct readings between the topics and the lake, for each monitor and minute present in the topics.

    A minute after the lake's latest reading is 'pending'; others are 'complete', 'absent' or 'partial'.
    """
    join_keys = ["minute_ms", "monitor_id"]
    reading_keys = [
        window_start("event_ms", MINUTE_MS).alias("minute_ms"),
        "monitor_id",
        "event_ms",
        "ecg_signal",
    ]
    source = materialize(topic_readings.select(*reading_keys, lit(True).alias("sent")))
    # The topics retain a day of data and the lake retains years, so filter the lake to matching minutes first.
    target = lake_readings.select(*reading_keys, lit(False).alias("sent"))
    target = lookup_join(
        target, source.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    readings = (
        source.unionByName(target)
        .groupBy(*join_keys, "event_ms", "ecg_signal")
        .agg(bool_or("sent").alias("on_topic"), bool_or(~col("sent")).alias("in_lake"))
    )
    minute_counts = readings.groupBy("monitor_id", "minute_ms").agg(
        count_if("on_topic").alias("topic_readings"),
        count_if("in_lake").alias("lake_readings"),
        count_if(~col("in_lake")).alias("missing_in_lake"),
        count_if(~col("on_topic")).alias("only_in_lake"),
    )
    is_due = (
        col("minute_ms") <= lake_readings.agg(F.max("event_ms")).scalar()
    ).eqNullSafe(True)
    status = (
        when(~is_due, "pending")
        .when(col("missing_in_lake") == 0, "complete")
        .when(col("lake_readings") == 0, "absent")
        .otherwise("partial")
    )
    return minute_counts.withColumn("status", status)


def routing_audit(readings: DataFrame, watched_topic: str = ICU_TOPIC) -> DataFrame:
    """Flag misrouting and count readings, patients and spikes for each topic and payload room."""
    patient_counts = readings.groupBy("topic", "room", "patient_id").agg(
        count("*").alias("readings"), count_if(is_spike()).alias("spikes")
    )
    expected_topic = concat("room", lit(ROOM_TOPIC_SUFFIX))
    return patient_counts.groupBy("topic", "room").agg(
        expected_topic.alias("expected_topic"),
        (expected_topic != col("topic")).alias("misrouted"),
        (col("topic") == watched_topic).alias("watched"),
        F.sum("readings").alias("readings"),
        count("*").alias("patients"),
        F.sum("spikes").alias("spike_readings"),
    )
