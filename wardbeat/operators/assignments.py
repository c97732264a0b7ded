"""Derive room, monitor and patient assignments from readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardbeat.functions.text import ascii_upper, normalize_id, has_text
from wardbeat.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    window_number,
    window_start,
)
from wardbeat.operators.components import connected_components
from wardbeat.operators.joins import lookup_join
from wardbeat.operators.readings import filter_timestamped_rows
from wardbeat.operators.sequences import (
    SLICE,
    find_runs,
    slice_window,
    with_preceding_max,
)
from wardbeat.settings import ALERT_WINDOW_MS
from wardbeat.storage import materialize

_WINDOWS_PER_SLICE = 1 << 12
_MONITORS_PER_SALT = 64


def _filter_identified_rows(lake: DataFrame) -> DataFrame:
    return lake.where(has_text("monitor_id") & has_text("patient_id"))


def hourly_room_census(lake: DataFrame) -> DataFrame:
    """Count readings, patients and monitors per room and hour, with the peak minute. Ignores ASCII case and padding."""
    id_columns = ("room", "patient_id", "monitor_id")
    minute_counts = (
        filter_timestamped_rows(lake, "room")
        .groupBy(*id_columns, window_start("event_ms", MINUTE_MS).alias("minute_ms"))
        .count()
    )
    minute_counts = minute_counts.withColumns(
        {
            "hour_ms": window_start("minute_ms", HOUR_MS),
            **{name: normalize_id(name) for name in id_columns},
        }
    )

    hour_key = ["room", "hour_ms"]
    distinct_ids = (
        minute_counts.dropna(subset="room")
        .groupingSets(
            [
                [*hour_key, "patient_id"],
                [*hour_key, "monitor_id"],
                [*hour_key, "minute_ms", "patient_id"],
            ],
            *[*hour_key, "minute_ms", "patient_id", "monitor_id"],
        )
        .agg(F.sum("count").alias("readings"))
    )
    # One row per minute, plus an hourly rollup row with a null minute.
    period_counts = distinct_ids.groupBy(*hour_key, "minute_ms").agg(
        F.sum("readings").alias("readings"),
        count("patient_id").alias("patients"),
        count("monitor_id").alias("monitors"),
    )
    minute = col("minute_ms")
    peak = F.max(
        when(minute.isNotNull(), struct("patients", (-minute).alias("earliness")))
    )
    return period_counts.groupBy(*hour_key).agg(
        F.sum(when(minute.isNotNull(), col("readings"))).alias("readings"),
        F.max("patients").alias("patients"),
        F.max("monitors").alias("monitors"),
        peak["patients"].alias("peak_patients"),
        (-peak["earliness"]).alias("peak_minute_ms"),
    )


def assignment_history(lake: DataFrame) -> DataFrame:
    """Build each monitor's patient assignment history (SCD Type 2). Each period is valid until the next starts."""
    observations = (
        filter_timestamped_rows(_filter_identified_rows(lake))
        .groupBy("event_ms", "monitor_id")
        .agg(F.min(ascii_upper("patient_id")).alias("patient_id"))
    )
    # The preceding max over negated timestamps gives the start of the next period.
    periods = materialize(
        find_runs(observations, "monitor_id", "patient_id")
    ).withColumn("negated_ms", -col("first_ms"))
    return with_preceding_max(
        periods, ["monitor_id"], "negated_ms", DAY_MS, "negated_ms", "next_negated_ms"
    ).select(
        "monitor_id",
        col("first_ms").alias("valid_from_ms"),
        (-col("next_negated_ms")).alias("valid_to_ms"),
        "patient_id",
        col("last_ms").alias("last_seen_ms"),
        "instants",
    )


def _reporting_runs(lake: DataFrame, window_ms: int) -> DataFrame:
    """Return the `first` and `last` window number of each run of consecutive windows per patient and monitor."""
    id_columns = ["patient_id", "monitor_id"]
    window_no = window_number("event_ms", window_ms).alias("window_no")
    active_windows = (
        filter_timestamped_rows(_filter_identified_rows(lake))
        .select(*id_columns, window_no)
        .distinct()
    )
    run_id = col("window_no") - row_number().over(slice_window(id_columns, "window_no"))
    return (
        active_windows.withColumn(SLICE, window_number("window_no", _WINDOWS_PER_SLICE))
        .withColumn("run", run_id)
        .groupBy(SLICE, *id_columns, "run")
        .agg(F.min("window_no").alias("first"), F.max("window_no").alias("last"))
        .select(*id_columns, "first", "last")
    )


def monitor_conflicts(lake: DataFrame, window_ms: int = ALERT_WINDOW_MS) -> DataFrame:
    """Find monitor pairs that reported the same patient in the same window, with their window count and time range.

    Joins runs rather than pairing monitors in every window. Two runs overlap if and only if one starts within the
    other, so they match once, on that start window, however long the overlap lasts. To handle skew from a placeholder
    patient ID on many monitors, the join key is salted by monitor and each run start is replicated to every salt.
    """
    runs = materialize(_reporting_runs(lake, window_ms))
    salt_counts = runs.groupBy("patient_id").agg(
        ceil(count_distinct("monitor_id") / _MONITORS_PER_SALT).alias("salts")
    )
    runs = lookup_join(
        runs, salt_counts.where(col("salts") > 1), ["patient_id"], "left"
    ).fillna({"salts": 1})
    run = struct("first", "monitor_id", "last")
    join_keys = ["window_no", "patient_id", "salt"]
    monitor_salt = pmod(xxhash64("monitor_id"), col("salts"))
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    run_windows = runs.select(
        explode(sequence("first", "last")), "patient_id", monitor_salt, run
    ).toDF(*join_keys, "older")
    run_starts = runs.select("first", "patient_id", all_salts, run).toDF(
        *join_keys, "newer"
    )
    overlaps = run_windows.join(run_starts, join_keys).where(
        col("older") < col("newer")
    )

    monitor_columns = ("older.monitor_id", "newer.monitor_id")
    monitor_pair = least(*monitor_columns).alias("monitor_a"), greatest(
        *monitor_columns
    ).alias("monitor_b")
    overlap_start = col("window_no")
    overlap_end = least("older.last", "newer.last")
    return overlaps.groupBy("patient_id", *monitor_pair).agg(
        F.sum(overlap_end - overlap_start + 1).alias("windows"),
        (F.min(overlap_start) * window_ms).alias("first_start_ms"),
        (F.max(overlap_end) * window_ms).alias("last_start_ms"),
    )


def group_linked_patients(lake: DataFrame) -> DataFrame:
    """Group patients into connected components via shared monitors, using the minimum patient ID as `group_id`."""
    links = materialize(
        _filter_identified_rows(lake).select("patient_id", "monitor_id").distinct()
    )
    # Linking a monitor's patients to its minimum patient ID yields the same components as linking every pair.
    monitor_parents = links.groupBy("monitor_id").agg(
        F.min("patient_id").alias("parent")
    )
    links_with_parent = lookup_join(links, monitor_parents, ["monitor_id"])
    edges = links_with_parent.select(col("patient_id").alias("node"), "parent").where(
        col("node") != col("parent")
    )
    roots = connected_components(edges).toDF("patient_id", "root")

    # Attribute each monitor to its minimum patient ID so that it is counted only once.
    attributed_monitors = monitor_parents.select(
        col("parent").alias("patient_id"), lit(1).alias("monitors")
    )
    monitor_counts = attributed_monitors.union(links.select("patient_id", lit(0)))
    patients = monitor_counts.groupBy("patient_id").agg(
        F.sum("monitors").alias("monitors")
    )
    members = patients.join(roots, "patient_id", "left").withColumn(
        "group_id", coalesce("root", "patient_id")
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_patients"), F.sum("monitors").alias("group_monitors")
    )
    return lookup_join(members, group_sizes, ["group_id"]).select(
        "patient_id", "group_id", "group_patients", "group_monitors"
    )
