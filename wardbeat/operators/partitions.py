"""Health metrics for topic partitions and their consumer groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    octet_length,
    percentile_approx,
    shiftleft,
    struct,
    unix_micros,
    when,
)

from wardbeat.functions.columns import sum_or_zero
from wardbeat.functions.times import DAY_MS, MINUTE_MS, arrival_ms, window_number
from wardbeat.operators.joins import lookup_join
from wardbeat.operators.sequences import (
    IS_OWN,
    slice_window,
    with_preceding_max,
    with_preceding_sum,
    slice_with_overlap,
)
from wardbeat.operators.validation import parse_envelopes
from wardbeat.schemas import PARTITION_COLUMNS, POSITION_COLUMNS
from wardbeat.settings import IDLE_AFTER_MS
from wardbeat.storage import materialize

GROUP_PARTITION = ("consumer_group", *PARTITION_COLUMNS)

_WORD_BITS = 64
_WORDS_PER_SLICE = 1 << 12


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Summarize each partition's offset range, offset gaps, volume and validator progress.

    Offsets are packed into 64-bit bitmaps before the shuffle. A contiguous run starts at each set bit whose
    preceding bit is unset, and the number of gaps is the number of runs minus one.
    """
    is_processed = col("sole_rule").isNull() | (col("sole_rule") == "plain_json")
    bitmaps = (
        parse_envelopes(messages)
        .groupBy(
            *PARTITION_COLUMNS, window_number("msg_offset", _WORD_BITS).alias("word")
        )
        .agg(
            bit_or(expr(f"shiftleft(1L, int(pmod(msg_offset, {_WORD_BITS})))")).alias(
                "bits"
            ),
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum(octet_length("msg_value")).alias("value_bytes"),
            count_if(is_processed).alias("processed"),
            F.max(when(is_processed, col("msg_offset"))).alias("last_processed_offset"),
        )
    )
    bits = col("bits")
    continues_run = (
        F.lag("last_offset").over(slice_window(PARTITION_COLUMNS, "word")) + 1
    ).eqNullSafe(col("first_offset"))
    run_count = bit_count(
        bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    ) - continues_run.cast("int")
    with_run_counts = slice_with_overlap(
        bitmaps, "word", _WORDS_PER_SLICE, before=1
    ).withColumn("stretches", run_count)
    return (
        with_run_counts.where(IS_OWN)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("stretches") - 1).alias("holes"),
            (
                F.max("last_offset")
                - F.min("first_offset")
                + 1
                - F.sum(bit_count(bits))
            ).alias("missing_offsets"),
            sum_or_zero("value_bytes").alias("value_bytes"),
            F.sum("processed").alias("processed"),
            F.max("last_processed_offset").alias("last_processed_offset"),
        )
    )


def _find_arrival_gaps(arrivals: DataFrame, idle_after_ms: int) -> DataFrame:
    """Find arrival gaps longer than `idle_after_ms` in each partition.

    No such gap fits inside a time bucket of that width, so only each bucket's first and last arrivals are needed.
    """
    buckets = materialize(
        arrivals.groupBy(
            *PARTITION_COLUMNS, window_number("at_ms", idle_after_ms).alias("span")
        ).agg(F.min("at_ms").alias("resumed_ms"), F.max("at_ms").alias("until_ms"))
    )
    closed_gaps = with_preceding_max(
        buckets, PARTITION_COLUMNS, "resumed_ms", DAY_MS, "until_ms", "last_ms"
    )
    closed_gaps = closed_gaps.where(col("resumed_ms") - col("last_ms") > idle_after_ms)
    last_seen = buckets.groupBy(*PARTITION_COLUMNS).agg(
        F.max("until_ms").alias("last_ms")
    )
    last_seen = last_seen.withColumn(
        "quiet_ms", F.max("last_ms").over(Window.partitionBy("topic")) - col("last_ms")
    )
    gaps = closed_gaps.unionByName(
        last_seen.where(col("quiet_ms") > idle_after_ms), allowMissingColumns=True
    )
    return gaps.select(
        *PARTITION_COLUMNS,
        "last_ms",
        (col("last_ms") + idle_after_ms).alias("idle_from_ms"),
        "resumed_ms",
    )


def sample_idle_timestamps(
    messages: DataFrame, max_samples: int, idle_after_ms: int = IDLE_AFTER_MS
) -> list[int]:
    """Return up to `max_samples` times when an idle partition is about to resume, at evenly spaced quantiles."""
    gaps = _find_arrival_gaps(
        messages.select(*PARTITION_COLUMNS, arrival_ms().alias("at_ms")), idle_after_ms
    )
    quantiles = [i / (max_samples + 1) for i in range(1, max_samples + 1)]
    return sorted(
        set(gaps.agg(percentile_approx("resumed_ms", quantiles)).first()[0] or ())
    )


def idle_periods(messages: DataFrame, idle_after_ms: int = IDLE_AFTER_MS) -> DataFrame:
    """Return each partition's idle periods and the number of messages the rest of its topic received during each.

    To avoid a range join, gap boundaries are sorted together with the topic's arrivals, and the running count at
    the start of each gap is subtracted from the count at its end.
    """
    arrivals = messages.select(*PARTITION_COLUMNS, arrival_ms().alias("at_ms"))
    gaps = materialize(_find_arrival_gaps(arrivals, idle_after_ms))

    # Half-millisecond ticks place the boundaries just inside each gap, so they never tie with an arrival.
    max_tick = lit(1 << 62)
    boundaries = array(
        struct((2 * col("idle_from_ms") + 1).alias("tick"), lit(-1).alias("sign")),
        struct(
            coalesce(2 * col("resumed_ms") - 1, max_tick).alias("tick"),
            lit(1).alias("sign"),
        ),
    )
    arrival_counts = arrivals.groupBy("topic", (2 * col("at_ms")).alias("tick")).count()
    timeline = arrival_counts.unionByName(
        gaps.select("*", inline(boundaries)), allowMissingColumns=True
    )
    running_counts = with_preceding_sum(
        timeline, ["topic"], "tick", 2 * MINUTE_MS, "count", "arrived"
    )
    return (
        running_counts.where(col("sign").isNotNull())
        .groupBy(*gaps.columns)
        .agg(F.sum(col("sign") * col("arrived")).alias("other_messages"))
    )


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and partition, even if an earlier one was higher."""
    latest_commit = F.max(struct("committed_ts", "next_offset"))
    return commits.groupBy(*GROUP_PARTITION).agg(
        latest_commit["next_offset"].alias("committed_offset")
    )


def _find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Count offset rewinds per consumer group and partition.

    Commits with the same timestamp are treated as ascending, so a rewind can only occur between timestamps.
    """
    commit_ranges = commits.groupBy(
        *GROUP_PARTITION, unix_micros("committed_ts").alias("at_us")
    ).agg(F.min("next_offset").alias("lowest"), F.max("next_offset").alias("highest"))
    last_commit = struct("at_us", "highest")
    transitions = with_preceding_max(
        commit_ranges, GROUP_PARTITION, "at_us", DAY_MS * 1000, last_commit, "previous"
    )
    return transitions.groupBy(*GROUP_PARTITION).agg(
        count_if(col("lowest") < col("previous.highest")).alias("rewinds")
    )


def group_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag for every partition of the topics it consumes."""
    partition_bounds = messages.groupBy(*PARTITION_COLUMNS).agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        F.max(arrival_ms()).alias("newest_ms"),
    )
    subscriptions = commits.select("consumer_group", "topic").distinct()
    positions = materialize(
        partition_bounds.join(subscriptions, "topic")
        .join(committed_offsets(commits), list(GROUP_PARTITION), "left")
        .join(_find_offset_rewinds(commits), list(GROUP_PARTITION), "left")
    )
    start_offsets = positions.select(
        *GROUP_PARTITION, coalesce("committed_offset", "first_offset").alias("start")
    )
    backlog = (
        lookup_join(
            messages.select(*POSITION_COLUMNS, "broker_ts"),
            start_offsets,
            PARTITION_COLUMNS,
        )
        .where(col("msg_offset") >= col("start"))
        .groupBy(*GROUP_PARTITION)
        .agg(
            count("*").alias("unread_messages"),
            F.min(arrival_ms()).alias("oldest_unread_ms"),
        )
    )
    lag = positions.join(backlog, list(GROUP_PARTITION), "left").select(
        *GROUP_PARTITION,
        "committed_offset",
        "end_offset",
        "unread_messages",
        (col("newest_ms") - col("oldest_unread_ms")).alias("lag_ms"),
        "rewinds",
        (col("committed_offset") < col("first_offset")).alias("expired"),
    )
    return lag.fillna(
        {"unread_messages": 0, "lag_ms": 0, "rewinds": 0, "expired": False}
    )
