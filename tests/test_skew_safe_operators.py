"""Tests that skew-safe operators match a naive implementation regardless of how a hot key is split."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby
from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    rows_of,
)
from tests.support.records import create_df
from wardbeat.operators import assignments, joins, sequences
from wardbeat.operators.components import connected_components
from wardbeat.operators.medians import exact_median
from wardbeat.plans.catalogue import all_queries
from wardbeat.session import default_settings
from wardbeat.streaming.runner import drain_to_table

parametrize_widths = pytest.mark.parametrize("width", [1, 17, 10_000])


@pytest.fixture
def series():
    """Return (position, value) pairs for a hot key and a sparse key, at distinct positions spanning zero."""
    rng = random.Random(2)
    return {
        key: [
            (position, rng.choice([None, 1, 1, 1, 1, 1, -2, 7]))
            for position in sorted(rng.sample(range(-200, 200), size))
        ]
        for key, size in (("busy", 250), ("sparse", 9))
    }


@parametrize_widths
def test_running_max_and_sum_over_preceding_rows(spark, series, width):
    input_df = create_df(
        spark,
        [(key, *row) for key in series for row in series[key]],
        "key string, at bigint, value bigint",
    )
    result_df = sequences.with_preceding_max(
        input_df, ["key"], "at", width, "value", "highest"
    )
    result_df = sequences.with_preceding_sum(
        result_df, ["key"], "at", width, "value", "total"
    )
    expected = []
    for key, rows in series.items():
        for index, row in enumerate(rows):
            preceding_values = [value for _, value in rows[:index] if value is not None]
            expected.append(
                (key, *row, max(preceding_values, default=None), sum(preceding_values))
            )
    assert_same_rows(result_df, expected)


@parametrize_widths
def test_find_runs_splits_on_state_changes_and_gaps(spark, series, width):
    rows = [
        (key, event_ms, value == 1, str(event_ms))
        for key in series
        for event_ms, value in series[key]
    ]
    expected = []
    for (key, state), group in groupby(rows, key=lambda row: (row[0], row[2])):
        runs = []
        for _, event_ms, _, _ in group:
            if not runs or event_ms - runs[-1][-1] > 3:
                runs.append([])
            runs[-1].append(event_ms)
        expected += [
            (key, state, run[0], run[-1], len(run), str(run[0])) for run in runs
        ]
    events_df = create_df(
        spark, rows, "key string, event_ms bigint, state boolean, note string"
    )
    assert_same_rows(
        sequences.find_runs(events_df, "key", "state", 3, ["note"], width), expected
    )


@parametrize_widths
def test_conflicts_among_many_monitors(spark, monkeypatch, width):
    monkeypatch.setattr(assignments, "_WINDOWS_PER_SLICE", width)
    rng = random.Random(8)
    monitors = [f"m{number}" for number in range(9)]
    monitors_by_window = {
        start: sorted(rng.sample(monitors, rng.randrange(10)))
        for start in range(0, 900_000, 10_000)
    }
    windows_by_pair = defaultdict(list)
    for start, active_monitors in monitors_by_window.items():
        for pair in combinations(active_monitors, 2):
            windows_by_pair[pair].append(start)
    rows = [
        ("P1", monitor, str(start + 7))
        for start, active_monitors in monitors_by_window.items()
        for monitor in active_monitors * 2
    ]
    lake_df = create_df(
        spark, rows, "patient_id string, monitor_id string, timestamp_text string"
    )
    expected = [
        ("P1", *pair, len(starts), starts[0], starts[-1])
        for pair, starts in windows_by_pair.items()
    ]
    assert_same_rows(assignments.monitor_conflicts(lake_df), expected)


def test_exact_medians(spark):
    rng = random.Random(4)
    candidate_values = [
        0.0,
        -0.0,
        5e-324,
        -1e300,
        1e300,
        0.7,
        0.7000001,
        0.7000002,
        -0.7,
        1.0,
        2.0,
    ]
    groups = {
        key: [
            (rng.choice(candidate_values), rng.randint(1, 3))
            for _ in range(rng.randint(1, 9))
        ]
        for key in range(200)
    }
    counts_df = create_df(
        spark,
        [(key, *row) for key in groups for row in groups[key]],
        "key int, value double, count bigint",
    )
    medians = {
        row.key: row.middle
        for row in exact_median(counts_df, ["key"], "value", "middle").collect()
    }
    expected = {
        key: median(value for value, count in rows for _ in range(count))
        for key, rows in groups.items()
    }
    assert medians == expected


@pytest.fixture
def crowded_join(spark, monkeypatch):
    """Return a DataFrame skewed by duplicates of one row, and a lookup table treated as too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    rows = [(key, number) for number in range(100) for key in ("a", "b", "d", None)] + [
        ("a", 0)
    ] * 700
    lookup_df = create_df(
        spark, [("a", 1), ("a", 2), ("c", 3), ("d", 4)], "key string, fact int"
    )
    return create_df(spark, rows, "key string, number int").repartition(8), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_is_salted_when_lookup_is_too_large_to_broadcast(crowded_join, how):
    skewed_df, lookup_df = crowded_join
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"(\w+)Join \[(\w+)#", plan)) == {
        ("SortMerge", "key"),
        ("BroadcastHash", "_hash"),
    }


def test_only_hot_keys_are_spread_across_partitions(spark, crowded_join):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        key_partitions_df = joins.lookup_join(*crowded_join, ["key"]).select(
            "key", spark_partition_id()
        )
        partitions_per_key = Counter(key for key, _ in set(rows_of(key_partitions_df)))
    assert partitions_per_key["a"] >= 4 and partitions_per_key["d"] == 1


def test_salted_stream_static_join_matches_batch_join(spark, crowded_join, output):
    skewed_df, lookup_df = crowded_join
    skewed_df.write.parquet(f"{output}/rows")
    stream_df = spark.readStream.schema(skewed_df.schema).parquet(f"{output}/rows")
    assert_same_rows(
        drain_to_table(
            joins.lookup_join(stream_df, lookup_df, ["key"]), output, "joined"
        ),
        skewed_df.join(lookup_df, "key"),
    )


@pytest.mark.parametrize(
    "name", ["lake_backfill_merge", "lake_retention", "alert_context_strips"]
)
def test_queries_match_reference_when_lookup_is_too_large_to_broadcast(
    spark, datasets, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    assert_matches_reference_sql(
        all_queries()[name](spark, datasets["odd"]), datasets["odd"], name
    )


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(6).sample(range(1_000, 1_400), 400)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(10, 60)), (2, 1)]
    roots_df = connected_components(
        create_df(
            spark, [(max(edge), min(edge)) for edge in edges], "node int, parent int"
        )
    )
    expected = [(node, 1_000) for node in range(1_001, 1_400)]
    expected += [(node, 10) for node in (*range(11, 60), 99)] + [(2, 1)]
    assert_same_rows(roots_df, expected)
