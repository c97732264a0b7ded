"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from wardbeat.operators.decode import decode_readings
from wardbeat.operators.validation import validate
from wardbeat.plans.catalogue import all_queries
from wardbeat.plans.inputs import room_topics
from wardbeat.schemas import ICU_TOPIC

# Expected shuffle count for each query that runs as a single plan with one lake scan.
LAKE_SHUFFLES = {
    "alert_wire_messages": 1,
    "patient_minute_waveforms": 1,
    "signal_quantiles_approx": 1,
    "baseline_wander_removal": 2,
    "custom_window_function": 2,
    "heartbeat_detection": 2,
    "mains_interference": 2,
    "sampling_completeness": 2,
    "signal_gap_fill": 2,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("operator", [decode_readings, validate])
def test_messages_are_parsed_once_without_python_udfs_or_shuffles(
    spark, datasets, plan_of, operator
):
    plan = plan_of(operator(room_topics(spark, datasets["odd"]).read([ICU_TOPIC])))
    assert f"EqualTo(topic,{ICU_TOPIC})" in plan
    assert plan.count("parseJson") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(("name", "shuffles"), LAKE_SHUFFLES.items())
def test_lake_is_scanned_once_and_shuffled_only_on_composite_keys(
    spark, datasets, plan_of, name, shuffles
):
    plan = plan_of(all_queries()[name](spark, datasets["odd"]))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) <= 5
    shuffle_keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    assert len(shuffle_keys) == shuffles and all("," in key for key in shuffle_keys)
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)
