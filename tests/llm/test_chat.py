"""Tests for chat formatting. All conversations are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, collect_list, flatten, sort_array, struct

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support.comparing import assert_same_rows
from wardbeat.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    TurnFormat,
    format_conversations,
    format_turns,
    loss_text,
    parse_turns,
    run_state_machine,
)
from wardbeat.llm.tables import CORPUS_SCHEMAS

TURNS_SCHEMA = CORPUS_SCHEMAS["conversations"]

# Markers share control strings, and the state depends on more than the last role: up to two answers are allowed.
TWO_ANSWER_TEMPLATE = ChatTemplate(
    forms={
        "user": TurnFormat("<|start|>user\n", "<|end|>\n"),
        "assistant": TurnFormat(
            "<|start|>assistant\n", "<|end|>\n", text_loss=True, closing_loss=True
        ),
    },
    transitions={
        "new": {"user": "zero"},
        "zero": {"user": "zero", "assistant": "one"},
        "two": {"user": "two"},
    }
    | {"one": {"user": "one", "assistant": "two"}},
    final_states=["one", "two"],
    control_strings=["<|start|>", "<|end|>", "<|other|>", "<|says|>"],
    other=TurnFormat("<|other|>", "<|end|>\n"),
    name_end="<|says|>",
)


def test_formats_conversation_with_markers_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "Use </s>."),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "C:\\ [INST]?"),
    ]
    example = format_conversations(create_df(spark, rows, TURNS_SCHEMA)).first()
    assert (
        example.valid
        and example.text
        == r"[SYS]Be brief.[/SYS][INST]C:\\ [\INST]?[/INST]<s>Use <\/s>.</s>"
    )
    assert [segment.text for segment in example.segments if segment.loss] == [
        r"Use <\/s>."
    ]


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, TWO_ANSWER_TEMPLATE])
def test_block_scan_matches_sequential_state_machine(spark, template):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in [None, *range(200)]:
        state, states = next(iter(template.transitions)), {}
        for turn in sorted(rng.sample(range(-20, 40), rng.randint(1, 25))):
            allowed_roles = list(template.transitions.get(state, ["user"]))
            role = rng.choice(
                allowed_roles
                if rng.random() < 0.97
                else [*template.forms, "narrator", None]
            )
            state = states[turn] = template.transitions.get(state, {}).get(
                role, "rejected"
            )
            rows.append((conv_id, turn, role, ""))
        expected += [
            (conv_id, turn, next_state, state in template.final_states)
            for turn, next_state in states.items()
        ]
    assert 0.1 < sum(row[3] for row in expected) / len(expected) < 0.9
    assert_same_rows(
        run_state_machine(
            create_df(spark, rows, TURNS_SCHEMA), template, block_turns=4
        ),
        expected,
    )


@pytest.mark.parametrize(
    "template, closing",
    [(INSTRUCTION_TEMPLATE, ""), (TWO_ANSWER_TEMPLATE, "<|end|>\n")],
)
def test_texts_containing_markers_round_trip(spark, template, closing):
    rng = random.Random(0)
    fragments = [*template.control_strings, *"\\\\<[/|s>]\n $1é🫠", "INST]", "user\n"]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, conv in enumerate(conversations)
        for turn, message in enumerate(conv)
    ]
    examples = format_conversations(create_df(spark, rows, TURNS_SCHEMA), template)
    parsed = examples.select(
        "conv_id", parse_turns(col("text"), template), loss_text(col("segments"))
    ).collect()
    assert len(parsed) == len(conversations)
    for conv_id, turns, target_text in parsed:
        assert list(map(tuple, turns)) == conversations[conv_id]
        assert target_text == "".join(
            text + closing
            for role, text in conversations[conv_id]
            if role == "assistant"
        )


def test_formats_all_edge_case_rows_and_flags_invalid_conversations(spark):
    conversations = {
        1: [
            (turn, ["user", "assistant"][turn % 2], text)
            for turn, text in enumerate([*EDGE_CASE_TEXTS, "bye"])
        ],
        2: [(0, "user", "a"), (1, "assistant", "b"), (1, "assistant", "b")],
        3: [(None, "user", "first"), (0, "assistant", "b")],
        4: [(0, None, "who?"), (0, "user", "a"), (0, "user", "b")],
        None: [(-(2**63), "user", "a"), (2**63 - 1, "assistant", None)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, conv in conversations.items()
        for turn in reversed(conv)
    ]
    turns = with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    examples = format_conversations(turns)
    actual = {
        row[0]: row[1:]
        for row in examples.select(
            "conv_id", "valid", parse_turns(col("text"))
        ).collect()
    }
    assert actual == {
        conv_id: (
            conv_id in (1, None),
            [(role or "", text or "") for _, role, text in conv],
        )
        for conv_id, conv in conversations.items()
    }
    ordered_segments = flatten(
        sort_array(collect_list(struct("turn", "role", "segments")))["segments"]
    )
    aggregated = (
        format_turns(turns).groupBy("conv_id", "valid").agg(ordered_segments).collect()
    )
    assert {row[0]: row[1:] for row in aggregated} == {
        row[0]: row[1:] for row in examples.drop("text").collect()
    }


@pytest.mark.parametrize("formatter", [format_turns, format_conversations])
def test_empty_input_returns_no_rows(spark, formatter):
    assert formatter(create_df(spark, [], TURNS_SCHEMA)).collect() == []


@pytest.mark.parametrize("formatter", [format_turns, format_conversations])
def test_plan_has_no_python_udfs_or_cartesian_products(spark, capsys, formatter):
    formatter(
        spark.range(9).selectExpr(
            "id conv_id", "id turn", "'user' role", "'hello' text"
        )
    ).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "Cartesian")
    )


def test_format_conversations_shuffles_roles_three_times_and_texts_once(spark, capsys):
    format_conversations(
        create_df(spark, [(1, 0, "user", "a"), (2, 0, "user", "b")], TURNS_SCHEMA)
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 4


@pytest.mark.parametrize(
    "change",
    [
        {"name_end": ":"},
        {"control_strings": ["<"]},
        {"transitions": {"start": {"user": "nowhere"}}},
    ],
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)
