"""Conversation formatting for fine-tuning, using only built-in SQL functions.

A template defines a finite-state machine over roles, along with each role's turn format and loss mask.
The machine reads only the roles and runs as a parallel prefix scan: each block of turns is first reduced to a mapping
from entry state to exit state, so no task has to hold every turn of a very long conversation.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count,
    element_at,
    flatten,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

REJECTED = "rejected"


class TurnFormat(NamedTuple):
    """A role's opening and closing markers, and whether the text and closing marker contribute to the loss."""

    opening: str
    closing: str
    text_loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Turn formats and role state machine, where `transitions[state][role]` is the next state.

    The first state listed is the initial state. Any undefined transition leads to the absorbing `REJECTED` state.
    Unknown roles use the `other` format, with the role name and `name_end` before the text.
    Each marker must contain one of the `control_strings`, which are escaped wherever they occur in turn text.
    """

    forms: Mapping[str, TurnFormat]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: Sequence[str]
    control_strings: Sequence[str]
    other: TurnFormat
    name_end: str

    def __post_init__(self) -> None:
        formats = [*self.forms.values(), self.other]
        edges = [
            edge
            for next_states in self.transitions.values()
            for edge in next_states.items()
        ]
        if any(
            role not in self.forms or state not in self.transitions
            for role, state in edges
        ):
            raise ValueError(
                "a transition names a role or a state that the template lacks"
            )
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError("a control string needs two characters, and no backslash")
        for marker in (
            self.name_end,
            *(fmt.opening for fmt in formats),
            *(fmt.closing for fmt in formats),
        ):
            if not any(control in marker for control in self.control_strings):
                raise ValueError(
                    f"a text could forge the marker {marker!r}, which has no control string"
                )

    @property
    def states(self) -> list[str]:
        """All states, starting with the initial state."""
        return [*self.transitions, REJECTED]


INSTRUCTION_TEMPLATE = ChatTemplate(
    forms={
        "system": TurnFormat("[SYS]", "[/SYS]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("<s>", "</s>", text_loss=True),
        "tool": TurnFormat("[TOOL]", "[/TOOL]"),
    },
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    final_states=["answered"],
    control_strings="<s> </s> [SYS] [/SYS] [INST] [/INST] [TOOL] [/TOOL] [ROLE] [SAYS] [/ROLE]".split(),
    other=TurnFormat("[ROLE]", "[/ROLE]"),
    name_end="[SAYS]",
)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double each backslash and insert one after the first character of each control string. Null becomes empty."""
    patterns = [
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in template.control_strings
    ]
    return regexp_replace(
        coalesce(text, lit("")), "|".join([r"\\", *patterns]), r"$0\\"
    )


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


# A state is encoded as one byte, its 1-based index. A transition is a byte string of next states, indexed by state.
def _apply_transition(transition: Column, state: Column) -> Column:
    return transition.substr(F.ascii(state), lit(1))


def _trace_states(transitions: Column, initial_state: Column) -> Column:
    """Return the initial state followed by the state after each transition."""
    return aggregate(
        transitions,
        initial_state,
        lambda acc, x: concat(acc, _apply_transition(x, acc.substr(-1, 1))),
    )


def _state_at(trace_col: str, index: Column) -> Column:
    return col(trace_col).substr(index + 1, lit(1))


def _join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    right_df = right_df.withColumnsRenamed({key: f"other_{key}" for key in keys})
    return left_df.join(
        right_df, [col(key).eqNullSafe(col(f"other_{key}")) for key in keys]
    )


def _encode_states(template: ChatTemplate, states: Sequence[str]) -> Column:
    return lit(bytes(1 + template.states.index(state) for state in states))


def _group_by_conversation(df: DataFrame) -> GroupedData:
    """Group by conv_id in a non-null struct, so results join without another shuffle, even on a null conv_id."""
    return df.withColumn("conversation", struct("conv_id")).groupBy("conversation")


def _build_turn_blocks(
    turns: DataFrame, template: ChatTemplate, block_turns: int
) -> DataFrame:
    """Return one row per conv_id and block, with sorted `steps` of (turn, move), where `move` is the transition."""

    def encode_transition(role: str | None) -> Column:
        next_states = [
            template.transitions.get(state, {}).get(role, REJECTED)
            for state in template.states
        ]
        return _encode_states(template, next_states)

    roles = list(template.forms)
    is_unique_turn = (count("turn") == 1) & (count("role") == 1)
    role_index = when(
        is_unique_turn, F.max(array_position(lit(roles), col("role")))
    ).otherwise(0)
    steps_df = turns.groupBy("conv_id", "turn").agg(
        array(*map(encode_transition, [None, *roles]))[role_index].alias("move")
    )
    block = call_function("div", "turn", lit(block_turns)).alias("block")
    return steps_df.groupBy("conv_id", block).agg(
        sort_array(collect_list(struct("turn", "move"))).alias("steps")
    )


def _scan_blocks(blocks_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per conversation: its sorted `blocks`, a `trace` of block boundary states and a `valid` flag."""
    entry_states = (_encode_states(template, [state]) for state in template.states)
    exit_states = [
        aggregate("steps.move", state, lambda acc, x: _apply_transition(x, acc))
        for state in entry_states
    ]
    block_transitions = sort_array(
        collect_list(struct("block", concat(*exit_states).alias("move")))
    )
    return (
        _group_by_conversation(blocks_df)
        .agg(block_transitions.alias("blocks"))
        .withColumn(
            "trace",
            _trace_states(
                col("blocks.move"), _encode_states(template, template.states[:1])
            ),
        )
        .withColumn(
            "valid",
            contains(
                _encode_states(template, template.final_states),
                col("trace").substr(-1, 1),
            ),
        )
    )


def run_state_machine(
    turns: DataFrame, template: ChatTemplate, block_turns: int = 4096
) -> DataFrame:
    """Return the resulting `state` per conv_id and turn, with `valid` true if the conversation ends in a final state.

    A turn is rejected if its role isn't allowed in the preceding state, or if its turn number is null or duplicated.
    """
    blocks_df = _build_turn_blocks(turns, template, block_turns)
    entry_states_df = (
        _scan_blocks(blocks_df, template)
        .select(
            "conversation.conv_id",
            "valid",
            "trace",
            posexplode("blocks.block").alias("place", "block"),
        )
        .select(
            "conv_id", "block", "valid", _state_at("trace", col("place")).alias("entry")
        )
    )
    state = element_at(
        lit(template.states), F.ascii(_state_at("trace", col("place") + 1))
    )
    return (
        _join_null_safe(blocks_df, entry_states_df, ["conv_id", "block"])
        .withColumn("trace", _trace_states(col("steps.move"), col("entry")))
        .select(
            "conv_id", "valid", "trace", posexplode("steps.turn").alias("place", "turn")
        )
        .select("conv_id", "turn", state.alias("state"), "valid")
    )


def _match_turn_format(
    template: ChatTemplate,
    build_case: Callable[[str, TurnFormat], tuple[Column, Column]],
    default: Column,
) -> Column:
    return coalesce(
        *[when(*build_case(role, fmt)) for role, fmt in template.forms.items()], default
    )


def _turn_segments(
    role: Column, escaped_text: Column, template: ChatTemplate
) -> Column:
    """Build the (text, loss) segments for a turn's opening marker, escaped text and closing marker."""

    def render(fmt: TurnFormat, opening: Column) -> Column:
        parts = (
            (opening, False),
            (escaped_text, fmt.text_loss),
            (lit(fmt.closing), fmt.closing_loss),
        )
        return array(
            [
                struct(text.alias("text"), lit(loss).alias("loss"))
                for text, loss in parts
            ]
        )

    fallback_opening = concat(
        lit(template.other.opening), escape(role, template), lit(template.name_end)
    )
    fallback = render(template.other, fallback_opening)
    return _match_turn_format(
        template,
        lambda name, fmt: (role == name, render(fmt, lit(fmt.opening))),
        fallback,
    )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    block_turns: int = 4096,
) -> DataFrame:
    """Format each turn, returning conv_id, turn, role, state, valid and `segments` of (text, loss).

    No rows are dropped, including duplicates: filter on `valid` to train only on well-formed conversations. Null text
    is treated as empty, a null role as an unnamed unknown role, and rows with a null conv_id as one conversation.
    Empty input returns no rows, and columns other than conv_id, turn, role and text are ignored.
    """
    turns = turns.select(
        "conv_id", "turn", "role", escape(col("text"), template).alias("text")
    )
    validated_df = _join_null_safe(
        turns, run_state_machine(turns, template, block_turns), ["conv_id", "turn"]
    )
    segments = _turn_segments(col("role"), col("text"), template)
    return validated_df.select(
        "conv_id", "turn", "role", "state", "valid", segments.alias("segments")
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    block_turns: int = 4096,
) -> DataFrame:
    """Build one training example per conversation: conv_id, valid, all `segments` and their concatenated `text`.

    Segments and edge cases match `format_turns`. Null turn numbers sort first, and ties are broken by role and text.
    Each text is shuffled once, before its markers are added. An example is a single row, so unlike `format_turns` this
    requires each conversation to fit in one task.
    """
    turns = turns.select(
        "conv_id", "turn", "role", escape(col("text"), template).alias("text")
    )
    conversations_df = _group_by_conversation(turns).agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )
    segments = flatten(
        transform(
            "turns", lambda turn: _turn_segments(turn["role"], turn["text"], template)
        )
    )
    return (
        conversations_df.join(
            _scan_blocks(
                _build_turn_blocks(turns, template, block_turns), template
            ).hint("shuffle_hash"),
            "conversation",
        )
        .select("conversation.conv_id", "valid", segments.alias("segments"))
        .withColumn("text", array_join("segments.text", ""))
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse a rendered conversation back into an array of its original (role, text) turns."""
    formats = [*template.forms.values(), template.other]
    pattern = "(?s)" + "|".join(
        f"{re.escape(fmt.opening)}.*?{re.escape(fmt.closing)}" for fmt in formats
    )

    def parse_turn(rendered: Column) -> Column:
        def strip_markers(fmt: TurnFormat) -> Column:
            return rendered.substr(
                lit(len(fmt.opening) + 1),
                length(rendered) - len(fmt.opening + fmt.closing),
            )

        def build_turn(role: Column, escaped_text: Column) -> Column:
            return struct(role.alias("role"), unescape(escaped_text).alias("text"))

        def build_role_case(role: str, fmt: TurnFormat) -> tuple[Column, Column]:
            return rendered.startswith(fmt.opening) & rendered.endswith(
                fmt.closing
            ), build_turn(lit(role), strip_markers(fmt))

        escaped_role, escaped_text = (
            substring_index(strip_markers(template.other), template.name_end, side)
            for side in (1, -1)
        )
        return _match_turn_format(
            template, build_role_case, build_turn(unescape(escaped_role), escaped_text)
        )

    return transform(regexp_extract_all(text, lit(pattern), 0), parse_turn)


def loss_text(segments: Column) -> Column:
    """Concatenate and unescape the segments that contribute to the loss."""
    return unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )
