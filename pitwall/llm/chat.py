"""Format conversations for training, with a loss flag on every segment.

A declarative template defines each role's markers, whether its turns contribute to the loss, and the allowed role
order as a finite-state machine. A typical conversation is shuffled once and run through the state machine. A long one
is indexed using range partitioning and split into parts with a fixed number of turns, regardless of its turn numbers.
Each part computes its end state for every possible start state, and these small transition tables are composed in a
tree reduction. As a result, no task holds more than one part's worth of a conversation or of its transition tables.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import join_sparse, join_null_safe, stored, text_or_empty
from pitwall.llm.expressions import bind_once, array_or_empty, prefix_sums
from pitwall.operators.ordered import with_positions

# Within a text, ESCAPE_CHAR itself is escaped as "&;" and the n-th control string as "&n;".
ESCAPE_CHAR = "&"

REJECTED_STATE = "rejected"
TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class TurnFormat:
    """Markers around a role's text. ``loss`` adds the text to the loss mask; ``closing_loss`` adds its end marker."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False

    def segments(self, text: Column) -> Column:
        """Return the segments for the opening marker, the already escaped text and the closing marker."""
        return F.array(
            _make_segment(self.opening),
            _make_segment(text, self.loss),
            _make_segment(self.closing, self.closing_loss),
        )


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and turn order. ``transitions[state][role]`` is the next state, and the first key is the initial state.

    A role missing from ``formats`` has its name wrapped in the first two ``other_role`` markers, and its turns are
    excluded from the loss.
    """

    begin: str
    formats: Mapping[str, TurnFormat]
    other_role: tuple[str, str, str]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]

    def __post_init__(self) -> None:
        target_states = {
            state for targets in self.transitions.values() for state in targets.values()
        }
        if (
            REJECTED_STATE in self.transitions
            or not target_states.union(self.final_states) <= self.transitions.keys()
        ):
            raise ValueError(
                f"Every state needs an entry in the transitions, and none may be called {REJECTED_STATE!r}."
            )
        for marker, other in product(self.control_strings, repeat=2):
            overlaps = (
                any(other.startswith(marker[i:]) for i in range(1, len(marker)))
                or marker != other
                and marker in other
            )
            if overlaps or re.search(f"[{ESCAPE_CHAR};]|^[0-9]*$", marker):
                raise ValueError(
                    f"The marker {marker!r} could not be told from another marker or from an escape."
                )

    @property
    def control_strings(self) -> list[str]:
        markers = [
            marker
            for fmt in self.formats.values()
            for marker in (fmt.opening, fmt.closing)
        ]
        return list(dict.fromkeys([self.begin, *markers, *self.other_role]))

    @property
    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (ESCAPE_CHAR, f"{ESCAPE_CHAR};"),
            *(
                (marker, f"{ESCAPE_CHAR}{i};")
                for i, marker in enumerate(self.control_strings)
            ),
        ]

    def escape(self, text: Column) -> Column:
        """Escape all control strings so that the text cannot inject a turn."""
        return reduce(
            lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])),
            self._escapes,
            text,
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text. This is the exact inverse of :meth:`escape`."""
        return reduce(
            lambda acc, pair: F.replace(acc, F.lit(pair[1]), F.lit(pair[0])),
            self._escapes[::-1],
            text,
        )

    def step(self, state: Column, role: Column) -> Column:
        """Return the state after a turn. An undefined transition leads to the terminal ``REJECTED_STATE``."""
        cases = [
            F.when((state == source) & (role == speaker), target)
            for source, targets in self.transitions.items()
            for speaker, target in targets.items()
        ]
        return F.coalesce(*cases, F.lit(REJECTED_STATE))

    def segments(self, role: Column, text: Column) -> Column:
        """Return the segments of a turn: its opening marker, escaped text and closing marker."""
        escaped = self.escape(text)
        role_prefix, role_suffix, closing = self.other_role
        role_cases = [
            F.when(role == name, fmt.segments(escaped))
            for name, fmt in self.formats.items()
        ]
        fallback_opening = F.concat(
            F.lit(role_prefix), self.escape(role), F.lit(role_suffix)
        )
        return F.coalesce(
            *role_cases,
            F.array(
                _make_segment(fallback_opening),
                _make_segment(escaped),
                _make_segment(closing),
            ),
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into the ``role`` and ``text`` of each turn."""
        role_prefix, role_suffix, closing = map(re.escape, self.other_role)
        openings = "|".join(re.escape(fmt.opening) for fmt in self.formats.values())
        closings = "|".join(re.escape(fmt.closing) for fmt in self.formats.values())
        pattern = F.lit(
            f"(?s)({openings}|{role_prefix}.*?{role_suffix})(.*?)(?:{closings}|{closing})"
        )

        def parse_turn(opening: Column, text: Column) -> Column:
            role_cases = [
                F.when(opening == fmt.opening, role)
                for role, fmt in self.formats.items()
            ]
            fallback_role = self.unescape(
                F.regexp_extract(opening, f"(?s){role_prefix}(.*){role_suffix}", 1)
            )
            return F.struct(
                F.coalesce(*role_cases, fallback_role).alias("role"),
                self.unescape(text).alias("text"),
            )

        return F.zip_with(
            *(F.regexp_extract_all(formatted, pattern, group) for group in (1, 2)),
            parse_turn,
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    formats={
        "system": TurnFormat("[SYSTEM]", "[/SYSTEM]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[ANSWER]", "</s>", loss=True),
    },
    other_role=("[ROLE]", "[/ROLE]", "[/TURN]"),
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
)


def _make_segment(text: Column | str, loss: bool = False) -> Column:
    return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))


def _make_outcome(state: Column, bad_turn: Column | None = None) -> Column:
    return F.struct(
        state.alias("state"), F.lit(bad_turn).cast("long").alias("bad_turn")
    )


def _run_state_machine(
    template: ChatTemplate, turns: Column, start_state: Column
) -> Column:
    """Run the state machine over ``turns`` and return the end state and the first rejected turn, if any."""

    def apply_turn(acc: Column, turn: Column) -> Column:
        next_state = template.step(acc["state"], turn["role"])
        next_outcome = _make_outcome(
            next_state, F.when(next_state == REJECTED_STATE, turn["turn"])
        )
        return F.when(acc["state"] == REJECTED_STATE, acc).otherwise(next_outcome)

    return F.aggregate(turns, _make_outcome(start_state), apply_turn)


def _collect_sorted(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def _build_single_part_conversations(
    turns: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Return ``conv_id, turns, part, n_parts, outcome`` for conversations that fit in one part."""
    outcome = _run_state_machine(
        template, F.col("turns"), F.lit(next(iter(template.transitions)))
    )
    parts = turns.groupBy("conv_id").agg(
        _collect_sorted(*TURN_SORT_COLUMNS).alias("turns")
    )
    return parts.withColumns(
        {
            "part": F.lit(0).cast("long"),
            "n_parts": F.lit(1).cast("long"),
            "outcome": outcome,
        }
    )


def _split_long_conversations(
    turns: DataFrame, template: ChatTemplate, part_turns: int, max_turns: int
) -> DataFrame:
    """Split conversations of up to ``max_turns`` turns into parts, with the same columns as single-part ones."""
    # A unique ID lets range partitioning split duplicate rows. Materializing it keeps it stable across task retries.
    turns_with_id = turns.select(
        F.struct("conv_id").alias("key"),
        *TURN_SORT_COLUMNS,
        F.monotonically_increasing_id().alias("n"),
    )
    indexed_turns = with_positions(
        stored(turns_with_id, "chat-turns"), ["key"], [*TURN_SORT_COLUMNS, "n"]
    )
    turns_with_part = indexed_turns.selectExpr(
        "key.conv_id", f"position div {part_turns} AS part", *TURN_SORT_COLUMNS
    )
    parts = stored(
        turns_with_part.groupBy("conv_id", "part").agg(
            _collect_sorted(*TURN_SORT_COLUMNS).alias("turns")
        ),
        "chat-parts",
    )
    outcomes = _reduce_part_outcomes(
        parts, template, max(part_turns, 2), -(-max_turns // part_turns)
    )
    return join_null_safe(parts, outcomes, ["conv_id"])


def _reduce_part_outcomes(
    parts: DataFrame, template: ChatTemplate, fan_in: int, max_parts: int
) -> DataFrame:
    """Tree-reduce to ``conv_id, n_parts, outcome``, composing ``fan_in`` consecutive ``exits`` tables at each level."""
    states = F.lit(list(template.transitions))

    def apply_part(acc: Column, part: Column) -> Column:
        return F.coalesce(F.map_from_arrays(states, part["exits"])[acc["state"]], acc)

    exits = F.transform(
        states, lambda state: _run_state_machine(template, F.col("turns"), state)
    )
    composed_exits = F.transform(
        states, lambda state: F.aggregate("members", _make_outcome(state), apply_part)
    )
    exits_df = parts.select(
        "conv_id", "part", F.lit(1).cast("long").alias("n_parts"), exits.alias("exits")
    )
    while max_parts > 1:
        grouped = exits_df.groupBy(
            "conv_id", F.expr(f"part div {fan_in}").alias("parent")
        )
        parents_df = grouped.agg(
            F.sum("n_parts").alias("n_parts"),
            _collect_sorted("part", "exits").alias("members"),
        )
        exits_df = parents_df.select(
            "conv_id",
            F.col("parent").alias("part"),
            "n_parts",
            composed_exits.alias("exits"),
        )
        max_parts = -(-max_parts // fan_in)
    return exits_df.select("conv_id", "n_parts", F.col("exits")[0].alias("outcome"))


def _build_conversation_parts(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Build the parts of all conversations. Only those that exceed one part need a distributed sort."""
    long_conversations = (
        turns.groupBy("conv_id").count().filter(F.col("count") > part_turns)
    )
    if (max_turns := long_conversations.agg(F.max("count")).first()[0]) is None:
        return _build_single_part_conversations(turns, template)
    long_ids = stored(long_conversations.select("conv_id"), "long-conversations")
    join_keys = {"conv_id": F.col("conv_id")}
    long_parts = _split_long_conversations(
        join_sparse(turns, long_ids, join_keys, "left_semi"),
        template,
        part_turns,
        max_turns,
    )
    return _build_single_part_conversations(
        join_sparse(turns, long_ids, join_keys, "left_anti"), template
    ).unionByName(long_parts)


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_turns: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` into one row for every ``part_turns`` turns of a conversation.

    ``segments`` holds the texts and loss flags, ``formatted`` their concatenation and ``loss_spans`` the code point
    ranges in the loss mask. Concatenating the ``n_parts`` rows in ``part`` order gives the whole conversation. It is
    ``valid`` if the state machine accepted every turn, and ``complete`` if it also ended in a final state. For an
    invalid conversation, ``bad_turn`` is the first rejected turn.

    Conversations with an invalid role order are flagged but still formatted. A null text or role is treated as empty,
    and long texts are not truncated. Null turn numbers sort last, ties are broken by role and then text, and duplicate
    rows count as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input produces empty output.
    """
    if part_turns < 1:
        raise ValueError("A part holds at least one turn.")
    turns = conversations.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )

    def render_segments(segments: Column) -> Column:
        def get_loss_span(segment: Column, end: Column) -> Column:
            return F.when(
                segment["loss"],
                F.struct(
                    (end - F.length(segment["text"])).alias("start"), end.alias("end")
                ),
            )

        end_offsets = prefix_sums(
            F.transform(segments, lambda segment: F.length(segment["text"]))
        )
        return F.struct(
            segments.alias("segments"),
            F.array_join(segments["text"], "").alias("formatted"),
            F.array_compact(F.zip_with(segments, end_offsets, get_loss_span)).alias(
                "loss_spans"
            ),
        )

    turn_segments = F.flatten(
        F.transform("turns", lambda turn: template.segments(turn["role"], turn["text"]))
    )
    begin_segments = array_or_empty(
        F.col("part") == 0, F.array(_make_segment(template.begin))
    )
    return _build_conversation_parts(turns, template, part_turns).select(
        "conv_id",
        "part",
        "n_parts",
        (F.col("outcome.state") != REJECTED_STATE).alias("valid"),
        F.col("outcome.state").isin(*template.final_states).alias("complete"),
        "outcome.bad_turn",
        F.inline(
            F.array(bind_once(F.concat(begin_segments, turn_segments), render_segments))
        ),
    )
