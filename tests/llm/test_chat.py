"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import pytest

from pitwall.llm.chat import INSTRUCTION_TEMPLATE, TurnFormat, format_conversations
from pitwall.llm.queries import chat_round_trip
from pitwall.session import temporary_defaults
from tests.llm.support import collect_by_id
from tests.support import get_final_plan, values

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_with_segments_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "😀 & </s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", None),
    ]
    [part] = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (
        part.formatted
        == "<s>[SYSTEM]Be brief.[/SYSTEM][INST][/INST][ANSWER]😀 &; &6;</s>"
    )
    assert [segment.text for segment in part.segments if segment.loss] == ["😀 &; &6;"]
    assert [part.formatted[start:end] for start, end in part.loss_spans] == [
        "😀 &; &6;"
    ]
    assert (part.valid, part.complete, part.bad_turn) == (True, True, None)


@pytest.mark.parametrize("part_turns", [256, 2])
def test_state_machine_accepts_only_valid_role_sequences(spark, part_turns):
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in product(ROLES, repeat=length)
    ]
    rows = [
        (conv_id, turn, ROLES[role], "x")
        for conv_id, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    parts = format_conversations(
        spark.createDataFrame(rows, SCHEMA), part_turns=part_turns
    )
    actual = collect_by_id(parts.filter("part = 0"), "conv_id")
    for conv_id, sequence in enumerate(sequences):
        valid_turns = re.match("s?(ua)*u?", sequence).end()
        expected = (
            valid_turns == len(sequence),
            bool(re.fullmatch("s?(ua)+", sequence)),
            None if valid_turns == len(sequence) else valid_turns,
        )
        assert (
            actual[conv_id].valid,
            actual[conv_id].complete,
            actual[conv_id].bad_turn,
        ) == expected, sequence
        assert actual[conv_id].n_parts == -(-len(sequence) // part_turns)


def test_round_trip_preserves_arbitrary_rows(spark):
    rng = random.Random(0)
    fragments = ["&", ";", "&6;", "&;", "6", "[", "</", "s>", "\n", "é😀", "\\", "$1"]
    fragments += INSTRUCTION_TEMPLATE.control_strings
    roles = [*ROLES.values(), "assistant", None, "[/ROLE]"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, -3, *range(6), 900]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            "",
            "long " * 200_000,
            *("".join(rng.choices(fragments, k=8)) for _ in range(300)),
        ]
    ]
    rows += rows[:20] + [
        (99, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(1500)
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS part", "3 AS turns", "4 AS formatted"
    )
    actual = collect_by_id(chat_round_trip(df), "conv_id")
    assert actual.keys() == {row[0] for row in rows}
    for conv_id, digests in actual.items():
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assert digests[1:5] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    assert actual[99].complete


def test_part_size_is_bounded_with_missing_tied_or_duplicate_turns(spark):
    rng = random.Random(1)
    rows = [
        (None, None, rng.choice(["user", "assistant"]), f"text {n}") for n in range(300)
    ]
    rows += [(1, 7, "user", f"text {n % 90}") for n in range(300)] + [
        (2, 0, "user", "again")
    ] * 300
    rows += [(3, 1000 * n, ["user", "assistant"][n % 2], "x") for n in range(300)]
    rows += [
        (4, n, ["user", "assistant"][n % 2 and n != 211], "x") for n in range(300)
    ] + [(5, 0, "user", "short")]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    unsplit = collect_by_id(format_conversations(df, part_turns=300), "conv_id")
    with temporary_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts = sorted(
            format_conversations(df, part_turns=4).collect(), key=lambda row: row.part
        )
    assert max(len(part.segments) for part in parts) == 1 + 3 * 4
    assert (unsplit[3].complete, unsplit[4].bad_turn) == (True, 211)
    for conv_id, expected in unsplit.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [part.part for part in conv_parts] == list(
            range(1 if conv_id == 5 else 75)
        )
        assert "".join(part.formatted for part in conv_parts) == expected.formatted
        assert {part[2:6] for part in conv_parts} == {
            (len(conv_parts), expected.valid, expected.complete, expected.bad_turn)
        }


def test_short_conversations_are_shuffled_once(spark):
    df = spark.createDataFrame(
        [(1, 0, "user", "hi"), (1, 9000, "assistant", "yo")], SCHEMA
    )
    assert get_final_plan(chat_round_trip(df)).count("Exchange") == 1


def test_closing_loss_includes_end_marker_in_loss_mask(spark):
    formats = {
        **INSTRUCTION_TEMPLATE.formats,
        "assistant": TurnFormat("[BOT]", "</s>", loss=True, closing_loss=True),
    }
    df = spark.createDataFrame(
        [(1, 0, "user", "hi"), (1, 1, "assistant", "yo")], SCHEMA
    )
    [part] = format_conversations(
        df, replace(INSTRUCTION_TEMPLATE, formats=formats)
    ).collect()
    assert [part.formatted[start:end] for start, end in part.loss_spans] == [
        "yo",
        "</s>",
    ]


@pytest.mark.parametrize(
    "change",
    [{"begin": "INST"}, {"begin": "]x"}, {"begin": "a&"}, {"final_states": ("lost",)}],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)


def test_empty_input_returns_no_rows(spark):
    assert values(chat_round_trip(spark.createDataFrame([], SCHEMA))) == []
