"""Tests for chat role validation, loss masking and round-tripping. All turns are synthetic."""

import hashlib
import random
import re
from dataclasses import replace

import pytest

from slotcast.errors import ConfigurationError
from slotcast.llm import chat
from slotcast.llm.chat import (
    INSTRUCT_TEMPLATE,
    TEXT_PLACEHOLDER,
    Segment,
    format_conversations,
)
from slotcast.llm.chat_audit import audit_formatted
from tests.llm.support import make_text, with_conflicting_columns
from tests.support import collect_sorted_rows, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_sets_loss_mask_and_escapes_control_tokens(spark):
    rows = [(1, 1, "assistant", "a\\b</s>"), (1, 0, "user", "[INST] ok")]
    (row,) = format_conversations(table(spark, TURNS_SCHEMA, rows)).collect()
    assert row.text == r"<s>[INST][\INST] ok[/INST][REPLY]a\\b<\/s></s>"
    assert [segment.text for segment in row.segments if segment.loss] == [r"a\\b<\/s>"]
    assert (row.valid, row.complete, row.rejected_turn, row.n_turns) == (
        True,
        True,
        None,
        2,
    )


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_validates_and_round_trips_random_conversations(spark, turns_per_part):
    rng, conversations = random.Random(0), {}
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "é😀",
        "$0",
        TEXT_PLACEHOLDER,
    ]
    for conv_id in range(150):
        roles = ["system"] * (conv_id % 2) + (["user", "assistant"] * 4)[
            : 1 + conv_id % 7
        ]
        if conv_id % 3 == 0:
            roles[rng.randrange(len(roles))] = rng.choice(["user", "system", "[SAYS]"])
        texts = ("".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in roles)
        conversations[conv_id] = list(zip(roles, texts))
    rows = [
        (i, n, *turn)
        for i, turns in conversations.items()
        for n, turn in enumerate(turns, -2)
    ]
    rng.shuffle(rows)

    formatted_df = format_conversations(
        table(spark, TURNS_SCHEMA, rows), turns_per_part=turns_per_part
    )
    audits = audit_formatted(formatted_df).collect()
    assert len(audits) == len(conversations)
    for audit in audits:
        turns = conversations[audit.conv_id]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert (audit.n_turns, audit.loss_chars) == (len(turns), len(loss_text))
        assert audit.turns_sha256 == hashlib.sha256(transcript.encode()).hexdigest()
        assert audit.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()
        role_initials = "".join(role[0] for role, _ in turns)
        assert audit.valid == bool(re.fullmatch("s?(ua)*u?", role_initials))
        assert audit.complete == bool(re.fullmatch("s?(ua)+", role_initials))
    assert formatted_df.filter("contains(text, '<s>')").count() == len(conversations)


def test_validates_long_conversation_across_part_groups(spark, monkeypatch):
    monkeypatch.setattr(chat, "PARTS_PER_STRETCH", 5)
    rows = [
        (i, n, ("user", "assistant")[n % 2], "")
        for i in (1, 2)
        for n in range(-40, 200)
    ]
    rows.remove((2, 74, "user", ""))
    parts_df = format_conversations(table(spark, TURNS_SCHEMA, rows), turns_per_part=3)
    actual = collect_sorted_rows(
        parts_df, "conv_id", "n_parts", "valid", "complete", "rejected_turn"
    )
    valid_row = (1, 80, True, True, None)
    invalid_row = (2, 80, False, False, None)
    assert actual == [*[valid_row] * 80, *[invalid_row] * 79, (2, 80, False, False, 75)]


def test_splits_duplicate_and_null_turn_numbers_into_bounded_parts(spark):
    turns = [
        (0, "user", "hello"),
        (1, "assistant", "hi"),
        *[(2, "user", "again")] * 150,
    ]
    turns += [
        (None, role, f"{n:03}") for role in ("assistant", "user") for n in range(70)
    ]
    rows = [(i, *turn) for i in (1, 2) for turn in turns] + [
        (3, *turn) for turn in turns[:2]
    ]
    random.Random(0).shuffle(rows)
    formatted_df = format_conversations(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, rows)), turns_per_part=10
    )
    parts = formatted_df.orderBy("conv_id", "part").collect()

    for conv_parts in (parts[:30], parts[30:60]):
        assert [(part.part, part.n_turns) for part in conv_parts] == list(
            enumerate([10] * 29 + [2])
        )
        assert [part.rejected_turn for part in conv_parts] == [2] + [None] * 29
        assert {(part.n_parts, part.valid) for part in conv_parts} == {(30, False)}
        assert list(
            INSTRUCT_TEMPLATE.read("".join(part.text for part in conv_parts))
        ) == [t[1:] for t in turns]
    assert [(part.conv_id, part.complete) for part in parts[60:]] == [(3, True)]


def test_edge_case_rows(spark):
    long_text = make_text(100_000, 1)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 1, "assistant", long_text),
    ]
    rows += [
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, 7, None, ""),
    ]
    turns_df = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, [*rows, (None, 0, "user", "lost")])
    )
    parts = format_conversations(turns_df).orderBy("part").collect()
    assert [(part.valid, part.rejected_turn) for part in parts] == [
        (False, 5),
        (False, None),
    ]
    assert list(INSTRUCT_TEMPLATE.read("".join(part.text for part in parts))) == [
        ("user", ""),
        ("assistant", long_text),
        *[("user", text) for text in "aab"],
        ("", ""),
        ("user", "last"),
    ]


def test_empty_input(spark):
    assert audit_formatted(
        format_conversations(table(spark, TURNS_SCHEMA, []))
    ).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        {
            "turns": {
                "user": (Segment("User: "), Segment(TEXT_PLACEHOLDER), Segment("\n"))
            }
        },
        {"transitions": {"start": {"user": "nowhere"}}},
        {"controls": (*INSTRUCT_TEMPLATE.controls, "##")},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ConfigurationError):
        replace(INSTRUCT_TEMPLATE, **change)
