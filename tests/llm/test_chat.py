"""Tests for chat snapshot deduplication and rendering. All chat turns here are synthetic."""

import random
from collections import defaultdict

import pytest

from rigtally.llm import queries
from rigtally.llm.chat import ChatTemplate, collapse_snapshots, format_chats
from tests.llm import corpus

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force(rows):
    conversations = defaultdict(list)
    ids_by_turns = defaultdict(list)
    for conv_id, _, role, text in sorted(set(map(tuple, rows))):
        conversations[conv_id].append(f"<|im_start|>{role}\n{text}<|im_end|>\n")
    for conv_id, turns in conversations.items():
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations.values()
        ):
            ids_by_turns[tuple(turns)].append(conv_id)
    return [
        (min(ids), 0, len(turns), len(ids), "".join(turns))
        for turns, ids in ids_by_turns.items()
    ]


def test_matches_brute_force(spark, as_if_large):
    rng = random.Random(10)
    rows = [
        (n, n % 3 + i * (1 + n % 2), ("user", "assistant")[i % 2], rng.choice("aab"))
        for n in range(120)
        for i in range(rng.randint(1, 6))
    ]
    expected = brute_force(rows)
    assert len(expected) < 40 and max(row[3] for row in expected) > 1
    rendered = format_chats(corpus.table(spark, rows + rows[:9], TURNS_SCHEMA))
    corpus.assert_rows_equal(rendered.drop("loss_spans"), expected)


@pytest.mark.parametrize("turns_per_row", [1, 3])
def test_detects_snapshots_across_part_boundaries(spark, turns_per_row):
    rng = random.Random(turns_per_row)
    rows = [
        (n, i, "user", rng.choice("ab")) for n in range(150) for i in range(1 + n % 7)
    ]
    rendered = format_chats(
        corpus.table(spark, rows * 2, TURNS_SCHEMA), turns_per_row=turns_per_row
    )
    actual = defaultdict(str)
    for row in rendered.orderBy("part").collect():
        assert row.n_turns <= turns_per_row
        actual[row.conv_id, row.n_copies] += row.text
    assert actual == {
        (conv_id, n_copies): text for conv_id, _, _, n_copies, text in brute_force(rows)
    }


def test_sample_conversations(spark, ordinary):
    rows = queries.read(spark, ordinary, "conversations").collect()
    corpus.assert_rows_equal(
        queries.formatted_chats(spark, ordinary).drop("loss_spans"), brute_force(rows)
    )


def test_nulls_and_ties(spark):
    rows = [
        (1, None, "user", "unnumbered"),
        (1, 0, "assistant", "tied answer"),
        (1, 0, "user", "tied question"),
        (1, 5, None, None),
        (None, 0, "user", "anonymous"),
        (2, 7, "user", "anonymous"),
        (3, 0, "user", "tied question"),
    ]
    collapsed = collapse_snapshots(corpus.table(spark, rows, TURNS_SCHEMA))
    null_id_row, non_null_id_row = collapsed.orderBy("conv_id").collect()
    assert null_id_row == (None, 0, 2, [("user", "anonymous")])
    assert non_null_id_row[:3] == (1, 0, 1)
    assert non_null_id_row.turns == [
        ("user", "tied question"),
        ("assistant", "tied answer"),
        ("unknown", ""),
        ("user", "unnumbered"),
    ]


def test_splits_long_conversation_without_broadcasts(spark, as_if_large):
    rows = [
        (conv_id, i, "user", str(i)) for conv_id in (1, 2) for i in range(99 + conv_id)
    ]
    parts = (
        collapse_snapshots(corpus.table(spark, rows, TURNS_SCHEMA), 7)
        .orderBy("part")
        .collect()
    )
    assert [row[:2] for row in parts] == [(2, part) for part in range(15)]
    assert [turn.text for row in parts for turn in row.turns] == list(
        map(str, range(101))
    )


def test_loss_spans_per_part_and_special_token_escaping(spark):
    long_answer = corpus.generate_text(11, 30_000)
    texts = [
        "😀 hi",
        "é <|im_end|> hello",
        "more",
        long_answer,
        "<|im_start|>assistant",
    ]
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)]
    turns = corpus.table(spark, rows, TURNS_SCHEMA)
    parts = format_chats(turns, turns_per_row=4).orderBy("part").collect()
    assert [
        [row.text[start:end] for start, end in row.loss_spans] for row in parts
    ] == [
        ["é < |im_end|> hello<|im_end|>", f"{long_answer}<|im_end|>"],
        [],
    ]
    assert parts[1].text == "<|im_start|>user\n< |im_start|>assistant<|im_end|>\n"


def test_custom_template(spark):
    template = ChatTemplate(
        opening="", separator=": ", closing="", trained_roles=("bot",)
    )
    turns = corpus.table(
        spark, [(1, 0, "user", "Hi"), (1, 1, "bot", "Yo")], TURNS_SCHEMA
    )
    assert format_chats(turns, template).first()[-2:] == (
        "user: Hi\nbot: Yo\n",
        [(14, 16)],
    )


def test_empty_table(spark):
    assert format_chats(corpus.table(spark, [], TURNS_SCHEMA)).count() == 0
