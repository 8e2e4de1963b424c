"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random

from gustline.llm.chat import format_chats
from tests.llm.corpus import collect_by_id, table


def format_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_removes_duplicate_and_prefix_conversations(spark):
    rng = random.Random(5)
    messages = [(role, text) for role in ("user", "assistant") for text in ("a", "b")]
    chats = {i: tuple(rng.choices(messages, k=rng.randint(1, 4))) for i in range(150)}
    # Turn numbers have gaps and varying offsets, so duplicate conversations span different blocks.
    rows = [
        (i, (i % 7 - 3) * 100 + 170 * n, *t)
        for i in chats
        for n, t in enumerate(chats[i])
    ]

    def is_redundant(i: int) -> bool:
        chat = chats[i]
        return any(
            c[: len(chat)] == chat and (len(c) > len(chat) or j < i)
            for j, c in chats.items()
        )

    result = collect_by_id(format_chats(table(spark, "conversations", rows)))
    assert {i: row.text for i, row in result.items()} == {
        i: format_chatml(chat) for i, chat in chats.items() if not is_redundant(i)
    }


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (1, None, "assistant", "läst 😀"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (1, 2, "assistant", "x<|im_end|>"),
        (None, 0, "user", "no conversation"),
    ]
    (row,) = format_chats(table(spark, "conversations", rows)).collect()
    assistant_turns = [("assistant", "x< |im_end|>"), ("assistant", "läst 😀")]
    tied_turns = [("user", "a"), ("user", "b")]
    assert row.text in [
        format_chatml([*prefix, ("unknown", ""), *assistant_turns])
        for prefix in (tied_turns, tied_turns[::-1])
    ]
    assert format_chats(table(spark, "conversations", rows[::-1])).collect() == [row]
    loss_texts = [row.text[span.start : span.end] for span in row.loss_spans]
    assert loss_texts == [f"{text}<|im_end|>" for _, text in assistant_turns]


def test_splits_long_conversation_into_parts(spark):
    turns = [("user", f"turn {n}") for n in range(2500)] + [
        ("assistant", "long " * 100_000)
    ]
    rows = [
        (i, n, *t)
        for i, size in ((1, 1500), (2, 2501))
        for n, t in enumerate(turns[:size])
    ]
    parts = format_chats(table(spark, "conversations", rows)).orderBy("part").collect()
    assert [(row.conv_id, row.n_turns) for row in parts] == [
        (2, 1024),
        (2, 1024),
        (2, 453),
    ]
    assert "".join(row.text for row in parts) == format_chatml(turns)


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, "conversations", [])).count() == 0
