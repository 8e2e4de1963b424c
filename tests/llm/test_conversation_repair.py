"""Test conversation repair against an exhaustive edit script search. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import pandas as pd
import pytest

from gustline.llm import conversation_repair as repair
from gustline.llm.conversation_repair import repair_conversations, report_repairs
from tests.llm.corpus import inject_task_failure, generate_text, table

WELL_FORMED = re.compile("(s?(ua)+)?")
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
WHITESPACE = " \t\n\x0b\x0c\r"


def detect_faults(rows: list[tuple[str, str]]) -> list[str | None]:
    seen, faults = set(), []
    for role, text in rows:
        last_char = text.rstrip(WHITESPACE)[-1:]
        truncation = None if last_char in tuple(".!?") else "truncated"
        faults.append(
            "blank"
            if not last_char
            else "duplicate" if (role, text) in seen else truncation
        )
        seen.add((role, text))
    return faults


def brute_force_repair(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Find the cheapest script by trying all edits and insertions. Only feasible for a few rows."""
    inserts = [
        (2 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts]
    for (role, _), fault in zip(rows, detect_faults(rows)):
        penalty = int(fault == "truncated")
        keep_or_relabel = [
            (penalty, "K", role[:1] or "?"),
            (2 + penalty, "R", "u"),
            (2 + penalty, "R", "a"),
        ]
        choices += [
            [
                (3, "D", ""),
                *([] if fault in ("blank", "duplicate") else keep_or_relabel),
            ],
            inserts,
        ]
    scripts = (tuple(zip(*script)) for script in product(*choices))
    valid_scripts = (
        script for script in scripts if WELL_FORMED.fullmatch("".join(script[2]))
    )
    return min((sum(costs), "".join(edits)) for costs, edits, _ in valid_scripts)


def reference_repair(rows: list[tuple[str, str]]) -> tuple[int, str, tuple[str, ...]]:
    """Return the minimum cost, edit script and repaired lines by backward dynamic programming."""
    faults = detect_faults(rows)
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def solve(
        index: int, prev_role: str, num_inserts: int = 0
    ) -> tuple[int, str, tuple[str, ...]]:
        def apply_edit(
            edit: str, new_lines: list[str], penalty: int, *next_state
        ) -> tuple:
            cost, script, lines = solve(*next_state)
            return (
                EDIT_COSTS[edit] + penalty + cost,
                edit + script,
                (*new_lines, *lines),
            )

        next_role = "assistant" if prev_role == "u" else "user"
        candidates = (
            [
                apply_edit(
                    "I", [f"{next_role}:"], 0, index, next_role[0], num_inserts + 1
                )
            ]
            if num_inserts < 2
            else []
        )
        if index == len(rows):
            return min([*candidates, (0 if prev_role in ("", "a") else 10**9, "", ())])
        (role, text), penalty = rows[index], int(faults[index] == "truncated")
        candidates.append(apply_edit("D", [], 0, index + 1, prev_role, 0))
        if faults[index] not in ("blank", "duplicate"):
            candidates.append(
                apply_edit(
                    "R", [f"{next_role}:{text}"], penalty, index + 1, next_role[0], 0
                )
            )
            if role[:1] in tuple(transitions[prev_role]):
                candidates.append(
                    apply_edit("K", [f"{role}:{text}"], penalty, index + 1, role[0], 0)
                )
        return min(candidates)

    for index, prev_role in product(range(len(rows), -1, -1), transitions):
        solve(index, prev_role, 0)
    return solve(0, "", 0)


def reference_report(turns: list[tuple]) -> tuple:
    ordered = sorted(
        (t is not None, t or 0, role or "", text or "") for _, t, role, text in turns
    )
    rows = [row[2:] for row in ordered]
    turn_numbers = {row[1] for row in ordered if row[0]}
    cost, script, lines = reference_repair(rows)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            detect_faults(rows).count(fault)
            for fault in ("blank", "duplicate", "truncated")
        ),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        script,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def random_turns(conv_id: int | None, size: int, rng: random.Random) -> list[tuple]:
    roles = (
        ["user"] * 4
        + ["assistant"] * 4
        + ["system", "system", "tool", "admin", "", None]
    )
    endings = [".", "!", "? \n", ".", ".", "", ", \x0b"]

    def random_text() -> str | None:
        edge_case = rng.choice([None, "", " \t\x0c", "Again.", "é😀 "])
        return (
            edge_case if rng.random() < 0.2 else f"{rng.random()}{rng.choice(endings)}"
        )

    turn_numbers = [None, *range(-1, 2 * size)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), random_text())
        for _ in range(size)
    ]


def assert_reports(spark, turns: list[tuple], **options) -> None:
    actual = report_repairs(table(spark, "conversations", turns), **options).collect()
    conv_ids = {row[0] for row in turns}
    assert len(actual) == len(conv_ids)
    expected = {
        conv_id: reference_report([row for row in turns if row[0] == conv_id])
        for conv_id in conv_ids
    }
    assert {row[0]: row[1:] for row in actual} == expected


def test_reference_repair_matches_brute_force():
    rng = random.Random(1)
    for size in [0, 1, 2] * 30 + [3] * 25:
        rows = [
            (role or "", text or "") for _, _, role, text in random_turns(1, size, rng)
        ]
        assert reference_repair(rows)[:2] == brute_force_repair(rows)


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_reports_match_reference(spark, configure, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(2)
    turns = [
        row
        for conv_id in range(300)
        for row in random_turns(conv_id, 1 + conv_id % 12, rng)
    ]
    edge_cases = [
        *random_turns(None, 5, rng),
        (2**62, 2**62, "user", generate_text(1, 400_000)),
        (2**62 + 1, 2**62 + 1, "assistant", "Ids beyond a double's precision."),
        (2**62 + 1, 2**62 + 4, "user", "So are the turns."),
    ]
    assert_reports(spark, turns + edge_cases + turns[:40])


def test_large_conversation_spills_to_checkpoint_dir(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    # Which consecutive user turns get relabelled as assistant is unknown until the last row.
    ambiguous_turns = [(2, turn, "user", f"Line {turn}.") for turn in range(1201)]
    turns = (
        random_turns(1, 1500, random.Random(3))
        + ambiguous_turns
        + [(3, 0, "user", "Hello.")]
    )
    assert_reports(spark, turns, waiting_bytes=30_000)
    (spill_dir,) = set(checkpoint_dir.iterdir()) - existing_paths
    assert list(spill_dir.iterdir()) == []


def test_task_retry_with_spilled_rows_returns_same_result(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    turns_df = table(spark, "conversations", random_turns(1, 1500, random.Random(4)))
    retried_df = inject_task_failure(
        repair_conversations(turns_df, waiting_bytes=30_000)
    )
    assert retried_df.collect() == repair_conversations(turns_df).collect()


def test_spill_buffer_respects_memory_limit(tmp_path):
    def make_frame(turn: int) -> pd.DataFrame:
        row = {
            "conv_id": "1",
            "turn": str(turn),
            "role": "user",
            "text": "x" * 999 + ".",
        }
        return pd.DataFrame([row | {"fault": None}] * 10)

    def checked_forward_pass(frames):
        for batch in repair._forward_pass(frames):
            assert sum(len(rows) for rows in spill_buffer._held) <= 50
            yield batch

    spill_buffer = repair._SpillBuffer(tmp_path.as_uri(), 50_000)
    sizes = [
        len(rows)
        for rows in repair._backward_pass(
            checked_forward_pass(map(make_frame, range(100))), spill_buffer
        )
    ]
    assert sum(sizes) == 1000 and max(sizes) <= 60


def test_edits_contain_repaired_conversation(spark):
    turns = [
        (7, 0, "system", "Be brief."),
        (7, 1, "assistant", "Hello!"),
        (7, 2, "user", "Hi."),
        (7, 2, "user", "Hi."),
        (7, 5, "tool", "How can I"),
    ]
    edits_df = repair_conversations(table(spark, "conversations", turns)).orderBy(
        "step"
    )
    assert edits_df.drop("conv_id", "step").collect() == [
        ("K", "system", "Be brief.", 0, "system", None, 0),
        ("I", "user", "", None, None, None, 2),
        ("K", "assistant", "Hello!", 1, "assistant", None, 0),
        ("K", "user", "Hi.", 2, "user", None, 0),
        ("D", "user", "Hi.", 2, "user", "duplicate", 3),
        ("R", "assistant", "How can I", 5, "tool", "truncated", 3),
    ]


def test_shuffles_once_and_handles_empty_input(spark):
    for transform in (repair_conversations, report_repairs):
        assert transform(table(spark, "conversations", [])).collect() == []
        plan = (
            transform(table(spark, "conversations", [(1,)]))
            ._jdf.queryExecution()
            .executedPlan()
        )
        assert plan.toString().count("Exchange") == 1
