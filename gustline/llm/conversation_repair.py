"""Repair logged conversations so that user and assistant turns alternate.

Rows are shuffled once by conversation and sorted by turn. Each task streams its rows, carrying the
`turn_edits` search state across Arrow batches. The optimal edits are known only once a conversation
ends, so its rows are buffered with two bytes of backpointers each. Very large conversations spill
to the shared folder, so memory usage does not grow with conversation length.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm import turn_edits
from gustline.llm.tables import sanitize_text
from gustline.sources.folders import resolve_work_folder

Frames = Iterable[pd.DataFrame]

MAX_BUFFER_BYTES = 32 << 20
FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_NOT_FINAL = -1
_REPORTS_PER_FRAME = 4096

# Pass ids and turns to Python as strings because pandas casts nullable integers to floats.
_EDIT_SCHEMA = {
    "conv_id": "string",
    "step": "bigint",
    "edit": "string",
    "role": "string",
    "text": "string",
    "turn": "string",
    "logged_role": "string",
    "fault": "string",
    "cost": "bigint",
}
_REPORT_SCHEMA = {
    "conv_id": "string",
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    "audit": "string",
    "repaired_sha256": "string",
}


def repair_conversations(
    turns: DataFrame, waiting_bytes: int = MAX_BUFFER_BYTES
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation well-formed.

    `turns` must have `conv_id`, `turn`, `role` and `text`. Each input row produces one output row
    with its `turn`, `logged_role`, first `fault`, `edit` and `cost`. The edit is K (keep), R
    (change role) or D (delete); inserted empty turns add rows with edit I. Edits are numbered by
    `step` from 0, and the non-deleted rows hold the repaired conversation in `role` and `text`.
    Ties between equal-cost edit scripts are broken lexicographically.

    A row is blank if it contains only whitespace, a duplicate if its role and text appeared
    earlier, and truncated if it lacks sentence-ending punctuation. Blank and duplicate rows are
    always deleted; keeping a truncated row costs 1.

    Roles are compared by first letter. A null role or text is treated as empty. Null turns sort
    first, ties on turn are ordered by role and text, and rows with a null id form one conversation.
    Empty input produces empty output. Texts are never truncated; each task holds one batch in
    memory plus up to `waiting_bytes` of the current conversation.
    """
    edits = _run_repair_pipeline(
        turns, waiting_bytes, lambda frames: frames, _EDIT_SCHEMA
    )
    return edits.withColumn("turn", F.col("turn").cast("long"))


def report_repairs(
    turns: DataFrame, waiting_bytes: int = MAX_BUFFER_BYTES
) -> DataFrame:
    """Aggregate the edits of `repair_conversations` as a stream, into one row per conversation.

    Reports the `gaps` in turn numbers (capped at 2**63 - 1), the row count for each fault, the
    number of `illegal` role transitions, and the total `cost`. `audit` concatenates the edit codes,
    and `repaired_sha256` is the digest of the repaired turns, formatted as role:text lines.
    """
    return _run_repair_pipeline(turns, waiting_bytes, _generate_reports, _REPORT_SCHEMA)


def _run_repair_pipeline(
    turns: DataFrame,
    waiting_bytes: int,
    postprocess: Callable[[Frames], Frames],
    schema: dict[str, str],
) -> DataFrame:
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    spill_uri = (
        resolve_work_folder(turns.sparkSession).uri().replace("s3a://", "s3://", 1)
    )

    def repair_partition(frames: Frames) -> Frames:
        return postprocess(
            _generate_edits(
                _backward_pass(
                    _forward_pass(frames), _SpillBuffer(spill_uri, waiting_bytes)
                )
            )
        )

    ddl = ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    result = _sort_and_flag_faults(turns).mapInPandas(repair_partition, ddl)
    return result.withColumn(
        "conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType)
    )


def _sort_and_flag_faults(turns: DataFrame) -> DataFrame:
    """Sort rows and flag faults. A window finds duplicates, so tasks need no in-memory set."""
    turn = F.col("turn").cast("long")
    text = sanitize_text()
    partitioned_df = turns.select(
        "conv_id", turn, sanitize_text("role"), text
    ).repartition("conv_id")
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
    )
    string_cols = (F.col(name).cast("string") for name in ("conv_id", "turn"))
    return (
        partitioned_df.withColumn("copy", occurrence)
        .sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
        .select(*string_cols, "role", "text", fault.alias("fault"))
    )


def _forward_pass(frames: Frames) -> Iterator[pd.DataFrame]:
    """Add backpointers (`pointers`) to each row and the `final` state to each conversation's last."""
    advance = cache(turn_edits.advance_frontier)
    frontier = turn_edits.INITIAL_FRONTIER
    for frame, next_frame in pairwise(chain(filter(len, frames), [None])):
        conv_ids = _column_values(frame, "conv_id")
        conv_ids.append(
            object()
            if next_frame is None
            else _column_values(next_frame[:1], "conv_id")[0]
        )
        pointers = np.zeros(len(frame), np.uint16)
        final = np.full(len(frame), _NOT_FINAL, np.int8)
        for i, (role, fault) in enumerate(_rows(frame, "role", "fault")):
            frontier, pointers[i] = advance(frontier, role[:1], fault)
            if conv_ids[i] != conv_ids[i + 1]:
                final[i], frontier = (
                    turn_edits.final_state(frontier),
                    turn_edits.INITIAL_FRONTIER,
                )
        yield frame.assign(pointers=pointers, final=final)


def _backward_pass(frames: Frames, buffer: _SpillBuffer) -> Iterator[pd.DataFrame]:
    """Add the `state` after each row on the optimal path, once its conversation is complete."""
    try:
        for frame in frames:
            num_complete_rows = (
                np.flatnonzero(frame["final"] != _NOT_FINAL).max(initial=-1) + 1
            )
            if num_complete_rows:
                start_state, states = _backtrack(frame[:num_complete_rows], _NOT_FINAL)
                yield from buffer.release(start_state)
                yield frame[:num_complete_rows].assign(state=states)
            if num_complete_rows < len(frame):
                buffer.add(frame[num_complete_rows:])
    finally:
        buffer.clear()


def _backtrack(rows: pd.DataFrame, state: int) -> tuple[int, list[int]]:
    """Backtrack from the end `state` of `rows`; return the start state and the state after each."""
    states = []
    for pointers, final in _rows(rows[::-1], "pointers", "final"):
        states.append(state if final == _NOT_FINAL else final)
        state, _ = turn_edits.backtrack_step(pointers, states[-1])
    return state, states[::-1]


class _SpillBuffer:
    """Buffer the rows of an incomplete conversation, spilling to Parquet above a memory limit.

    Spill files are private to a task attempt, so a retried task starts from a clean state.
    """

    def __init__(self, folder_uri: str, most_bytes: int):
        self._uri = folder_uri
        self._most_bytes = most_bytes
        self._files = None
        self._paths = []
        self._held = []
        self._bytes = 0

    def add(self, rows: pd.DataFrame) -> None:
        self._held.append(rows)
        self._bytes += rows.memory_usage(deep=True).sum()
        if self._bytes > self._most_bytes:
            self._files, folder = FileSystem.from_uri(self._uri)
            self._files.create_dir(folder)
            path = f"{folder}/{uuid.uuid4().hex}.parquet"
            table = pa.Table.from_pandas(pd.concat(self._held), preserve_index=False)
            pq.write_table(table, path, filesystem=self._files, compression="zstd")
            self._paths.append(path)
            self._held, self._bytes = [], 0

    def release(self, state: int) -> Iterator[pd.DataFrame]:
        """Flush the buffered rows in order with their states, given the `state` after the last."""
        in_memory_rows = pd.concat(self._held) if self._held else None
        if in_memory_rows is not None:
            state, states = _backtrack(in_memory_rows, state)
            in_memory_rows = in_memory_rows.assign(state=states)
        # The reverse scan reads only the backpointers, to find the end state of each spill file.
        end_states = {}
        for path in reversed(self._paths):
            end_states[path] = state
            state, _ = _backtrack(self._read(path, ["pointers", "final"]), state)
        for path in self._paths:
            rows = self._read(path)
            yield rows.assign(state=_backtrack(rows, end_states[path])[1])
        if in_memory_rows is not None:
            yield in_memory_rows
        self.clear()

    def clear(self) -> None:
        for path in self._paths:
            self._files.delete_file(path)
        self._paths, self._held, self._bytes = [], [], 0

    def _read(self, path: str, columns: list[str] | None = None) -> pd.DataFrame:
        with pq.ParquetFile(path, filesystem=self._files) as file:
            return file.read(columns).to_pandas()


def _generate_edits(frames: Frames) -> Iterator[pd.DataFrame]:
    """Convert state transitions into edit rows."""
    step = 0
    for frame in frames:
        edits = []
        columns = (
            "conv_id",
            "turn",
            "role",
            "text",
            "fault",
            "pointers",
            "final",
            "state",
        )
        for conv_id, turn, role, text, fault, pointers, final, state in _rows(
            frame, *columns
        ):
            for edit, new_role in _row_edits(
                role, pointers, state, final != _NOT_FINAL
            ):
                source_fields = (
                    ("", None, None, None) if edit == "I" else (text, turn, role, fault)
                )
                edits.append(
                    (
                        conv_id,
                        step,
                        edit,
                        new_role,
                        *source_fields,
                        turn_edits.edit_cost(edit, fault),
                    )
                )
                step += 1
            if final != _NOT_FINAL:
                step = 0
        yield pd.DataFrame(edits, columns=list(_EDIT_SCHEMA))


def _row_edits(
    role: str, pointers: int, state: int, is_last: bool
) -> Iterator[tuple[str, str]]:
    """Yield (edit, resulting role) pairs for one row and any insertions around it."""
    prev_state, is_deleted = turn_edits.backtrack_step(pointers, state)
    if is_deleted or state == turn_edits.SYSTEM:
        yield "D" if is_deleted else "K", role
    else:
        if (expected_state := turn_edits.next_expected_role(prev_state)) != state:
            yield "I", turn_edits.ROLES[expected_state]
        target_role = turn_edits.ROLES[state]
        yield ("K", role) if role[:1] == target_role[0] else ("R", target_role)
    if is_last:
        yield from (
            ("I", missing_role) for missing_role in turn_edits.closing_roles(state)
        )


def _generate_reports(frames: Frames) -> Iterator[pd.DataFrame]:
    edits = chain.from_iterable(_rows(frame, *_EDIT_SCHEMA) for frame in frames)
    reports = (
        (conv_id, *_summarise_edits(group))
        for conv_id, group in groupby(edits, itemgetter(0))
    )
    while batch := list(islice(reports, _REPORTS_PER_FRAME)):
        yield pd.DataFrame(batch, columns=list(_REPORT_SCHEMA))


def _summarise_edits(edits: Iterable[tuple]) -> tuple:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    prev_turn = None
    prev_role_initial = None
    separator = ""
    for _, _, edit, role, text, turn, logged_role, fault, cost in edits:
        audit += edit.encode()
        counts["cost"] += cost
        if edit != "D":
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        if edit != "I":
            counts[fault] += 1
            if prev_role_initial is not None:
                counts["illegal"] += (
                    prev_role_initial,
                    logged_role[:1],
                ) not in _VALID_ROLE_TRANSITIONS
            if prev_turn is not None:
                counts["gaps"] += max(int(turn) - int(prev_turn) - 1, 0)
            prev_turn = turn
            prev_role_initial = logged_role[:1]
    totals = (min(counts[name], (1 << 63) - 1) for name in COUNT_COLUMNS)
    return (*totals, audit.decode(), digest.hexdigest())


def _rows(frame: pd.DataFrame, *columns: str) -> Iterator[tuple]:
    return zip(*(_column_values(frame, name) for name in columns))


def _column_values(frame: pd.DataFrame, name: str) -> list:
    """Return a column as a Python list, converting all pandas missing values to None."""
    column = frame[name]
    if column.hasnans:
        column = column.astype(object).where(column.notna(), None)
    return column.tolist()
