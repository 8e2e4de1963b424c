"""Streaming queries between a target's tables, with bounded checkpoints and progress logging.

A file stream's checkpoint tracks every path it has read. A stored table is therefore consumed in
spans of batches, each by a query with its own checkpoint. A completed span is never listed or
opened again, so the state a run loads does not grow with the table's history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import Future
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from gustline.plans.run_log import RunLog
from gustline.sources.store import Table
from gustline.streaming.runner import start

BATCHES_PER_SPAN = 64
# A batch's position is its span times this value, plus its batch ID within the span's query.
_POSITIONS_PER_SPAN = 10**9


def start_flow(
    stream: DataFrame,
    table: Table,
    log: RunLog,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    span: int = 0,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its position, and log query progress."""
    base_position = span * _POSITIONS_PER_SPAN
    query_manager = stream.sparkSession.streams
    listener = _ProgressLogger(table, log, base_position, query_manager.removeListener)
    query_manager.addListener(listener)
    try:
        query = start(
            stream,
            table,
            lambda batch_df, batch_id: process_batch(
                batch_df, base_position + batch_id
            ),
            every,
            checkpointLocation=f"{table.progress}/span={span}",
            queryName=listener.name,
        )
    except Exception:
        listener.run_id.set_result(None)
        query_manager.removeListener(listener)
        raise
    listener.run_id.set_result(query.runId)
    log.awaited.append(listener.ended)
    return query


def process_new_batches(
    source: Table,
    table: Table,
    append: Callable[[DataFrame, int], StreamingQuery],
    most_bytes: int | None = None,
) -> None:
    """Run `append(stream, span)` to completion on each `source` span still pending for `table`.

    No query is started if `source` has no new batches.
    """
    last_batch = source.last_batch()
    completed = table.progress.numbered("done")
    if last_batch in completed:
        return
    first_span = (max(completed, default=-1) + 1) // BATCHES_PER_SPAN
    for span in range(first_span, max(last_batch, 0) // BATCHES_PER_SPAN + 1):
        batch_ids = range(span * BATCHES_PER_SPAN, (span + 1) * BATCHES_PER_SPAN)
        append(source.stream(batch_ids, most_bytes), span).awaitTermination()
        (table.progress / f"done={min(batch_ids[-1], last_batch)}").pin("")


class _ProgressLogger(StreamingQueryListener):
    """Logs batch progress for the query called `name`, and unregisters when it terminates."""

    def __init__(
        self, table: Table, log: RunLog, base_position: int, unregister: Callable
    ):
        self.name = f"{table.name}-{uuid.uuid4().hex}"
        self.run_id = Future()
        self.ended = Event()
        self._table = table
        self._log = log
        self._origin = base_position
        self._leave = unregister

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name == self.name and "addBatch" in progress.durationMs:
            details = {
                "position": self._origin + progress.batchId,
                "streamed_rows": progress.numInputRows,
                "milliseconds": progress.durationMs,
            }
            self._log.record(self._table.name, details, event_type="stream_progress")

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self.run_id.result():
            self._leave(self)
            self.ended.set()
