"""The event log of a target: one event per table and batch, with row counts and rule failures.

Events use the `run_events` schema, so the reports in `gustline.quality.runs` can read them
directly. Output rows and rule failures are observed while a batch is written. The event is
committed with the batch and then copied to the log, so a crash in between loses no metrics.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Collection, Sequence
from datetime import datetime, timezone
from threading import Event

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gustline.feed import Rule
from gustline.operators.rules import all_rules_pass
from gustline.sources.folders import SharedPath
from gustline.sources.store import Table
from gustline.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

_EVENT_FILE = "event.json"
_RECENT_BATCHES = 8
# Spark may drop listener events under load, so waiting for them needs a timeout.
_TIMEOUT_SECONDS = 10


class RunLog:
    """Writes the events of one run."""

    def __init__(self, folder: SharedPath, target: str):
        self.folder = folder
        self.target = target
        self.run_id = time.time_ns()
        # One threading.Event per stream, set once all of its progress has been logged.
        self.awaited: list[Event] = []

    def commit(
        self,
        table: Table,
        batch_id: int,
        rows: DataFrame,
        rules: Sequence[Rule] = (),
        days: Collection[str] = (),
        count_input: Callable[[], int] | None = None,
        enforce: bool = True,
        carried: DataFrame | None = None,
        source: tuple[str, int] | None = None,
        confirm: Callable[[], None] = lambda: None,
        by_day: bool = False,
    ) -> None:
        """Write the `rows` that pass all `rules` to `table`, and log the outcome.

        If `enforce` is false, failing rows are counted but not dropped. `count_input` is called
        after the write and returns the number of input rows used to produce `rows`. `carried` rows
        are copied over without revalidation and counted separately. `source` is an (origin, offset)
        pair stored in the batch metadata. `confirm` is a pre-commit hook that aborts the batch if
        it raises. `by_day` is passed to `Table.write`.
        """
        self.catch_up(table)
        if table.has_batch(batch_id):
            return
        observation = Observation()
        is_new = F.col("_new")
        start_time = time.monotonic()
        passes_rules = all_rules_pass(rules if enforce else ())
        metrics = [
            F.count_if(is_new).alias("checked"),
            F.count_if(is_new & passes_rules).alias("kept"),
            F.count_if(~is_new).alias("carried"),
            *(F.count_if(is_new & rule.broken).alias(rule.name) for rule in rules),
        ]
        rows = rows.withColumn("_new", F.lit(True))
        if carried is not None:
            carried = carried.withColumn("_new", F.lit(False))

        def observe_and_filter(df: DataFrame) -> DataFrame:
            return (
                df.observe(observation, *metrics)
                .filter(passes_rules | ~is_new)
                .drop("_new")
            )

        def build_metadata() -> dict[str, str]:
            confirm()
            details = _build_event_details(observation.get, rules, count_input)
            details["write_seconds"] = round(time.monotonic() - start_time, 3)
            offset_markers = {}
            if source:
                details["origin"], details["position"] = source
                offset_markers["from.{}.{}".format(*source)] = ""
            event = self._event(table.name, details, f"batch {batch_id}")
            return {_EVENT_FILE: json.dumps(event)} | offset_markers

        try:
            table.write(
                rows,
                batch_id,
                days,
                observe_and_filter,
                build_metadata,
                carried,
                by_day,
            )
        except Exception as error:
            self.record(table.name, {"status": "FAILED"}, str(error))
            raise
        self._store(json.loads(table.note(batch_id, _EVENT_FILE)))

    def append(
        self, table: Table, origin: str, offset: int, rows: DataFrame, **options
    ) -> None:
        """Idempotently `commit` the next batch of a table that is loaded from several origins.

        `rows` are the records from `origin` after its last consumed offset, up to `offset`.
        """
        if offset <= last_consumed_position(table, origin):
            self.catch_up(table)
        else:
            self.commit(
                table, table.last_batch() + 1, rows, source=(origin, offset), **options
            )

    def catch_up(self, table: Table) -> None:
        """Log the table's last batch if a run stopped between committing and logging it."""
        if event := table.note(table.last_batch(), _EVENT_FILE):
            self._store(json.loads(event))

    def record(
        self,
        flow_name: str | None,
        details: dict,
        message: str | None = None,
        **columns: str,
    ) -> None:
        """Log an event for one table, or for the whole run if `flow_name` is None."""
        self._store(self._event(flow_name, details, message) | columns)

    def close(self, status: str, message: str | None = None) -> None:
        """Wait for the stopped streams' progress to be logged, then log the run's final status."""
        deadline = time.monotonic() + _TIMEOUT_SECONDS
        for progress_logged in self.awaited:
            progress_logged.wait(deadline - time.monotonic())
        self.record(None, {"status": status}, message)

    def _event(self, flow_name: str | None, details: dict, message: str | None) -> dict:
        return {
            "event_id": time.time_ns(),
            "run_id": self.run_id,
            "target": self.target,
            "event_time": datetime.now(timezone.utc).isoformat(),
            "event_type": "flow_progress" if flow_name else "run_progress",
            "flow_name": flow_name,
            "message": message,
            "details": json.dumps(details),
        }

    def _store(self, event: dict) -> None:
        scope = event["flow_name"] or "run"
        event_path = self.folder / f"{event['event_id']}-{scope}.json"
        if not event_path.exists():
            logger.info("%s %s: %s", self.target, scope, event["details"])
            event_path.pin(json.dumps(event))

    def read(self) -> DataFrame:
        """Return the events of all runs."""
        self.folder.make_folder()
        return self.folder.spark.read.schema(SCHEMAS["run_events"]).json(
            str(self.folder)
        )


def last_consumed_position(table: Table, origin: str, after: int = -1) -> int:
    """Return the last offset consumed from `origin` in batches after `after`, or -1 if none."""
    batch_ids = [batch_id for batch_id in table.batches() if batch_id > after]
    pattern = f"from.{origin}.*"
    # Offsets only increase, so older batches are checked only if the recent ones have no marker.
    offset_markers = table.noted(pattern, batch_ids[-_RECENT_BATCHES:])
    offset_markers = offset_markers or table.noted(
        pattern, batch_ids[:-_RECENT_BATCHES]
    )
    return max((int(name.rpartition(".")[2]) for name in offset_markers), default=-1)


def _build_event_details(
    counts: dict, rules: Sequence[Rule], count_input: Callable[[], int] | None
) -> dict:
    checked_count = counts["checked"]
    details = {
        "status": "COMPLETED",
        "input_rows": count_input() if count_input else checked_count,
        "output_rows": counts["kept"],
        "carried_rows": counts["carried"],
    }
    if rules:
        details["expectations"] = [
            {
                "name": rule.name,
                "passed": checked_count - counts[rule.name],
                "failed": counts[rule.name],
            }
            for rule in rules
        ]
    return details


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return `rows` with an observation, and a function that gives their count after the write.

    Rows that are recomputed to recover a lost executor's shuffle output are counted again.
    """
    observation = Observation()

    def get_count() -> int:
        # Spark prunes plan branches that turn out to be empty, along with their observed metrics.
        has_metrics = observation._jo.getRow().size() > 0
        return observation.get["rows"] if has_metrics else rows.count()

    return rows.observe(observation, F.count("*").alias("rows")), get_count
