"""A target is one independent copy of the tables, such as dev or prod."""

from __future__ import annotations

import json
from collections.abc import Callable, Hashable, Sequence
from threading import Lock

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.clock import utc_date
from gustline.plans.run_log import RunLog
from gustline.sources.buckets import BucketedTable, BucketSpec, SupportsDaySizes
from gustline.sources.folders import SharedPath
from gustline.sources.readings import ReadingsTable
from gustline.sources.store import Table

_COMPLETE = "_complete"
_FEED = "_feed.json"
_HEADER = "_header.json"
_INTAKE = "_intake"


class Target:
    """The tables under `<root>/<name>/generation=<n>/`.

    A full refresh builds a new generation alongside the current one, which readers keep using until
    the new one is complete. The new generation starts without checkpoints, so nothing has to be
    deleted. An interrupted full refresh is resumed by the next one with the same feed.

    Landed files may have been overwritten or deleted since they were ingested. The new generation
    therefore reuses the existing ingestion tables, unless its feed has different fields or `reread`
    is set to re-ingest the landing folder.
    """

    def __init__(
        self,
        root: SharedPath,
        name: str = "dev",
        feed: Feed = TURBINES,
        full_refresh: bool = False,
        reread: bool = False,
    ):
        if not name or "/" in name or name.startswith("."):
            raise ValueError(f"not a target name: {name!r}")
        self.root = root
        self.name = name
        self.feed = feed
        self.home = root / name
        self.folder = _current(self.home)
        if full_refresh:
            self.folder = _create_next_generation(self.home, feed, reread)
        self._intake = self.home / _get_intake_generation(self.folder)
        self._found, self._finding = {}, Lock()

        self.deliveries = Table(self._intake / "deliveries")
        self.audit_trail = Table(self._intake / "audit_trail")
        self.alerts = Table(self._intake / "alerts")
        self.raw = Table(self._intake / "raw")

        self.refused_records = Table(self.folder / "refused_records")
        self.cleansed = ReadingsTable(self.folder / "cleansed", feed)
        self.cast_quarantine = Table(self.folder / "cast_quarantine")
        self.buckets = BucketSpec(self.folder / "_buckets")
        self.validated = self._refreshed("validated", utc_date(feed.time))
        self.rule_quarantine = self._refreshed("rule_quarantine", utc_date(feed.time))
        self.anomalies = self._refreshed("anomalies", F.col("date"))
        self.daily_summary = self._refreshed("daily_summary", F.col("date"))
        self.hourly_summary = self._refreshed(
            "hourly_summary", utc_date("period_start")
        )
        # These survive a full refresh, so the delivery numbers that withdrawals reference are stable.
        self.arrivals = Table(self.home / "arrivals")
        self.withdrawals = Table(self.home / "withdrawals")
        self.log = RunLog(self.home / "run_log", name)

    @classmethod
    def stored(cls, root: SharedPath, name: str = "dev") -> Target:
        """Load the current generation using the feed that it was built with."""
        return cls(root, name, _read_pinned_feed(_current(root / name)) or TURBINES)

    def tables(self) -> dict[str, Table]:
        """Return the tables that have at least one batch, keyed by name."""
        return {
            name: attr
            for name, attr in vars(self).items()
            if isinstance(attr, Table) and attr.batches()
        }

    def pin_feed(self) -> None:
        """Pin the feed; raise if it changed, as refreshed days would be inconsistent with the rest."""
        if (self.folder / _FEED).pin(self.feed.to_json()) != self.feed.to_json():
            raise ValueError(
                f"the feed of target {self.name!r} has changed; run a full refresh"
            )

    def pin_header(self, column_names: Sequence[str]) -> None:
        (self._intake / _HEADER).pin(json.dumps(column_names))

    def pinned_header(self) -> list[str] | None:
        """Return the column names that files must have, or None if no run has pinned them yet."""
        header_path = self._intake / _HEADER
        return json.loads(header_path.read_text()) if header_path.exists() else None

    def choose_buckets(
        self, readings: SupportsDaySizes, num_buckets: int | None = None
    ) -> None:
        """Pin the bucket count. A target that already has unbucketed data keeps a single bucket."""
        bucketed_tables = (
            attr for attr in vars(self).values() if isinstance(attr, BucketedTable)
        )
        if not self.buckets.is_chosen() and any(
            table.current_folders() for table in bucketed_tables
        ):
            self.buckets.choose(readings, 1)
        self.buckets.choose(readings, num_buckets)

    def once(self, cache_key: Hashable, compute: Callable[[], object]):
        """Return the result of `compute`, memoized by `cache_key` across all steps of a run."""
        with self._finding:
            if cache_key not in self._found:
                self._found[cache_key] = compute()
            return self._found[cache_key]

    def is_current(self) -> bool:
        """Return whether this is the latest completed generation."""
        return (self.folder / _COMPLETE).exists() and str(_current(self.home)) == str(
            self.folder
        )

    def mark_complete(self) -> None:
        """Mark this generation as complete so that readers and later runs use it."""
        (self.folder / _COMPLETE).pin("")

    def _refreshed(self, name: str, day_col: Column) -> BucketedTable:
        return BucketedTable(
            self.folder / name, day_col, self.feed.entity, self.buckets
        )


def _current(target_dir: SharedPath) -> SharedPath:
    generations = [
        target_dir / f"generation={number}"
        for number in target_dir.numbered("generation")
    ]
    completed = [folder for folder in generations if (folder / _COMPLETE).exists()]
    return completed[-1] if completed else target_dir / "generation=0"


def _create_next_generation(
    target_dir: SharedPath, feed: Feed, reread: bool
) -> SharedPath:
    current_dir = _current(target_dir)
    latest_number = max(target_dir.numbered("generation"), default=-1)
    previous_feed = _read_pinned_feed(current_dir)
    reuse_intake = (
        not reread and previous_feed is not None and previous_feed.names == feed.names
    )

    def resolve_intake(number: int) -> str:
        return (
            _get_intake_generation(current_dir)
            if reuse_intake
            else f"generation={number}"
        )

    latest_dir = target_dir / f"generation={latest_number}"
    has_same_config = _read_pinned_feed(latest_dir) == feed and _get_intake_generation(
        latest_dir
    ) == resolve_intake(latest_number)
    if has_same_config and not (latest_dir / _COMPLETE).exists():
        return latest_dir
    next_dir = target_dir / f"generation={latest_number + 1}"
    (next_dir / _INTAKE).pin(resolve_intake(latest_number + 1))
    return next_dir


def _read_pinned_feed(generation_dir: SharedPath) -> Feed | None:
    feed_path = generation_dir / _FEED
    return Feed.from_json(feed_path.read_text()) if feed_path.exists() else None


def _get_intake_generation(generation_dir: SharedPath) -> str:
    """Return the name of the generation that stores this generation's ingestion tables."""
    pointer_path = generation_dir / _INTAKE
    return (
        pointer_path.read_text()
        if pointer_path.exists()
        else str(generation_dir).rpartition("/")[2]
    )
