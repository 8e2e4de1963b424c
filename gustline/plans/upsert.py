"""Refreshing only what new rows touch.

Late rows reopen many days, but each for only a few turbines. Only these are shuffled and derived
again. The other rows of their buckets are copied into the new version without a shuffle, and the
day's other buckets are neither read nor written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.operators.summary import daily_summary
from gustline.sources.buckets import (
    BucketedTable,
    get_bucket_count,
    compute_partition_name,
)
from gustline.sources.readings import ReadingsTable
from gustline.sources.store import (
    RefreshBatch,
    RefreshedTable,
    Table,
    get_partition_day,
)

# The most keys that are broadcast, at about 20 bytes each. With more, picking their rows out would
# cost the shuffle that it is meant to save, so the days are taken whole.
MAX_TOUCHED = 1_000_000
# Up to this many keys are also named in the scan, which then skips what holds none of them.
MAX_PUSHDOWN_KEYS = 200


@dataclass(frozen=True)
class AffectedKeys:
    """The values of one `key` column on each `_day` that some rows have, or None for all.

    `cells` are where those pairs lie in a table with a given number of buckets.
    """

    pairs: DataFrame | None
    cells: frozenset[str] = frozenset()
    few_keys: Column | None = None

    @classmethod
    def by(
        cls, rows: DataFrame, key: str, day: Column, buckets: int = 1
    ) -> AffectedKeys:
        """Runs one job."""
        pairs = rows.select(key, day.alias("_day")).distinct()
        pairs = pairs.withColumn(
            "_cell", compute_partition_name(key, F.col("_day"), buckets)
        )
        found = pairs.limit(MAX_TOUCHED + 1).toArrow()
        if found.num_rows > MAX_TOUCHED:
            return cls(None)
        keys = found[key].unique()
        return cls(
            rows.sparkSession.createDataFrame(found.select([key, "_day"])),
            frozenset(found["_cell"].unique().to_pylist()),
            (
                F.col(key).isin(keys.to_pylist())
                if len(keys) <= MAX_PUSHDOWN_KEYS
                else None
            ),
        )

    def inside(self, rows: DataFrame, day: Column) -> DataFrame:
        near = rows if self.few_keys is None else rows.filter(self.few_keys)
        return rows if self.pairs is None else self._join(near, day, "left_semi")

    def outside(self, rows: DataFrame, day: Column) -> DataFrame:
        return self._join(rows, day, "left_anti")

    def _join(self, rows: DataFrame, day: Column, how: str) -> DataFrame:
        joined = rows.withColumn("_day", day).join(
            F.broadcast(self.pairs), self.pairs.columns, how
        )
        return joined.select(*rows.columns)


def plan_incremental_change(
    table: RefreshedTable,
    source: Table,
    key: str,
    touched_in: Callable[[set[str]], AffectedKeys] | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> RefreshBatch | None:
    """What `table` has to derive from `source`: new days, and the touched keys of reopened ones.

    `touched_in` tells what has changed in those days; by default it is the source's new rows.
    `prepare` is applied to all source rows first, and may add the key.
    """
    change = table.pending(source)
    if change is None:
        return None
    reopened = table.days_since(-1, among=change.days)
    touched = AffectedKeys(None)
    if reopened and touched_in:
        touched = touched_in(reopened)
    elif reopened:
        late = prepare(source.read_since(table.last_batch(), reopened))
        touched = AffectedKeys.by(late, key, source.day, get_bucket_count(table))
    if touched.pairs is None:
        return RefreshBatch(change.batch, change.days, prepare(change.rows))

    fresh = change.days - reopened
    cells = touched.cells
    stored = source.read(
        cells
        if isinstance(source, BucketedTable)
        else set(map(get_partition_day, cells))
    )
    rows = touched.inside(prepare(stored), source.day).unionByName(
        prepare(source.read(fresh))
    )
    return RefreshBatch(
        change.batch, fresh | cells, rows, touched.outside(table.read(cells), table.day)
    )


def upsert_summary(
    summary: RefreshedTable, readings: ReadingsTable, feed: Feed = TURBINES
) -> None:
    """Insert or replace the summary rows of the entity-days that have new `readings`."""
    if change := plan_incremental_change(summary, readings, feed.entity):
        crowded = readings.crowded_entities(set(map(get_partition_day, change.days)))
        summary.apply(change, daily_summary(change.rows, feed, crowded))
