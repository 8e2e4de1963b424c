"""Detect changes to an input table from its file listing.

A derived table stores statistics for each version of an input file: the days it covers and, per
day, the total row count and the largest row count of any entity. Each file is scanned for these
once. After that it is read only when one of its days is recomputed.

An added file invalidates only the entity-days that it has rows for. The previous contents of a
removed or rewritten file can no longer be read, so its days are recomputed in full.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.clock import utc_date
from gustline.operators import timeline
from gustline.operators.calendar import collect_distinct_days, within_days
from gustline.plans.upsert import AffectedKeys
from gustline.sources import listing
from gustline.sources.buckets import get_bucket_count
from gustline.sources.folders import SharedPath, materialize
from gustline.sources.landing import relative_path
from gustline.sources.store import RefreshBatch, RefreshedTable, get_partition_day
from gustline.sources.tables import SCHEMAS

_FILE_VERSION_COLUMNS = ["_source_file", "size", "modified"]
_LISTING_DIGEST_KEY = "listing"


class InputFileTracker:
    """Compares the current files of input table `name` with those that `table` last processed."""

    def __init__(
        self, table: RefreshedTable, data_dir: str, name: str, feed: Feed = TURBINES
    ):
        self._table = table
        self._schema = SCHEMAS[name]
        self._feed = feed
        self._seen = RefreshedTable(table.folder / "_input_survey")
        self._survey = None
        self._root = SharedPath(table.spark, data_dir) / f"{name}.parquet"
        if self._root.is_file():
            self._root, self._files = (
                SharedPath(table.spark, data_dir),
                self._root.entries(),
            )
        else:
            self._files = [
                file for _, files in listing.walk(self._root) for file in files
            ]

    def change(self) -> RefreshBatch | None:
        """Return a batch with all rows to recompute because of added, modified or removed files.

        If the listing is unchanged, return None without running a Spark job.
        """
        table, stats_table = self._table, self._seen
        listing_df = listing.files_to_df(table.spark, self._files)
        # If a run stopped between writing the two tables, the statistics are stale, so rebuild.
        if not stats_table.has_batch(table.last_batch()):
            self._survey = self._survey_of(listing_df)
            return table.rebuild(self._read(listing_df))
        if stats_table.note(
            table.last_batch(), _LISTING_DIGEST_KEY
        ) == listing.compute_listing_digest(self._files):
            return None

        known_df = stats_table.read()
        added_df = self._survey_of(
            listing_df.join(known_df, _FILE_VERSION_COLUMNS, "anti")
        )
        self._survey = known_df.join(
            listing_df, _FILE_VERSION_COLUMNS, "semi"
        ).unionByName(added_df)
        rebuild_df = known_df.join(
            listing_df, _FILE_VERSION_COLUMNS, "anti"
        ).unionByName(added_df.filter("lacks_entity"))
        rebuild_days = set(collect_distinct_days(rebuild_df, F.col("date")))
        return self._reopen(
            added_df,
            set(collect_distinct_days(added_df, F.col("date"))) - rebuild_days,
            rebuild_days,
        )

    def day_sizes(self) -> dict[str, float]:
        """Estimate each day's size in bytes, as of the last call to `change`."""
        row_fraction = F.col("rows") / F.sum("rows").over(
            Window.partitionBy("_source_file")
        )
        sizes_df = self._survey.withColumn("bytes", row_fraction * F.col("size"))
        return dict(
            sizes_df.groupBy(F.col("date").cast("string")).sum("bytes").collect()
        )

    def crowded_entities(self, batch: RefreshBatch) -> list:
        """Return the skewed entities in `batch`.

        The sum of a day's per-file maximums is an upper bound on any entity's row count for that
        day. The input is scanned for exact counts only if that bound exceeds the skew threshold.
        """
        upper_bounds_df = (
            self._on(set(map(get_partition_day, batch.days)))
            .groupBy("date")
            .sum("busiest")
        )
        if upper_bounds_df.filter(
            F.col("sum(busiest)")
            > timeline.get_skewed_day_rows(upper_bounds_df.sparkSession)
        ).head():
            return timeline.crowded_entities(batch.rows, self._feed)
        return []

    def remember(self) -> None:
        """Save the file statistics, marking the batch from `change` as written to the table."""
        if self._survey is not None:
            metadata = {
                _LISTING_DIGEST_KEY: listing.compute_listing_digest(self._files)
            }
            self._seen.write(
                self._survey, self._table.last_batch(), notes=lambda: metadata
            )

    def _reopen(
        self, added_df: DataFrame, appended_days: set[str], rebuild_days: set[str]
    ) -> RefreshBatch:
        """Build a batch for all of `rebuild_days` and the keys `added_df` affects in `appended_days`."""
        table = self._table
        time_col = self._feed.time
        entity_col = self._feed.entity
        batch_id = table.last_batch() + 1
        existing_days = table.days_since(-1, among=appended_days)
        day_col = utc_date(time_col)
        affected_keys = AffectedKeys(None)
        if existing_days:
            late_df = self._read(added_df).filter(within_days(time_col, existing_days))
            affected_keys = AffectedKeys.by(
                late_df, entity_col, day_col, get_bucket_count(table)
            )
        if affected_keys.pairs is None:
            return RefreshBatch(
                batch_id,
                appended_days | rebuild_days,
                self._rows_on(appended_days | rebuild_days),
            )

        full_days = rebuild_days | (appended_days - existing_days)
        input_df = affected_keys.inside(
            self._rows_on(existing_days), day_col
        ).unionByName(self._rows_on(full_days))
        unchanged_df = affected_keys.outside(table.read(affected_keys.cells), table.day)
        return RefreshBatch(
            batch_id, full_days | affected_keys.cells, input_df, unchanged_df
        )

    def _on(self, days: Collection[str]) -> DataFrame:
        return self._survey.filter(F.col("date").cast("string").isin(sorted(days)))

    def _rows_on(self, days: Collection[str]) -> DataFrame:
        return self._read(self._on(days)).filter(within_days(self._feed.time, days))

    def _read(self, files_df: DataFrame) -> DataFrame:
        file_names = (
            files_df.select("_source_file")
            .distinct()
            .toArrow()["_source_file"]
            .to_pylist()
        )
        paths = listing.escape_glob_paths(self._root, file_names)
        reader = self._table.spark.read.schema(self._schema)
        # Set basePath so that partition columns are still populated from the directory names.
        return reader.option("basePath", str(self._root)).parquet(*paths)

    def _survey_of(self, files_df: DataFrame) -> DataFrame:
        entity_col = F.col(self._feed.entity)
        date_col = utc_date(self._feed.time).alias("date")
        daily_stats_df = (
            self._read(files_df)
            .groupBy(
                F.col("_metadata.file_path").alias("file_path"), date_col, entity_col
            )
            .count()
            .groupBy("file_path", "date")
            .agg(
                F.sum("count").alias("rows"),
                F.max("count").alias("busiest"),
                F.bool_or(entity_col.isNull()).alias("lacks_entity"),
            )
        )
        file_stats_df = daily_stats_df.withColumn(
            "_source_file", relative_path(F.col("file_path"), self._root)
        )
        return materialize(
            files_df.join(file_stats_df.drop("file_path"), "_source_file")
        )
