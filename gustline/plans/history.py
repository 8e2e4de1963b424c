"""Upsert new deliveries into a history table with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.clock import utc_date
from gustline.operators.calendar import collect_distinct_days
from gustline.operators.casting import cleanse
from gustline.operators.dedupe import dedupe
from gustline.operators.rules import keep
from gustline.sources.folders import SharedPath, materialize, resolve_work_folder
from gustline.sources.store import RefreshedTable
from gustline.sources.tables import read_table


class ReadingHistory:
    """A table of valid readings, unique by key. Incoming measures overwrite the stored ones."""

    def __init__(self, folder: SharedPath, feed: Feed = TURBINES):
        self.feed = feed
        self.table = RefreshedTable(folder, utc_date(feed.time))

    def merge(self, delivery_df: DataFrame) -> None:
        """Upsert the valid readings in `delivery_df`, rewriting only the affected day partitions."""
        feed = self.feed
        batch_id = self.table.last_batch() + 1
        valid_df = keep(delivery_df.select(*feed.names), feed.bounds)
        if batch_id == 0:
            merged_df = dedupe(valid_df, feed).withColumn(
                "merge_action", F.lit("inserted")
            )
        else:
            # Coerce the keys to the stored types so the join can reuse the deduplication shuffle.
            valid_df = materialize(
                self.table.read(days=()).select(*feed.names).unionByName(valid_df)
            )
            existing_df = self.table.read(
                collect_distinct_days(valid_df, utc_date(feed.time))
            )
            merged_df = _upsert(existing_df, dedupe(valid_df, feed), feed)
        self.table.write(merged_df.withColumn("_merge", F.lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return all readings with the `merge_action` that the latest merge applied to each."""
        in_latest_merge = F.col("_merge") == self.table.last_batch()
        action = F.when(in_latest_merge, F.col("merge_action")).otherwise("kept")
        return self.table.read().select(*self.feed.names, action.alias("merge_action"))


def _upsert(existing_df: DataFrame, incoming_df: DataFrame, feed: Feed) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    measures = F.struct(*feed.measures)
    output_cols = [
        F.coalesce(new, old)[name].alias(name) if name in feed.measures else name
        for name in feed.names
    ]
    return (
        existing_df.select(*feed.key, measures.alias("old"))
        .join(incoming_df.select(*feed.key, measures.alias("new")), feed.key, "full")
        .select(*output_cols, action.alias("merge_action"))
    )


def history_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge `raw_readings` into a history table seeded from `typed_readings`, and return it."""
    history = ReadingHistory(resolve_work_folder(spark, output) / "history")
    if not history.table.batches():
        history.merge(read_table(spark, data_dir, "typed_readings"))
    history.merge(cleanse(read_table(spark, data_dir, "raw_readings")))
    return history.read()
