"""Deduplicate resent readings to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.operators.joins import union
from gustline.operators.rules import any_rule_fails, is_usable
from gustline.operators.sizing import task_rows, split_skewed_keys


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to `order_by`.

    Spark applies the rank limit within each task before the shuffle, so a key with millions of
    duplicates shuffles only one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def first_per_key_salted(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Apply `first_per_key` with bounded task sizes. Triggers a Spark job.

    The pre-shuffle rank limit makes each task sort everything it scans. For large inputs that only
    pays off for skewed keys; the remaining keys are sorted once, after the shuffle.
    """
    skew_split = split_skewed_keys(df, keys)
    is_large = skew_split.size > task_rows(df.sparkSession)
    parts = [skew_split.light, skew_split.heavy] if is_large else [df]
    return union(
        first_per_key(part, keys, order_by) for part in parts if part is not None
    )


def dedupe_order(readings: DataFrame, feed: Feed = TURBINES) -> list[Column | str]:
    """Return the sort order for deduplication: in-bounds rows first, then ascending measures.

    The remaining columns break ties, so the result is deterministic across task retries.
    """
    tiebreakers = [name for name in readings.columns if name not in feed.fields]
    return [any_rule_fails(feed.bounds), *feed.measures, *tiebreakers]


def dedupe(readings: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Keep one whole row per entity and timestamp, regardless of arrival order."""
    return first_per_key_salted(readings, feed.key, dedupe_order(readings, feed))


def select_usable_readings(readings: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Select the feed's fields for in-bounds, finite readings, deduplicated by key."""
    usable_df = readings.select(*feed.names).filter(is_usable(feed))
    return first_per_key(usable_df, feed.key, feed.measures)
