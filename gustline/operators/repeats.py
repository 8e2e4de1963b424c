"""Count duplicate keys and select duplicate or invalid readings for quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.csv_text import concat_matching_labels
from gustline.operators.joins import union
from gustline.operators.rules import REASONS_COLUMN, failures_by_reason
from gustline.operators.timeline import (
    SLICES_PER_DAY,
    SkewedDays,
    DayPartitions,
    replicate_across_slices,
    split_by_skew,
)
from gustline.sources.folders import materialize

DUPLICATE = "duplicate"
# Maximum number of hot keys whose counts are broadcast. Above this, a salted join is used.
MAX_BROADCAST_KEYS = 10_000


def with_duplicate_count(
    readings: DataFrame, feed: Feed = TURBINES, crowded: SkewedDays = None
) -> DataFrame:
    """Add `copies`, the number of rows that share the row's key."""
    parts = split_by_skew(readings, feed, crowded=crowded)
    return union(
        _add_duplicate_count(part).select(*readings.columns, "copies") for part in parts
    )


def _add_duplicate_count(part: DayPartitions) -> DataFrame:
    key_cols = [*part.day, part.feed.time]
    if not part.crowded:
        return part.rows.withColumn(
            "copies", F.count("*").over(Window.partitionBy(*key_cols))
        )

    # A hot key has more duplicates than there are slices, so the salted counts never have more
    # rows than the input.
    counts_df = part.rows.groupBy(*key_cols).agg(F.count("*").alias("copies"))
    hot_keys_df = materialize(counts_df.filter(F.col("copies") > SLICES_PER_DAY))
    if hot_keys_df.count() <= MAX_BROADCAST_KEYS:
        joined_df = part.rows.join(F.broadcast(hot_keys_df), key_cols, "left")
    else:
        joined_df = part.rows.join(
            replicate_across_slices(hot_keys_df).hint("merge"),
            [*key_cols, "_slice"],
            "left",
        )
    # Hot keys are already counted, so salt them by slice to spread their rows across tasks.
    salted_window = Window.partitionBy(
        *key_cols, F.when(F.col("copies").isNotNull(), F.col("_slice"))
    )
    return joined_df.withColumn(
        "copies", F.coalesce("copies", F.count("*").over(salted_window))
    )


def suspect_readings(
    readings: DataFrame, feed: Feed = TURBINES, crowded: SkewedDays = None
) -> DataFrame:
    """Return readings that are out of bounds or have a duplicate key, with the failure reasons.

    Every row of a duplicated key is included, even the one that validation keeps.
    """
    reasons = {**failures_by_reason(feed.bounds), DUPLICATE: F.col("copies") > 1}
    return (
        with_duplicate_count(readings, feed, crowded)
        .select(
            *readings.columns, concat_matching_labels(reasons).alias(REASONS_COLUMN)
        )
        .filter(F.col(REASONS_COLUMN) != "")
    )
