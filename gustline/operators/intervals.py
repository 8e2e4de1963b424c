"""Point-in-interval lookups without a range join.

A range join costs O(timestamps * intervals) for a hot key. Instead, the time axis is bisected
recursively, as in an interval tree, and each interval is assigned to the coarsest split point it
crosses. Left of the split it covers every timestamp from its start onwards; right of it, every
timestamp before its end. Both are running totals, so a timestamp costs one row for each tree level
that its key's intervals use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import utc_date
from gustline.functions.stats import clamp
from gustline.operators.joins import skew_safe_join
from gustline.operators.running import with_running_totals
from gustline.operators.timeline import DayPartitions

# Ticks are epoch microseconds offset to be positive. Open-ended intervals end at `_MAX_TICK`.
_TICK_OFFSET = 1 << 60
_MAX_TICK = 1 << 62


def with_covering_intervals(
    moments: DataFrame,
    intervals: DataFrame,
    key: str,
    time: str,
    start: Column,
    end: Column,
    rank: Column,
) -> DataFrame:
    """Add the number of covering intervals (`cover_count`) and their maximum `rank` (`top_cover`).

    An interval covers the rows with the same `key` whose `time` is in [`start`, `end`); a null end
    is unbounded. `moments` must have one row per `key` and `time`, and is read twice.
    """
    tick_intervals = (
        intervals.select(
            key,
            _to_ticks(start).alias("_start"),
            F.coalesce(_to_ticks(end), F.lit(_MAX_TICK)).alias("_end"),
            rank.alias("top_cover"),
        )
        .filter(F.col(key).isNotNull() & (F.col("_start") < F.col("_end")))
        .withColumn(
            "_level", F.length(F.bin(F.col("_start").bitwiseXOR(F.col("_end")))) - 1
        )
    )
    # Negate positions right of the split so that the same ascending running total works there too.
    endpoints = F.array(
        F.struct(
            _half_index(F.col("_start")).alias("_half"),
            F.col("_start").alias("_position"),
        ),
        F.struct(
            _half_index(F.col("_end")).alias("_half"),
            (1 - F.col("_end")).alias("_position"),
        ),
    )
    endpoint_events = (
        tick_intervals.select(key, "_level", "top_cover", F.inline(endpoints))
        .groupBy(key, "_level", "_half", "_position")
        .agg(F.count("*").alias("cover_count"), F.max("top_cover").alias("top_cover"))
    )

    tick = _to_ticks(F.col(time))
    probes = (
        skew_safe_join(
            moments, tick_intervals.select(key, "_level").distinct(), [key], "left"
        )
        .fillna({"_level": 0})
        .select(
            key,
            "_level",
            _half_index(tick).alias("_half"),
            F.when(_half_index(tick) % 2 == 0, tick)
            .otherwise(-tick)
            .alias("_position"),
            F.lit(0).alias("cover_count"),
            F.struct(*moments.columns).alias("_moment"),
        )
    )
    running_totals = with_running_totals(
        endpoint_events.unionByName(probes, allowMissingColumns=True),
        [key, "_level", "_half"],
        F.col("_position"),
        sums=["cover_count"],
        maxima=["top_cover"],
    )
    return (
        running_totals.filter(F.col("_moment").isNotNull())
        .groupBy("_moment")
        .agg(
            F.sum("cover_count").alias("cover_count"),
            F.max("top_cover").alias("top_cover"),
        )
        .select("_moment.*", "cover_count", "top_cover")
    )


def with_interval_segment(
    partitions: DayPartitions, intervals: DataFrame, start: Column, end: Column
) -> DayPartitions:
    """Add a segment ID, `stretch`, that a day's readings share only if the same intervals cover them.

    Coverage is constant before the day's first interval boundary and from its last one onwards,
    so a single timestamp can represent all the readings in each of those segments.
    """
    boundary = F.unix_micros("_edge")
    entity = partitions.feed.entity
    daily_bounds = (
        intervals.select(entity, F.explode(F.array(start, end)).alias("_edge"))
        .dropna()
        .groupBy(entity, utc_date("_edge").alias("date"))
        .agg((F.min(boundary) - 1).alias("_before"), F.max(boundary).alias("_after"))
    )
    lower, upper = F.col("_before"), F.col("_after")
    segment = F.when(
        lower.isNotNull(), clamp(F.unix_micros(partitions.feed.time), lower, upper)
    )
    if partitions.crowded:
        joined_df = skew_safe_join(
            partitions.rows, daily_bounds, partitions.day, "left"
        )
    else:
        joined_df = partitions.rows.join(daily_bounds, partitions.day, "left")
    return partitions.with_rows(
        joined_df.select(*partitions.rows.columns, segment.alias("stretch"))
    )


def _to_ticks(time: Column) -> Column:
    return F.unix_micros(time) + _TICK_OFFSET


def _half_index(tick: Column) -> Column:
    """Return the index of the bucket holding `tick` at `_level`. Even ones are left of a split."""
    return F.call_function("shiftright", tick, F.col("_level"))
