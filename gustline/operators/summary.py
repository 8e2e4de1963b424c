"""Standard summary statistics for readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.clock import HOUR, period_start, utc_date
from gustline.operators.joins import union
from gustline.operators.timeline import SkewedDays, build_valid_timelines


def summary_measures(feed: Feed = TURBINES) -> dict[str, Column]:
    """Return aggregates for the scored measure's min and max, each measure's mean, and row count.

    All means are arithmetic, even for compass directions.
    """
    other_measures = [name for name in feed.measures if name != feed.measure]
    return {
        f"min_{feed.measure}": F.min(feed.measure),
        f"max_{feed.measure}": F.max(feed.measure),
        **{f"avg_{name}": F.avg(name) for name in [feed.measure, *other_measures]},
        "reading_count": F.count("*"),
    }


def summarise(
    readings: DataFrame,
    keys: Sequence[Column | str],
    feed: Feed = TURBINES,
    **extra_aggs: Column,
) -> DataFrame:
    """Group by `keys` and compute the summary measures and any `extra_aggs`."""
    aggregates = {**summary_measures(feed), **extra_aggs}
    return readings.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )


def summarise_days(validated: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Aggregate validated readings to one summary row per entity and UTC date."""
    return summarise(validated, [feed.entity, utc_date(feed.time).alias("date")], feed)


def summarise_hours(validated: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Aggregate validated readings to one summary row per entity and UTC hour."""
    hour = period_start(feed.time, HOUR).alias("period_start")
    return summarise(validated, [feed.entity, hour], feed)


def daily_summary(
    readings: DataFrame, feed: Feed = TURBINES, crowded: SkewedDays = None
) -> DataFrame:
    """Filter, deduplicate and aggregate typed readings to one row per entity and UTC date."""
    timelines = build_valid_timelines(readings, feed, crowded)
    return union(summarise(timeline.rows, timeline.day, feed) for timeline in timelines)
