"""Score each reading against its entity's daily baseline, and validate readings.

The z-score is (value - mean) / sample standard deviation, with the reading itself included in the
baseline. Days with a single reading or constant values have no score and are never anomalous. One
non-finite value makes every score for that day NaN, which counts as anomalous because the day
needs review either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.clock import utc_date
from gustline.functions.stats import exceeds_threshold, denoise_stddev, z_score
from gustline.operators.joins import union
from gustline.operators.packing import repartition_packed, is_large
from gustline.operators.rules import all_rules_pass, keep
from gustline.operators.timeline import (
    SkewedDays,
    DayPartitions,
    ShardLayout,
    Timeline,
    split_by_skew,
    build_timelines,
)

SCORE_COLUMNS = ["deviation_sigmas", "is_anomaly"]


def context_columns(feed: Feed = TURBINES) -> list[str]:
    """Return the columns needed to verify a flag: daily valid reading count and baseline mean."""
    return ["observations", f"mean_{feed.measure}"]


def flag_anomalies(readings: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Add `deviation_sigmas` and `is_anomaly` to readings without filtering or deduplicating."""
    columns = [*readings.columns, *_anomaly_columns(F.col("_score"), feed)]
    return union(
        with_score(part, "_score", F.col(feed.measure)).rows.select(*columns)
        for part in split_by_skew(readings, feed)
    )


def with_score(
    days: DayPartitions, name: str, value: Column, **aggregates: Column
) -> DayPartitions:
    """Add the z-score of `value` as `name` and its daily mean as `<name>_mean`, ignoring nulls.

    Additional daily `aggregates` are computed in the same pass.
    """
    mean_col = f"{name}_mean"
    days = days.with_day_totals(
        **{mean_col: F.avg(value)},
        _stddev=F.stddev_samp(value),
        _least=F.min(value),
        _greatest=F.max(value),
        **aggregates,
    )
    sigma = denoise_stddev(F.col("_stddev"), F.col("_least"), F.col("_greatest"))
    scored_df = days.rows.withColumn(name, z_score(value, F.col(mean_col), sigma))
    return days.with_rows(scored_df.drop("_stddev", "_least", "_greatest"))


def build_scored_timelines(
    readings: DataFrame,
    feed: Feed = TURBINES,
    crowded: SkewedDays = None,
    shards: ShardLayout | None = None,
) -> list[Timeline]:
    """Build deduplicated timelines with score, anomaly flag and context columns.

    Out-of-bounds rows are retained and affect the daily baseline, unless the feed enforces its
    bounds first.
    """
    in_bounds = all_rules_pass(feed.bounds)
    observations_col, mean_col = context_columns(feed)

    def score_timeline(timeline: Timeline) -> Timeline:
        counts = {observations_col: F.count_if(in_bounds)}
        scored_df = with_score(timeline, "_score", F.col(feed.measure), **counts).rows
        flagged_df = scored_df.select(
            "*", *_anomaly_columns(F.col("_score"), feed)
        ).drop("_score")
        return timeline.with_rows(flagged_df.withColumnRenamed("_score_mean", mean_col))

    timelines = build_timelines(
        readings, feed, in_bounds if feed.bounds_first else None, crowded, shards
    )
    return [score_timeline(timeline) for timeline in timelines]


def build_validated_timelines(
    readings: DataFrame, feed: Feed = TURBINES
) -> list[Timeline]:
    timelines = build_scored_timelines(readings, feed)
    return [
        timeline.with_rows(keep(timeline.rows, feed.bounds)) for timeline in timelines
    ]


def score(
    readings: DataFrame,
    feed: Feed = TURBINES,
    crowded: SkewedDays = None,
    shards: ShardLayout | None = None,
) -> DataFrame:
    """Union `build_scored_timelines` into one DataFrame of input, score and context columns.

    With `shards`, the output is partitioned by day.
    """
    columns = [*readings.columns, *SCORE_COLUMNS, *context_columns(feed)]

    def repartition_if_skewed(timeline: Timeline) -> DataFrame:
        if not (shards and timeline.crowded):
            return timeline.rows
        dated_df = timeline.rows.select(*dict.fromkeys([*columns, "date"]))
        if is_large(dated_df):
            return repartition_packed(dated_df, "date", feed.time)
        return dated_df.hint("rebalance", "date")

    timelines = build_scored_timelines(readings, feed, crowded, shards)
    return union(repartition_if_skewed(timeline)[columns] for timeline in timelines)


def validate(
    readings: DataFrame, feed: Feed = TURBINES, crowded: SkewedDays = None
) -> DataFrame:
    """Return one scored, in-bounds row per key."""
    return keep(score(readings, feed, crowded), feed.bounds)


def list_anomalies(validated: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Return the anomalous rows from `validate`, with their date and context columns."""
    return validated.filter("is_anomaly").select(
        *feed.names,
        utc_date(feed.time).alias("date"),
        "deviation_sigmas",
        *context_columns(feed),
    )


def _anomaly_columns(score: Column, feed: Feed) -> list[Column]:
    return [
        score.alias("deviation_sigmas"),
        exceeds_threshold(score, feed.threshold).alias("is_anomaly"),
    ]
