"""Trailing-week and median baselines, which detect anomalies that the daily z-score misses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.feed import TURBINES
from gustline.functions.stats import (
    exceeds_threshold,
    denoise_stddev,
    sum_squared_deviations,
    z_score,
)
from gustline.operators.joins import union
from gustline.operators.medians import with_day_median
from gustline.operators.timeline import Timeline, build_usable_timelines
from gustline.sources.tables import read_table

BASELINE_DAYS = 7
# Scale factor and standard cut-off for the modified z-score (Iglewicz and Hoaglin, 1993).
MAD_SCALE = 0.6745
ROBUST_THRESHOLD = 3.5


def find_trailing_anomalies(
    readings: DataFrame, lookback_days: int = BASELINE_DAYS
) -> DataFrame:
    """Return usable readings whose power is anomalous against the turbine's preceding days."""
    baseline_columns = ["baseline_count", "baseline_mean", "baseline_sigma"]
    score = z_score(
        F.col("power_output"), F.col("baseline_mean"), F.col("baseline_sigma")
    )
    return union(
        timeline.with_day_facts(_pooled_baselines(timeline, lookback_days))
        .rows.select(
            *TURBINES.key,
            "power_output",
            *baseline_columns,
            score.alias("deviation_sigmas"),
        )
        .filter(exceeds_threshold(F.col("deviation_sigmas"), TURBINES.threshold))
        for timeline in build_usable_timelines(readings)
    )


def _pooled_baselines(timeline: Timeline, lookback_days: int) -> DataFrame:
    """Pool the preceding days' moments, so the window scans daily aggregates, not readings."""
    moments = F.struct(
        F.count("*").alias("size"),
        F.avg("power_output").alias("mean"),
        sum_squared_deviations("power_output").alias("spread"),
        F.min("power_output").alias("least"),
        F.max("power_output").alias("greatest"),
    )
    trailing_window = (
        Window.partitionBy("turbine_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )

    def sum_over_days(term: Callable[[Column], Column]) -> Column:
        return F.aggregate("past", F.lit(0.0), lambda acc, day: acc + term(day))

    count = F.col("baseline_count")
    mean = F.col("baseline_mean")
    total_power = sum_over_days(lambda day: day["size"] * day["mean"])
    sum_of_squares = sum_over_days(
        lambda day: day["spread"] + day["size"] * (day["mean"] - mean) ** 2
    )
    stddev = F.sqrt(F.try_divide(sum_of_squares, count - 1))
    sigma = denoise_stddev(
        stddev, F.array_min("past.least"), F.array_max("past.greatest")
    )
    return (
        timeline.rows.groupBy(*timeline.day)
        .agg(F.collect_list(moments).over(trailing_window).alias("past"))
        .withColumn(
            "baseline_count", sum_over_days(lambda day: day["size"]).cast("long")
        )
        .withColumn("baseline_mean", F.try_divide(total_power, count))
        .select(*timeline.day, count, mean, sigma.alias("baseline_sigma"))
    )


def find_mad_outliers(readings: DataFrame) -> DataFrame:
    """Return usable readings that are outliers by the daily median absolute deviation (MAD).

    A day with a MAD of 0, such as a mostly idle day, has no outliers.
    """
    deviation = F.col("power_output") - F.col("median_power")
    score = F.try_divide(MAD_SCALE * deviation, "mad_power").alias("robust_score")

    def find_outliers(timeline: Timeline) -> DataFrame:
        timeline = with_day_median(timeline, F.col("power_output"), "median_power")
        timeline = with_day_median(timeline, F.abs(deviation), "mad_power")
        scored = timeline.rows.select(
            *TURBINES.key, "power_output", "median_power", "mad_power", score
        )
        return scored.filter(exceeds_threshold(F.col("robust_score"), ROBUST_THRESHOLD))

    return union(
        find_outliers(timeline) for timeline in build_usable_timelines(readings)
    )


def trailing_week_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings against the turbine's previous seven days to detect day-long anomalies."""
    return find_trailing_anomalies(read_table(spark, data_dir, "typed_readings"))


def median_based_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find power outliers using a median/MAD baseline that is robust to outliers."""
    return find_mad_outliers(read_table(spark, data_dir, "typed_readings"))
