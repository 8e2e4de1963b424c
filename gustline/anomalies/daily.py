"""Reports on the daily anomaly score: its baselines and the anomalies it flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.stats import exceeds_threshold, sample_stddev
from gustline.operators import scoring
from gustline.operators.joins import union
from gustline.operators.rules import all_rules_pass
from gustline.operators.summary import summary_measures
from gustline.operators.timeline import Timeline, build_timelines
from gustline.sources.tables import read_table

TOP_TURBINES = 10


def compute_baseline_limits(readings: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and anomaly limits of power per turbine-day.

    Out-of-bounds rows are included.
    """
    daily_stats = union(
        timeline.rows.groupBy(*timeline.day).agg(
            F.count("*").alias("reading_count"),
            F.avg("power_output").alias("mean_power"),
            sample_stddev("power_output").alias("sigma_power"),
        )
        for timeline in build_timelines(readings.select(*TURBINES.names))
    )
    mean = F.col("mean_power")
    margin = TURBINES.threshold * F.col("sigma_power")
    return daily_stats.withColumns(
        {"lower_limit": mean - margin, "upper_limit": mean + margin}
    )


def join_anomalies_with_summary(
    readings: DataFrame, feed: Feed = TURBINES
) -> DataFrame:
    """Join each anomaly with the summary of that day's validated readings."""
    aggregations = summary_measures(feed)
    return union(
        timeline.with_day_totals(**aggregations)
        .rows.filter("is_anomaly")
        .select(*feed.key, "date", feed.measure, "deviation_sigmas", *aggregations)
        for timeline in scoring.build_validated_timelines(
            readings.select(*feed.names), feed
        )
    )


def compare_scoring_orders(readings: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Return valid readings flagged by only one of bounds-last and bounds-first scoring."""
    value = F.col(feed.measure)
    in_bounds = all_rules_pass(feed.bounds)
    score_columns = ["sigmas_bounds_last", "sigmas_bounds_first"]
    bounds_last_flag, bounds_first_flag = (
        exceeds_threshold(F.col(name), feed.threshold) for name in score_columns
    )
    flagged_by = (
        F.when(bounds_last_flag, "bounds_last")
        .otherwise("bounds_first")
        .alias("flagged_by")
    )

    def find_mismatches(timeline: Timeline) -> DataFrame:
        timeline = scoring.with_score(timeline, score_columns[0], value)
        timeline = scoring.with_score(
            timeline, score_columns[1], F.when(in_bounds, value)
        )
        mismatches = timeline.rows.filter(
            in_bounds & (bounds_last_flag != bounds_first_flag)
        )
        return mismatches.select(*feed.key, value, *score_columns, flagged_by)

    return union(
        find_mismatches(timeline)
        for timeline in build_timelines(readings.select(*feed.names), feed)
    )


def rank_by_anomaly_share(
    readings: DataFrame, top_n: int = TOP_TURBINES, feed: Feed = TURBINES
) -> DataFrame:
    """Return the `top_n` entities per week, ranked by their share of anomalous readings.

    Spark applies the rank limit within each task, so a week's rows for the whole fleet are never
    shuffled to a single partition.
    """
    metric_columns = ["reading_count", "anomaly_count", "anomaly_share"]
    weekly_counts = union(
        timeline.rows.groupBy(
            F.trunc("date", "week").alias("week_start"), feed.entity
        ).agg(
            F.count("*").alias("reading_count"),
            F.count_if("is_anomaly").alias("anomaly_count"),
        )
        for timeline in scoring.build_validated_timelines(
            readings.select(*feed.names), feed
        )
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("anomaly_share"), F.desc("anomaly_count"), feed.entity
    )
    return (
        weekly_counts.filter("anomaly_count > 0")
        .withColumn("anomaly_share", F.col("anomaly_count") / F.col("reading_count"))
        .select(
            "week_start",
            F.row_number().over(rank_window).alias("rank_no"),
            feed.entity,
            *metric_columns,
        )
        .filter(F.col("rank_no") <= top_n)
    )


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the daily score and anomaly flag to every reading, including duplicates."""
    readings = read_table(spark, data_dir, "typed_readings")
    return scoring.flag_anomalies(readings.select(*TURBINES.names))


def daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and two-sigma limits of power per turbine-day."""
    return compute_baseline_limits(read_table(spark, data_dir, "typed_readings"))


def anomaly_summary_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each anomalous reading with its turbine's daily summary for investigation."""
    return join_anomalies_with_summary(read_table(spark, data_dir, "typed_readings"))


def scoring_order_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose flag depends on whether bounds are enforced before or after scoring."""
    return compare_scoring_orders(read_table(spark, data_dir, "typed_readings"))


def top_anomalous_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten turbines with the highest share of anomalous readings in each week."""
    return rank_by_anomaly_share(read_table(spark, data_dir, "typed_readings"))
