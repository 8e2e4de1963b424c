"""Backtest the daily anomaly score against readings labelled by engineers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.stats import exceeds_threshold
from gustline.operators.scoring import validate
from gustline.sources.tables import read_tables

THRESHOLDS = (1.5, 2.0, 2.5, 3.0, 3.5, 4.0)
# Floating-point tolerance, so a score exactly on a threshold is never flagged due to rounding.
_EPSILON = 1e-9


def backtest(
    validated: DataFrame,
    checks: DataFrame,
    thresholds: Sequence[float] = THRESHOLDS,
    feed: Feed = TURBINES,
) -> DataFrame:
    """Compute the flagged count, confusion counts, precision and recall for each threshold.

    A reading is labelled faulty if any check found a fault, and otherwise non-faulty if a check
    found none. Unlabelled readings only contribute to `flagged_count`. All thresholds are
    evaluated in a single pass.
    """
    labels = checks.groupBy(*feed.key).agg(F.bool_or("fault_found").alias("faulty"))
    is_faulty = F.col("faulty")
    true_positives = F.col("caught")

    def count_outcomes(threshold: float) -> Column:
        is_flagged = exceeds_threshold(F.col("deviation_sigmas"), threshold + _EPSILON)
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count_if(is_flagged).alias("flagged_count"),
            F.count_if(is_flagged & is_faulty).alias("caught"),
            F.count_if(is_flagged & ~is_faulty).alias("false_alarms"),
            F.count_if(~is_flagged & is_faulty).alias("missed"),
        )

    return (
        validated.join(labels, feed.key, "left")
        .agg(F.array(*map(count_outcomes, thresholds)).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn(
            "precision",
            F.try_divide(true_positives, true_positives + F.col("false_alarms")),
        )
        .withColumn(
            "recall", F.try_divide(true_positives, true_positives + F.col("missed"))
        )
    )


def anomaly_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the two-sigma rule and five other thresholds against confirmed faults."""
    readings, checks = read_tables(spark, data_dir, "typed_readings", "reading_checks")
    return backtest(validate(readings.select(*TURBINES.names)), checks)
