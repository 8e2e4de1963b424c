"""Approximate fleet-wide daily metrics from mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import utc_date
from gustline.operators.dedupe import select_usable_readings
from gustline.sources.tables import read_table

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of a quantile is at most 1/1000.
QUANTILE_ACCURACY = 1_000
# Distinct counts are exact up to 2**14, and have a standard error of 0.8% beyond.
SKETCH_LOG_SIZE = 14


def estimate_daily_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate daily percentiles of power and wind speed over all usable readings."""
    fields = ["power_output", "wind_speed"]
    probabilities = list(QUANTILES.values())
    return (
        select_usable_readings(readings)
        .groupBy(utc_date("timestamp").alias("date"))
        .agg(
            F.count("*").alias("reading_count"),
            *(
                F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
                for name in fields
            ),
        )
        .unpivot(["date", "reading_count"], fields, "field_name", "estimates")
        .select(
            "date",
            "field_name",
            "reading_count",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def estimate_daily_distinct_counts(readings: DataFrame) -> DataFrame:
    """Estimate distinct turbines and readings per day, and turbines over the trailing 7 days.

    Theta sketches keep the smallest hashes, so duplicates and row order do not affect an estimate.
    The 7-day count is a union of the daily sketches, so the input is scanned only once.
    """
    log_size = SKETCH_LOG_SIZE
    daily_sketches = readings.groupBy(utc_date("timestamp").alias("date")).agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg("turbine_id", log_size).alias("turbines"),
        F.theta_sketch_agg(F.xxhash64("turbine_id", "timestamp"), log_size).alias(
            "readings"
        ),
    )

    def current_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("days_later") == 0, value))

    return (
        daily_sketches.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("date", "days_later").alias("date"))
        .agg(
            current_day_value(F.col("row_count")).alias("row_count"),
            current_day_value(F.theta_sketch_estimate("turbines")).alias(
                "turbines_day"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("turbines", log_size)).alias(
                "turbines_week"
            ),
            current_day_value(F.theta_sketch_estimate("readings")).alias(
                "readings_day"
            ),
        )
        .dropna(subset="row_count")
    )


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily fleet power and wind speed percentiles, for monitoring and choosing bounds."""
    return estimate_daily_quantiles(read_table(spark, data_dir, "typed_readings"))


def approx_reporting_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily counts of reporting turbines and distinct readings without deduplicating."""
    return estimate_daily_distinct_counts(read_table(spark, data_dir, "typed_readings"))
