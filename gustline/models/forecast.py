"""Forecast next-day mean power from each turbine's own history.

Wind persists for hours and then reverts to the site's mean. A linear regression therefore
combines the previous evening's mean, the previous day's mean and the turbine's long-run average.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import DAY, HOUR, MICROS, micros_into_day
from gustline.functions.stats import linear_predictor
from gustline.operators.joins import union
from gustline.operators.medians import compute_medians
from gustline.operators.timeline import build_usable_timelines
from gustline.sources.folders import materialize
from gustline.sources.tables import read_table

FIRST_FORECAST_DAY = date(2024, 4, 1)
EVENING_HOURS = 3
HISTORY_DAYS = 28
# One spike would dominate a least-squares fit, so daily levels are capped at this multiple of the
# median daily peak in the training period. No readings are dropped.
CEILING_FACTOR = 10
FEATURES = ["day_level", "evening_level", "usual_level"]


def compute_daily_levels(readings: DataFrame) -> DataFrame:
    """Compute the mean, evening mean and peak power for each turbine-day."""
    power = F.col("power_output")
    is_evening = micros_into_day("timestamp") >= (DAY - EVENING_HOURS * HOUR) * MICROS
    return union(
        timeline.rows.groupBy(*timeline.day).agg(
            F.avg(power).alias("avg_power_output"),
            F.avg(F.when(is_evening, power)).alias("evening"),
            F.max(power).alias("peak"),
        )
        for timeline in build_usable_timelines(readings)
    )


def compute_level_ceiling(levels: DataFrame) -> float:
    """Return the cap on daily levels, based on the median peak of days that produced power."""
    producing_df = levels.filter("peak > 0").withColumn("fleet", F.lit(0))
    median_row = compute_medians(producing_df, ["fleet"], F.col("peak"), "peak").first()
    return CEILING_FACTOR * median_row.peak if median_row else float("inf")


def build_lag_features(levels: DataFrame, ceiling: float) -> DataFrame:
    """Build `FEATURES` from earlier days only, dropping days whose previous day has no readings."""
    capped_df = levels.withColumns(
        {
            "level": F.least("avg_power_output", F.lit(ceiling)),
            "evening": F.least(
                F.coalesce("evening", "avg_power_output"), F.lit(ceiling)
            ),
        }
    )
    turbine_window = Window.partitionBy("turbine_id").orderBy(F.unix_date("date"))
    previous_day_window = turbine_window.rangeBetween(-1, -1)
    return capped_df.select(
        "turbine_id",
        "date",
        "avg_power_output",
        F.max("avg_power_output").over(previous_day_window).alias("previous_day_power"),
        "level",
        F.max("level").over(previous_day_window).alias("day_level"),
        F.max("evening").over(previous_day_window).alias("evening_level"),
        F.avg("level")
        .over(turbine_window.rangeBetween(-HISTORY_DAYS, -1))
        .alias("usual_level"),
    ).dropna(subset="previous_day_power")


def forecast_daily_power(
    readings: DataFrame, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast from `first_day` onwards. Without training data, use the previous day's power."""
    levels = materialize(compute_daily_levels(readings))
    is_test = F.col("date") >= F.lit(first_day)
    features_df = materialize(
        build_lag_features(levels, compute_level_ceiling(levels.filter(~is_test)))
    )
    train_df = features_df.filter(~is_test)
    if train_df.isEmpty():
        forecast = F.col("previous_day_power")
    else:
        assembled_df = VectorAssembler(
            inputCols=FEATURES, outputCol="features"
        ).transform(train_df)
        model = LinearRegression(labelCol="level", regParam=1e-3, solver="normal").fit(
            assembled_df
        )
        forecast = F.greatest(
            linear_predictor(FEATURES, model.coefficients, model.intercept), F.lit(0.0)
        )
    return features_df.filter(is_test).select(
        "turbine_id",
        "date",
        "avg_power_output",
        "previous_day_power",
        forecast.alias("forecast_power"),
    )


def next_day_power_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's forecast and actual daily mean power since 1 April 2024."""
    return forecast_daily_power(read_table(spark, data_dir, "typed_readings"))
