"""Unsupervised anomaly detection on each turbine's wind speed, direction and power.

The joint density has two factors: the frequency of the wind conditions, from a histogram over
direction and speed, and the likelihood of the power given that wind, from a Laplace distribution
around the power curve. Each yields a surprise, the log of how much rarer the reading is than a
typical one, and the anomaly score is their sum. This catches anomalies that univariate bounds
miss, such as full power in calm conditions or zero power in good wind.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.fleet.wind import compass_sector, speed_class
from gustline.models.power_curve import PowerCurves, with_turbine_type
from gustline.operators.joins import skew_safe_join
from gustline.operators.timeline import usable_readings_by_day
from gustline.sources.tables import read_tables

# A reading is anomalous if it is 100,000 times rarer than a typical one.
SCORE_THRESHOLD = math.log(100_000)
# As fractions of rated power: the minimum residual scale, and the cap on each residual used in it.
MIN_RESIDUAL_SCALE = 0.005
RESIDUAL_CAP = 0.1


def score_multivariate_anomalies(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Return each usable reading with its wind and power surprises, anomaly score and flag.

    Turbines without a rated power have no load to compare, so they are scored on wind alone.
    """
    usable_df = with_turbine_type(usable_readings_by_day(readings), turbines)
    expected_power = F.col("expected_load") * F.col("rated_power")
    residuals_df = (
        PowerCurves.fit(usable_df)
        .with_expected_load(usable_df)
        .withColumns(
            {
                "expected_power": expected_power,
                "miss": F.abs(F.col("power_output") - expected_power)
                / F.col("rated_power"),
                "sector": compass_sector(),
                "speed_class": speed_class(),
            }
        )
    )

    bin_keys = ["turbine_id", "sector", "speed_class"]
    count = F.count("*")
    speed_class_window = Window.partitionBy("turbine_id", "speed_class")
    capped_residual_sum = F.sum(F.least("miss", F.lit(RESIDUAL_CAP)))
    residual_scale = F.sum(capped_residual_sum).over(speed_class_window) / F.sum(
        count
    ).over(speed_class_window)
    bin_stats = residuals_df.groupBy(*bin_keys).agg(
        F.log(F.max(count).over(Window.partitionBy("turbine_id")) / count).alias(
            "wind_surprise"
        ),
        (residual_scale + MIN_RESIDUAL_SCALE).alias("scatter"),
    )

    score = F.col("wind_surprise") + F.coalesce("power_surprise", F.lit(0.0))
    return (
        skew_safe_join(residuals_df, bin_stats, bin_keys)
        .withColumn("power_surprise", F.col("miss") / F.col("scatter"))
        .select(
            "timestamp",
            "turbine_id",
            "wind_speed",
            "wind_direction",
            "power_output",
            "expected_power",
            "wind_surprise",
            "power_surprise",
            score.alias("anomaly_score"),
            (score > SCORE_THRESHOLD).alias("is_anomaly"),
        )
    )


def multivariate_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every usable reading by how unusual its wind and power together are for its turbine."""
    return score_multivariate_anomalies(
        *read_tables(spark, data_dir, "typed_readings", "turbines")
    )
