"""Classify faulty turbine-days, using engineers' inspection results as labels.

Each feature measures one failure mode and is 0 for a healthy day. A logistic regression is
therefore sufficient, its coefficients are interpretable, and missing features can default to 0.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.fleet.wind import compute_vane_offsets
from gustline.functions.stats import clamp, linear_predictor
from gustline.models.power_curve import PowerCurves, with_turbine_type
from gustline.operators.joins import union
from gustline.operators.timeline import build_usable_timelines
from gustline.sources.folders import materialize
from gustline.sources.tables import read_tables

FIRST_TEST_DAY = date(2024, 4, 1)
FEATURES = ["shortfall", "surplus", "spike", "idle", "frozen", "misaligned"]
# Every feature indicates a fault, so coefficients have a lower bound. Without it, a failure mode
# absent from the training data would be fitted to noise and could rank below healthy days.
MIN_WEIGHT = 1.0
# Expected load above which a working turbine should clearly be producing power.
_PRODUCING_LOAD_THRESHOLD = 0.02
# Added to the numerator and denominator of the load ratio so that it is near 1 on a windless day.
_CALM_THRESHOLD = 0.002
_FULL_OFFSET_DEGREES = 30


def build_daily_features(
    readings: DataFrame, turbines: DataFrame, curves_before: date = date.max
) -> DataFrame:
    """Compute `FEATURES`, each in [0, 1], for every turbine-day with usable readings.

    Power curves are fitted on the days before `curves_before`.
    """
    speed = F.col("wind_speed")
    lagged_df = union(
        timeline.with_previous("previous_speed", speed).rows.drop("_slice")
        for timeline in build_usable_timelines(readings)
    )
    enriched_df = with_turbine_type(lagged_df, turbines, "group_id")

    load = F.col("power_output") / F.col("rated_power")
    expected_load = F.col("expected_load")
    # Cap the load so one spike cannot look like a full-day surplus. It stays null if unrated.
    capped_load = F.when(load > 2, 2.0).otherwise(load)
    load_ratio = (F.avg(capped_load) + _CALM_THRESHOLD) / (
        F.avg(expected_load) + _CALM_THRESHOLD
    )
    angle = F.radians("wind_direction")
    daily_df = materialize(
        PowerCurves.fit(enriched_df.filter(F.col("date") < F.lit(curves_before)))
        .with_expected_load(enriched_df)
        .groupBy("turbine_id", "date", "group_id")
        .agg(
            (1 - load_ratio).alias("shortfall"),
            (load_ratio - 1).alias("surplus"),
            F.max(capped_load - expected_load).alias("spike"),
            _fraction_where(
                (F.col("power_output") == 0)
                & (expected_load > _PRODUCING_LOAD_THRESHOLD)
            ).alias("idle"),
            _fraction_where((speed == F.col("previous_speed")) & (speed > 0)).alias(
                "frozen"
            ),
            F.avg(F.sin(angle)).alias("east"),
            F.avg(F.cos(angle)).alias("north"),
        )
    )
    misaligned = F.pow(F.col("offset_degrees") / _FULL_OFFSET_DEGREES, 2) * F.col(
        "site_steadiness"
    )
    return (
        compute_vane_offsets(daily_df)
        .withColumn("misaligned", misaligned)
        .select(
            "turbine_id",
            "date",
            *(clamp(F.col(name), 0.0, 1.0).alias(name) for name in FEATURES),
        )
    )


def _fraction_where(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")


def predict_fault_probabilities(
    train_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Train on the `fault_found` labels in `train_df` and add `fault_probability` to `features_df`.

    Unless both classes are present, no classifier can be fitted and every day gets the
    Laplace-smoothed fault rate.
    """
    num_examples, num_faults = train_df.agg(
        F.count("*"), F.count_if("fault_found")
    ).first()
    if num_faults in (0, num_examples):
        return features_df.withColumn(
            "fault_probability", F.lit((num_faults + 1) / (num_examples + 2))
        )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    labelled_df = assembler.transform(
        train_df.withColumn("label", F.col("fault_found").cast("double"))
    )
    lower_bounds = Matrices.dense(1, len(FEATURES), [MIN_WEIGHT] * len(FEATURES))
    model = LogisticRegression(
        regParam=1e-4, standardization=False, lowerBoundsOnCoefficients=lower_bounds
    ).fit(labelled_df)
    log_odds = linear_predictor(FEATURES, model.coefficients, model.intercept)
    return features_df.withColumn("fault_probability", 1 / (1 + F.exp(-log_odds)))


def classify_test_days(
    readings: DataFrame,
    inspections: DataFrame,
    turbines: DataFrame,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train on the inspected days before `first_test_day` and score the remaining ones."""
    labels_df = (
        inspections.dropna(subset="fault_found")
        .groupBy("turbine_id", F.col("inspected_on").alias("date"))
        .agg(F.bool_or("fault_found").alias("fault_found"))
    )
    features_df = build_daily_features(readings, turbines, curves_before=first_test_day)
    examples = materialize(features_df.join(labels_df, ["turbine_id", "date"]))
    is_test = F.col("date") >= F.lit(first_test_day)
    return predict_fault_probabilities(
        examples.filter(~is_test), examples.filter(is_test)
    ).drop(*FEATURES)


def fault_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fault probability and actual label for each inspected day since 1 April 2024."""
    return classify_test_days(
        *read_tables(spark, data_dir, "typed_readings", "inspections", "turbines")
    )
