"""Estimate expected power from wind speed using the method of bins.

Each turbine type's curve is its median load at knots spaced 0.25 m/s apart. The median is robust
to the idle hours, derated days and spikes that the residuals are meant to expose.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.fleet.register import (
    has_rated_power,
    filter_rated_turbines,
    with_turbine_model,
)
from gustline.functions.stats import clamp
from gustline.operators.joins import skew_safe_join
from gustline.operators.timeline import usable_readings_by_day
from gustline.sources.folders import materialize
from gustline.sources.tables import read_tables

KNOTS_PER_UNIT = 4
# Turbines shut down well below 40 m/s, so faster winds share the last knot.
LAST_KNOT = 40 * KNOTS_PER_UNIT
# Loads are quantized into this many steps to bound the memory needed for each median.
LOAD_STEPS = 500
# Weight of the fleet prior: with this many readings, the type and fleet medians count equally.
PRIOR_READINGS = 2
HOLDOUT_INTERVAL_DAYS = 5

TURBINE_TYPE_COLUMNS = ["model", "rated_power"]


@dataclass(frozen=True)
class PowerCurves:
    """Expected load at each wind speed knot, per turbine type (`by_kind`) and for the `fleet`."""

    by_kind: DataFrame
    fleet: list[float]

    @classmethod
    def fit(cls, readings: DataFrame) -> PowerCurves:
        """Fit in one pass over `with_turbine_type` output, ignoring rows without a rated power."""
        load = F.least(F.col("power_output") / F.col("rated_power"), F.lit(1.0))
        load_counts = materialize(
            filter_rated_turbines(readings)
            .groupBy(
                *TURBINE_TYPE_COLUMNS,
                F.floor(_position() + 0.5).cast("int").alias("knot"),
                (F.floor(load * LOAD_STEPS + 0.5) / LOAD_STEPS).alias("load"),
            )
            .count()
        )
        median = F.percentile("load", 0.5, F.col("count")).alias("load")
        fleet_medians = sorted(load_counts.groupBy("knot").agg(median).collect()) or [
            (0, 0.0)
        ]
        fleet_curve = np.interp(np.arange(LAST_KNOT + 2), *zip(*fleet_medians)).tolist()

        knot = F.col("knot")
        support = F.coalesce("support", F.lit(0))
        type_medians = load_counts.groupBy(*TURBINE_TYPE_COLUMNS, "knot").agg(
            median, F.sum("count").alias("support")
        )
        all_knots = F.explode(F.sequence(F.lit(0), F.lit(LAST_KNOT + 1)))
        blended_load = (
            support * F.coalesce("load", F.lit(0.0))
            + PRIOR_READINGS * _array_literal(fleet_curve)[knot]
        ) / (support + PRIOR_READINGS)
        type_curves = (
            load_counts.select(*TURBINE_TYPE_COLUMNS)
            .distinct()
            .withColumn("knot", all_knots)
            .join(type_medians, [*TURBINE_TYPE_COLUMNS, "knot"], "left")
            .select(*TURBINE_TYPE_COLUMNS, "knot", blended_load.alias("_from"))
            .withColumn(
                "_to",
                F.lead("_from").over(
                    Window.partitionBy(*TURBINE_TYPE_COLUMNS).orderBy("knot")
                ),
            )
        )
        return cls(materialize(type_curves), fleet_curve)

    def with_expected_load(self, readings: DataFrame) -> DataFrame:
        """Add `expected_load` in [0, 1]. Unseen turbine types fall back to the fleet curve."""
        knot = F.col("knot")
        fleet_curve = _array_literal(self.fleet)
        start = F.coalesce("_from", fleet_curve[knot])
        end = F.coalesce("_to", fleet_curve[knot + 1])
        expected_load = clamp(start + (end - start) * (_position() - knot), 0.0, 1.0)
        binned_df = readings.withColumn("knot", F.floor(_position()).cast("int"))
        return skew_safe_join(
            binned_df, self.by_kind, [*TURBINE_TYPE_COLUMNS, "knot"], "left"
        ).select(*readings.columns, expected_load.alias("expected_load"))


def with_turbine_type(
    readings: DataFrame, turbines: DataFrame, *columns: str
) -> DataFrame:
    """Add the normalized `model`, `rated_power` (null if invalid) and any extra `columns`."""
    registry = turbines.withColumn(
        "rated_power", F.when(has_rated_power(), F.col("rated_power"))
    )
    return with_turbine_model(readings, registry, "rated_power", *columns)


def _position() -> Column:
    return F.least(F.col("wind_speed") * KNOTS_PER_UNIT, F.lit(float(LAST_KNOT)))


def _array_literal(values: list[float]) -> Column:
    return F.lit(np.array(values))


def compute_holdout_residuals(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute residuals for every fifth day of the month, using curves fitted on the other days."""
    usable_df = filter_rated_turbines(
        with_turbine_type(usable_readings_by_day(readings), turbines)
    )
    is_holdout = F.dayofmonth("date") % HOLDOUT_INTERVAL_DAYS == 0
    curves = PowerCurves.fit(usable_df.filter(~is_holdout))
    predicted_power = F.col("expected_load") * F.col("rated_power")
    return curves.with_expected_load(usable_df.filter(is_holdout)).select(
        "turbine_id",
        "timestamp",
        "wind_speed",
        "power_output",
        predicted_power.alias("predicted_power"),
        (F.col("power_output") - predicted_power).alias("residual"),
    )


def power_curve_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit power curves and return the predictions and residuals for the holdout readings."""
    return compute_holdout_residuals(
        *read_tables(spark, data_dir, "typed_readings", "turbines")
    )
