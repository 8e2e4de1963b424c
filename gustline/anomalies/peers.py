"""Compare turbines with their group, which shares the same weather. Load is power / rated power."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.fleet.register import (
    filter_grouped_turbines,
    filter_rated_turbines,
    join_registry,
)
from gustline.functions.clock import utc_date
from gustline.operators.dedupe import select_usable_readings
from gustline.operators.joins import skew_safe_join, union
from gustline.operators.medians import compute_medians
from gustline.operators.timeline import build_usable_timelines
from gustline.sources.folders import materialize
from gustline.sources.tables import read_tables

MIN_PEERS = 2
# Loads are summed in magnitude bands, each spanning this many powers of two.
_BAND_BITS = 12
# The daily load shortfall tolerated as noise, and the cumulative excess that triggers an alarm.
CUSUM_ALLOWANCE = 0.02
CUSUM_LIMIT = 0.15


def compare_with_peers(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compare each turbine-day's mean load with that of its group peers at the same timestamps.

    The peer total is the group total minus the turbine's own load, which avoids a self-join.
    Loads are summed per magnitude band so that a huge value cannot cause the smaller ones to be
    lost to floating-point rounding.
    """
    group_keys = ["group_id", "timestamp"]
    load = F.col("load")
    registry = filter_grouped_turbines(filter_rated_turbines(turbines))
    loads = (
        join_registry(
            select_usable_readings(readings), registry, "group_id", "rated_power"
        )
        .withColumn("load", F.col("power_output") / F.col("rated_power"))
        .withColumn("band", F.floor(F.log2(load) / _BAND_BITS + 0.5))
    )
    band_window = Window.partitionBy(*group_keys).orderBy("band")
    band_sum, zero = F.sum(load), F.lit(0.0)
    lower_bands_sum = F.sum(band_sum).over(
        band_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    higher_bands_sum = F.sum(band_sum).over(
        band_window.rowsBetween(1, Window.unboundedFollowing)
    )
    band_totals = (
        loads.groupBy(*group_keys, "band")
        .agg(
            (F.sum(F.count("*")).over(Window.partitionBy(*group_keys)) - 1).alias(
                "peers"
            ),
            band_sum.alias("own_band"),
            (
                F.coalesce(lower_bands_sum, zero) + F.coalesce(higher_bands_sum, zero)
            ).alias("other_bands"),
        )
        .filter(F.col("peers") >= MIN_PEERS)
    )
    peer_load = (F.col("own_band") - load + F.col("other_bands")) / F.col("peers")
    return (
        skew_safe_join(loads, band_totals, [*group_keys, "band"])
        .groupBy("turbine_id", utc_date("timestamp").alias("date"), "group_id")
        .agg(
            F.count("*").alias("compared_count"),
            F.avg(load).alias("avg_load"),
            F.avg(peer_load).alias("avg_peer_load"),
        )
        .withColumn("load_ratio", F.try_divide("avg_load", "avg_peer_load"))
    )


def compute_shortfall_cusum(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute a one-sided CUSUM of each turbine's daily load shortfall from its group median.

    The recurrence max(0, previous + step) equals the running sum of steps minus its running
    minimum (capped at 0), so it can be computed with two window functions.
    """
    daily_power = union(
        timeline.rows.groupBy(*timeline.day).agg(F.avg("power_output").alias("power"))
        for timeline in build_usable_timelines(readings)
    )
    loads = materialize(
        join_registry(
            daily_power,
            filter_grouped_turbines(filter_rated_turbines(turbines)),
            "group_id",
            "rated_power",
        ).withColumn("daily_load", F.col("power") / F.col("rated_power"))
    )
    group_keys = ["group_id", "date"]
    cumulative_window = Window.partitionBy("turbine_id").orderBy("date")
    return (
        skew_safe_join(
            loads,
            compute_medians(loads, group_keys, F.col("daily_load"), "usual_load"),
            group_keys,
        )
        .withColumn("shortfall", F.col("usual_load") - F.col("daily_load"))
        .withColumn(
            "drift", F.sum(F.col("shortfall") - CUSUM_ALLOWANCE).over(cumulative_window)
        )
        .withColumn(
            "cusum",
            F.col("drift")
            - F.least(F.min("drift").over(cumulative_window), F.lit(0.0)),
        )
        .select("turbine_id", "date", "daily_load", "shortfall", "cusum")
        .withColumn("is_alarm", F.col("cusum") > CUSUM_LIMIT)
    )


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each turbine with its group peers to separate turbine faults from weather effects."""
    return compare_with_peers(
        *read_tables(spark, data_dir, "typed_readings", "turbines")
    )


def underperformance_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag turbines whose small daily shortfalls against their group accumulate over time."""
    return compute_shortfall_cusum(
        *read_tables(spark, data_dir, "typed_readings", "turbines")
    )
