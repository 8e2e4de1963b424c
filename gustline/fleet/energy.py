"""Energy production and losses, computed from irregularly sampled power readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.fleet.register import filter_rated_turbines, join_registry
from gustline.functions.clock import DAY, HOUR, MICROS, micros_between, micros_into_day
from gustline.operators.intervals import with_covering_intervals, with_interval_segment
from gustline.operators.joins import union
from gustline.operators.medians import with_group_median
from gustline.operators.timeline import Timeline, build_usable_timelines
from gustline.sources.folders import materialize
from gustline.sources.tables import read_tables

_HOUR_MICROS = HOUR * MICROS
# A reading is considered stale after one hour and is not carried forward any further.
MAX_HOLD_MICROS = _HOUR_MICROS
SPEED_BIN_WIDTH = 0.5


def integrate_power(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute covered hours, energy and capacity factor per turbine and UTC date.

    Each reading's power is held constant until the next reading, for at most one hour. Intervals
    that cross midnight are split between the two dates.
    """
    slices = union(
        _aggregate_slices(timeline) for timeline in build_usable_timelines(readings)
    )

    # Only a slice's last reading depends on another slice or can be held past midnight.
    next_slice_start = F.lead("first_at").over(
        Window.partitionBy("turbine_id").orderBy("first_at")
    )
    hold_micros = F.col("held")
    power = F.col("last_power")
    same_day_micros = F.least(hold_micros, DAY * MICROS - micros_into_day("last_at"))
    contributions = F.array(
        _daily_contribution(
            F.col("date"),
            F.col("micros") + same_day_micros,
            F.col("work") + power * same_day_micros,
        ),
        _daily_contribution(
            F.date_add("date", 1),
            hold_micros - same_day_micros,
            power * (hold_micros - same_day_micros),
        ),
    )
    daily_totals = (
        slices.withColumn("held", _hold_micros("last_at", next_slice_start))
        .select("turbine_id", F.inline(contributions))
        .filter("micros > 0")
        .groupBy("turbine_id", "date")
        .agg(
            (F.sum("micros") / _HOUR_MICROS).alias("covered_hours"),
            (F.sum("work") / _HOUR_MICROS).alias("energy_mwh"),
        )
    )
    capacity = F.col("rated_power") * F.col("covered_hours")
    return (
        join_registry(
            daily_totals, filter_rated_turbines(turbines), "rated_power", how="left"
        )
        .withColumn("capacity_factor", F.try_divide("energy_mwh", capacity))
        .drop("rated_power")
    )


def attribute_losses(readings: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute actual, expected and lost energy per turbine, UTC date and cause.

    Expected power is the turbine's median positive power in the same wind speed bin. The cause is
    'service' during any visit, otherwise 'standstill' at zero power, otherwise 'running'. Each
    reading is held until the next, for at most one hour, and is attributed to its own date.
    """
    speed = F.col("wind_speed")
    power = F.col("power_output")
    hours = F.col("hours")
    visit_bounds = F.col("opened_at"), F.col("closed_at")
    with_durations = materialize(
        union(
            with_interval_segment(
                timeline.with_next_time("following"), visits, *visit_bounds
            ).rows.select(
                *timeline.day,
                "timestamp",
                "stretch",
                power,
                (speed - speed % SPEED_BIN_WIDTH).alias("speed_bin"),
                (_hold_micros("timestamp", F.col("following")) / _HOUR_MICROS).alias(
                    "hours"
                ),
            )
            for timeline in build_usable_timelines(readings)
        )
    )
    metrics = {
        "held_hours": hours,
        "energy_mwh": power * hours,
        "expected_mwh": F.coalesce("usual", F.lit(0.0)) * hours,
    }
    # Pre-aggregate readings that must share a cause before matching them to service visits.
    segments = materialize(
        with_group_median(
            with_durations,
            "turbine_id",
            ["speed_bin"],
            F.when(power > 0, power),
            "usual",
        )
        .groupBy("turbine_id", "date", "stretch", (power == 0).alias("idle"))
        .agg(
            F.min("timestamp").alias("since"),
            *(F.sum(expr).alias(name) for name, expr in metrics.items()),
        )
        .drop("stretch")
    )
    cause = F.when(F.col("cover_count") > 0, "service").when(
        F.col("idle"), "standstill"
    )
    return (
        with_covering_intervals(
            segments, visits, "turbine_id", "since", *visit_bounds, F.lit(0)
        )
        .groupBy("turbine_id", "date", cause.otherwise("running").alias("cause"))
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("lost_mwh", F.col("expected_mwh") - F.col("energy_mwh"))
    )


def _aggregate_slices(timeline: Timeline) -> DataFrame:
    """Sum hold time and energy per slice, returning the last reading separately from the sums."""
    next_timestamp = F.col("following")
    hold_micros = F.when(
        next_timestamp.isNotNull(), _hold_micros("timestamp", next_timestamp)
    ).otherwise(0)
    return (
        timeline.rows.withColumn(
            "following", F.lead("timestamp").over(timeline.in_order)
        )
        .groupBy(*timeline.slice)
        .agg(
            F.sum(hold_micros).alias("micros"),
            F.sum(hold_micros * F.col("power_output")).alias("work"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.max_by("power_output", "timestamp").alias("last_power"),
        )
        .drop("_slice")
    )


def _hold_micros(start: str, end: Column) -> Column:
    return F.least(micros_between(start, end), F.lit(MAX_HOLD_MICROS))


def _daily_contribution(date: Column, micros: Column, energy: Column) -> Column:
    return F.struct(date.alias("date"), micros.alias("micros"), energy.alias("work"))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy in MWh and capacity factor per turbine and day."""
    return integrate_power(*read_tables(spark, data_dir, "typed_readings", "turbines"))


def lost_energy_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's energy loss relative to its own power curve, broken down by cause."""
    return attribute_losses(
        *read_tables(spark, data_dir, "typed_readings", "service_visits")
    )
