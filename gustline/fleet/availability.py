"""Sensor availability: downtime, reporting gaps, gap interpolation and site-wide outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.feed import TURBINES
from gustline.fleet.register import filter_grouped_turbines, join_registry
from gustline.functions.clock import DAY, HOUR, MICROS, micros_between
from gustline.operators.calendar import collect_distinct_days, cross_join_days
from gustline.operators.joins import skew_safe_join, union
from gustline.operators.rules import all_rules_pass
from gustline.operators.running import with_running_totals
from gustline.operators.timeline import Timeline, split_by_skew, build_usable_timelines
from gustline.sources.folders import materialize
from gustline.sources.tables import read_tables

# Consecutive readings more than this many reporting intervals apart count as a gap.
GAP_INTERVALS = 1.5
MAX_FILLED_SECONDS = 6 * HOUR


def measure_downtime(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compare valid and expected reading counts per registered turbine and day.

    Covers every day on which the fleet reported. Unlike the daily summary, this includes days on
    which a turbine has no readings.
    """
    day_keys = ["turbine_id", "date"]
    timelines = split_by_skew(readings, where=all_rules_pass(TURBINES.bounds))
    daily_counts = materialize(
        union(
            timeline.rows.groupBy(*day_keys).agg(
                F.count_distinct("timestamp").alias("reading_count")
            )
            for timeline in timelines
        )
    )

    interval = F.col("interval_seconds")
    expected_counts = turbines.withColumn(
        "expected_count", F.when(interval.between(1, DAY), F.floor(DAY / interval))
    )
    count = F.col("reading_count")
    expected = F.col("expected_count")
    capped_count = F.when(expected.isNotNull(), F.least(count, expected))
    return (
        cross_join_days(
            expected_counts, collect_distinct_days(daily_counts, F.col("date"))
        )
        .filter("commissioned_on IS NULL OR date >= commissioned_on")
        .join(daily_counts, day_keys, "left")
        .fillna({"reading_count": 0})
        .select(
            *day_keys,
            count,
            expected,
            (expected - capped_count).alias("missing_count"),
            (capped_count / expected).alias("availability"),
        )
    )


def find_gap_boundaries(timeline: Timeline, turbines: DataFrame) -> DataFrame:
    """Return the readings `before` and `after` each gap, its `micros` and the expected `step`.

    Adjacent readings are paired within each time slice. Only a slice's first and last readings are
    compared across slices, so the window over a turbine's full history stays small.
    """
    reading = F.struct("timestamp", *TURBINES.measures)
    paired = timeline.rows.select(
        "turbine_id",
        reading.alias("before"),
        F.lead(reading).over(timeline.in_order).alias("after"),
        F.lag("timestamp").over(timeline.in_order).isNull().alias("opens"),
    )
    reporting_intervals = turbines.filter("interval_seconds > 0").withColumn(
        "step", F.col("interval_seconds").cast("long") * MICROS
    )
    micros = micros_between("before.timestamp", "after.timestamp")
    is_gap = micros > GAP_INTERVALS * F.col("step")
    is_boundary = F.col("opens") | F.col("after").isNull()
    boundary_window = Window.partitionBy(
        "turbine_id", F.when(~is_boundary, F.col("before.timestamp"))
    )
    next_boundary_reading = F.lead("before").over(
        boundary_window.orderBy("before.timestamp")
    )
    return (
        join_registry(paired, reporting_intervals, "step")
        .filter(is_boundary | is_gap)
        .withColumn("after", F.coalesce("after", next_boundary_reading))
        .filter(is_gap)
        .select("turbine_id", "before", "after", micros.alias("micros"), "step")
    )


def _missed_reading_count() -> Column:
    """Count the expected readings strictly inside a gap, stepping from the gap's start."""
    return F.call_function("div", F.col("micros") - 1, F.col("step"))


def find_gaps(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Return the intervals between usable readings in which a turbine missed readings."""
    return union(
        find_gap_boundaries(timeline, turbines)
        for timeline in build_usable_timelines(readings)
    ).select(
        "turbine_id",
        F.col("before.timestamp").alias("gap_start"),
        F.col("after.timestamp").alias("gap_end"),
        (F.col("micros") / MICROS).alias("gap_seconds"),
        _missed_reading_count().alias("missed_readings"),
    )


def fill_gaps(
    readings: DataFrame, turbines: DataFrame, max_seconds: int = MAX_FILLED_SECONDS
) -> DataFrame:
    """Return the usable readings plus an imputed row for each expected timestamp in a short gap.

    Speed and power are linearly interpolated. Direction is forward-filled because it wraps around
    at 360 degrees.
    """
    timelines = build_usable_timelines(readings)
    elapsed = F.col("number") * F.col("step")

    def interpolate(name: str) -> Column:
        start = F.col("before")[name]
        end = F.col("after")[name]
        return (start + (end - start) * (elapsed / F.col("micros"))).alias(name)

    imputed = (
        union(find_gap_boundaries(timeline, turbines) for timeline in timelines)
        .filter(F.col("micros") <= max_seconds * MICROS)
        .withColumn("number", F.explode(F.sequence(F.lit(1), _missed_reading_count())))
        .select(
            F.timestamp_micros(F.unix_micros("before.timestamp") + elapsed).alias(
                "timestamp"
            ),
            "turbine_id",
            interpolate("wind_speed"),
            "before.wind_direction",
            interpolate("power_output"),
            F.lit(True).alias("is_filled"),
        )
    )
    measured = union(timeline.rows.select(*TURBINES.names) for timeline in timelines)
    return measured.withColumn("is_filled", F.lit(False)).unionByName(imputed)


def merge_outages(gaps: DataFrame, turbines: DataFrame) -> DataFrame:
    """Merge each group's directly or transitively overlapping gaps into incidents.

    A sweep line over start and end events counts the open gaps, which avoids pairwise comparisons.
    An incident begins when a gap starts while no other is open, so gaps that only share an
    endpoint are not merged.
    """
    intervals = gaps.select("turbine_id", "gap_start", "gap_end")
    gaps = materialize(
        join_registry(intervals, filter_grouped_turbines(turbines), "group_id")
    )
    events = F.array(
        F.struct(F.col("gap_start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("gap_end").alias("at"), F.lit(-1).alias("change")),
    )
    net_changes = (
        gaps.select("group_id", F.inline(events))
        .groupBy("group_id", "at")
        .agg(
            F.sum("change").alias("open"),
            F.count_if(F.col("change") > 0).alias("starting"),
        )
    )
    gap_starts = (
        with_running_totals(
            net_changes, ["group_id"], F.unix_micros("at"), sums=["open"]
        )
        .filter("starting > 0")
        .select(
            "group_id",
            F.col("at").alias("gap_start"),
            "open",
            F.when(F.col("open") == F.col("starting"), F.col("at")).alias("started_at"),
        )
    )
    incident_assignments = with_running_totals(
        materialize(gap_starts),
        ["group_id"],
        F.unix_micros("gap_start"),
        maxima=["started_at"],
    )
    return (
        skew_safe_join(gaps, incident_assignments, ["group_id", "gap_start"])
        .groupBy("group_id", "started_at")
        .agg(
            F.max("gap_end").alias("ended_at"),
            F.count("*").alias("gap_count"),
            F.count_distinct("turbine_id").alias("turbine_count"),
            F.max("open").alias("peak_turbines"),
        )
    )


def sensor_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare valid and expected reading counts per turbine and day, including days with none."""
    return measure_downtime(*read_tables(spark, data_dir, "typed_readings", "turbines"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a turbine's sensors missed readings."""
    return find_gaps(*read_tables(spark, data_dir, "typed_readings", "turbines"))


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings plus flagged, interpolated rows for gaps of up to six hours."""
    return fill_gaps(*read_tables(spark, data_dir, "typed_readings", "turbines"))


def outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a group's overlapping gaps into incidents to tell site outages from single failures."""
    readings, turbines = read_tables(spark, data_dir, "typed_readings", "turbines")
    return merge_outages(find_gaps(readings, turbines), turbines)
