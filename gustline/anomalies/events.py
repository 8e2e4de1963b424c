"""Detect anomaly episodes, stuck sensors and stoppages, and match events to service visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.clock import HOUR, seconds_between
from gustline.operators.intervals import with_covering_intervals
from gustline.operators.joins import union
from gustline.operators.runs import find_runs
from gustline.operators.scoring import validate, build_validated_timelines
from gustline.operators.timeline import build_usable_timelines
from gustline.sources.folders import materialize
from gustline.sources.tables import read_table, read_tables

EPISODE_STEP_SECONDS = HOUR
STUCK_FIELDS = ("wind_speed", "wind_direction")
STUCK_READINGS = 6
STUCK_SECONDS = 3 * HOUR
# Wind speeds (m/s) safely between cut-in and cut-out, where any working turbine produces power.
OPERATING_WIND_RANGE = (5, 22)
STOPPAGE_STEP_SECONDS = 2 * HOUR


def find_episodes(readings: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Find runs of consecutive anomalous readings with gaps of at most one hour."""
    episodes = union(
        find_runs(
            timeline,
            label=F.col("is_anomaly"),
            wanted=F.col("label"),
            max_step_seconds=EPISODE_STEP_SECONDS,
            peak=F.abs("deviation_sigmas"),
        )
        for timeline in build_validated_timelines(readings.select(*feed.names), feed)
    )
    return episodes.select(
        feed.entity,
        "started_at",
        "ended_at",
        "reading_count",
        F.col("peak").alias("peak_sigmas"),
    )


def find_stuck_sensors(readings: DataFrame) -> DataFrame:
    """Find runs of constant wind speed or direction over at least six readings and three hours."""
    is_stuck = (F.col("reading_count") >= STUCK_READINGS) & (
        seconds_between("started_at", "ended_at") >= STUCK_SECONDS
    )
    return union(
        find_runs(timeline, F.col(field_name), is_stuck).select(
            "turbine_id",
            F.lit(field_name).alias("field_name"),
            "started_at",
            "ended_at",
            F.col("label").cast("double").alias("stuck_value"),
            "reading_count",
        )
        for timeline in build_usable_timelines(readings)
        for field_name in STUCK_FIELDS
    )


def find_stoppages(readings: DataFrame) -> DataFrame:
    """Find runs of at least two consecutive zero-power readings within the operating wind range.

    The daily score misses long stoppages because zero output becomes that day's baseline.
    """
    is_stopped = (F.col("power_output") == 0) & F.col("wind_speed").between(
        *OPERATING_WIND_RANGE
    )
    run_filter = F.col("label") & (F.col("reading_count") >= 2)
    stoppages = union(
        find_runs(
            timeline,
            is_stopped,
            run_filter,
            STOPPAGE_STEP_SECONDS,
            peak=F.col("wind_speed"),
        )
        for timeline in build_usable_timelines(readings)
    )
    max_wind_speed = F.col("peak").alias("max_wind_speed")
    return stoppages.select(
        "turbine_id", "started_at", "ended_at", "reading_count", max_wind_speed
    )


def with_service_visits(
    events: DataFrame, time_column: str, visits: DataFrame
) -> DataFrame:
    """Add the count of the turbine's visits open at `time_column` and the last one opened."""
    joined = with_covering_intervals(
        materialize(events),
        visits,
        key="turbine_id",
        time=time_column,
        start=F.col("opened_at"),
        end=F.col("closed_at"),
        rank=F.struct("opened_at", "visit_id", "visit_kind"),
    )
    return joined.select(
        *events.columns,
        F.col("cover_count").alias("visit_count"),
        "top_cover.visit_id",
        "top_cover.visit_kind",
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalous readings into episodes so each event is investigated once."""
    return find_episodes(read_table(spark, data_dir, "typed_readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck wind sensors, whose values pass all bounds checks but stop changing."""
    return find_stuck_sensors(read_table(spark, data_dir, "typed_readings"))


def anomalies_during_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anomaly with the service visit that was open at the time, if any."""
    readings, visits = read_tables(spark, data_dir, "typed_readings", "service_visits")
    anomalies = validate(readings.select(*TURBINES.names)).filter("is_anomaly")
    scores = anomalies.select(*TURBINES.key, "power_output", "deviation_sigmas")
    return with_service_visits(scores, "timestamp", visits)


def turbine_stoppages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stoppages at operating wind speeds, with any service visit open when they started."""
    readings, visits = read_tables(spark, data_dir, "typed_readings", "service_visits")
    return with_service_visits(find_stoppages(readings), "started_at", visits)
