"""Variants of the daily turbine summary for other periods, time zones, rollup levels and feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed, Rule
from gustline.fleet.register import UNKNOWN, join_registry
from gustline.functions.clock import HOUR, utc_midnight, period_start, utc_date
from gustline.operators.joins import skew_safe_join, union
from gustline.operators.rules import keep
from gustline.operators.scoring import build_validated_timelines
from gustline.operators.summary import summarise
from gustline.operators.timeline import (
    Timeline,
    usable_readings_by_day,
    build_valid_timelines,
)
from gustline.sources.tables import read_table, read_tables

# Valid IANA names that Java omits from its available zone IDs, although Spark accepts them.
_FIXED_ZONES = ("EST", "HST", "MST")
_FLEET_TABLES = ("typed_readings", "turbines", "turbine_groups")

EVENTS_FEED = Feed(
    fields={"ts": "timestamp", "event_type": "string", "value": "double"},
    entity="event_type",
    time="ts",
    measure="value",
    bounds=(Rule("valid_value", "value >= 0 AND value < double('Infinity')", "value"),),
    bounds_first=True,
)


def summarise_periods(
    readings: DataFrame,
    periods: Sequence[str] = ("hour", "week", "month"),
    feed: Feed = TURBINES,
) -> DataFrame:
    """Summarise the valid readings by UTC hour, day, week, month, quarter or year."""
    if unknown := set(periods) - {"hour", "day", "week", "month", "quarter", "year"}:
        raise ValueError(f"unknown periods: {sorted(unknown)}")
    keys = ["period", "period_start", feed.entity]

    def period_struct(period: str, start: Column) -> Column:
        return F.struct(F.lit(period).alias("period"), start.alias("period_start"))

    def summarise_timeline(timeline: Timeline) -> list[DataFrame]:
        # Including the date in the grouping keys avoids another shuffle for intraday periods.
        intraday_starts = {
            "hour": period_start(feed.time, HOUR),
            "day": utc_midnight("date"),
        }
        intraday_periods = [
            period_struct(name, intraday_starts[name])
            for name in periods
            if name in intraday_starts
        ]
        multi_day_periods = [
            period_struct(name, utc_midnight(F.trunc("date", name)))
            for name in periods
            if name not in intraday_starts
        ]
        return [
            summarise(
                timeline.rows.select("*", F.inline(F.array(*period_structs))),
                group_keys,
                feed,
            ).drop("date")
            for period_structs, group_keys in [
                (intraday_periods, [*keys, "date"]),
                (multi_day_periods, keys),
            ]
            if period_structs
        ]

    return union(
        summary
        for timeline in build_valid_timelines(readings, feed)
        for summary in summarise_timeline(timeline)
    )


def summarise_local_days(
    readings: DataFrame, turbines: DataFrame, groups: DataFrame
) -> DataFrame:
    """Summarise the usable readings by each turbine's local date, using UTC for unknown zones."""
    is_valid_zone = F.array_contains(
        _iana_zones(readings.sparkSession), F.col("time_zone")
    )
    zones = groups.filter(is_valid_zone).select("group_id", "time_zone")
    with_time_zone = join_registry(
        usable_readings_by_day(readings),
        skew_safe_join(turbines, zones, ["group_id"]),
        "time_zone",
        how="left",
    ).fillna({"time_zone": "UTC"})
    local_date = utc_date(F.from_utc_timestamp("timestamp", F.col("time_zone")))
    return summarise(
        with_time_zone, ["turbine_id", local_date.alias("local_date"), "time_zone"]
    )


def _iana_zones(spark: SparkSession) -> Column:
    """Return the zone names Spark supports, excluding offsets such as "+02:00" and SystemV IDs."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    iana_names = [name for name in zone_ids if not name.startswith("SystemV/")]
    return F.split(F.lit(",".join([*iana_names, *_FIXED_ZONES])), ",")


def roll_up_fleet(
    readings: DataFrame, turbines: DataFrame, groups: DataFrame
) -> DataFrame:
    """Roll up weekly metrics to the group, region and fleet levels.

    Readings are pre-aggregated per turbine and week, which keeps the joins small and makes the row
    count equal to the distinct turbine count.
    """
    weekly_totals = (
        usable_readings_by_day(readings)
        .groupBy("turbine_id", F.trunc("date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("readings"),
            F.max("power_output").alias("peak"),
            F.sum("power_output").alias("power"),
            F.sum("wind_speed").alias("speed"),
        )
    )
    registry = skew_safe_join(
        turbines, groups.select("group_id", "region_name"), ["group_id"], "left"
    )
    units_by_level = {
        "group": F.coalesce(F.col("group_id").cast("string"), F.lit(UNKNOWN)),
        "region": F.coalesce("region_name", F.lit(UNKNOWN)),
        "fleet": F.lit("all"),
    }
    level_map = F.create_map(
        *(
            expr
            for level, unit in units_by_level.items()
            for expr in (F.lit(level), unit)
        )
    )
    count = F.sum("readings")
    return (
        join_registry(weekly_totals, registry, "group_id", "region_name", how="left")
        .select("*", F.explode(level_map).alias("rollup_level", "unit_name"))
        .groupBy("rollup_level", "unit_name", "week_start")
        .agg(
            F.count("*").alias("turbine_count"),
            count.alias("reading_count"),
            F.max("peak").alias("max_power_output"),
            (F.sum("power") / count).alias("avg_power_output"),
            (F.sum("speed") / count).alias("avg_wind_speed"),
        )
    )


def compute_daily_scores(readings: DataFrame, feed: Feed) -> DataFrame:
    """Validate and score any typed feed, and summarise it by day with an `anomaly_count`."""
    complete_readings = keep(readings.select(*feed.names), feed.required)
    return union(
        summarise(
            timeline.rows, timeline.day, feed, anomaly_count=F.count_if("is_anomaly")
        )
        for timeline in build_validated_timelines(complete_readings, feed)
    )


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each turbine's readings by hour, week and month."""
    return summarise_periods(read_table(spark, data_dir, "typed_readings"))


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each turbine's readings by local calendar day, accounting for daylight saving."""
    return summarise_local_days(*read_tables(spark, data_dir, *_FLEET_TABLES))


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly power and wind metrics at the group, region and fleet levels."""
    return roll_up_fleet(*read_tables(spark, data_dir, *_FLEET_TABLES))


def other_feed_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, score and summarise the `events` feed, which has a different schema."""
    return compute_daily_scores(read_table(spark, data_dir, "events"), EVENTS_FEED)
