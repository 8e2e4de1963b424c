"""Wind direction statistics, vane misalignment, wind roses and power curves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.fleet.register import (
    filter_grouped_turbines,
    with_turbine_model,
    join_registry,
)
from gustline.functions.stats import sample_stddev
from gustline.operators.joins import skew_safe_join, union
from gustline.operators.medians import compute_medians
from gustline.operators.timeline import usable_readings_by_day, build_usable_timelines
from gustline.sources.folders import materialize
from gustline.sources.tables import read_table, read_tables

# Tolerance: shorter mean vectors have no direction, and angles this close to north snap to 0.
_EPSILON = 1e-6
SECTOR_DEGREES = 30
SPEED_CLASS_WIDTH = 5
TOP_SPEED_CLASS = 4
CURVE_BIN_WIDTH = 0.5
# A vane is checked against at least this many peers, and only on days with a steady direction.
MIN_VANE_PEERS = 2
MIN_STEADINESS = 0.5
MAX_VANE_OFFSET = 15


def compass_sector() -> Column:
    """Return the wind direction's compass sector, from 0 (centred on north) to 11."""
    shifted_direction = (F.col("wind_direction") + SECTOR_DEGREES // 2) % 360
    return F.floor(shifted_direction / SECTOR_DEGREES).cast("int")


def speed_class() -> Column:
    """Return the wind speed class, from 0 to 4; the top class has no upper bound."""
    scaled_speed = F.col("wind_speed") / SPEED_CLASS_WIDTH
    return F.floor(F.least(scaled_speed, F.lit(TOP_SPEED_CLASS))).cast("int")


def compute_direction_vectors(readings: DataFrame) -> DataFrame:
    """Average the usable directions per turbine and day as unit vectors (`east`, `north`)."""
    angle = F.radians("wind_direction")
    return union(
        timeline.rows.groupBy(*timeline.day).agg(
            F.avg(F.sin(angle)).alias("east"),
            F.avg(F.cos(angle)).alias("north"),
            F.avg("wind_direction").alias("avg_wind_direction"),
            F.count("*").alias("reading_count"),
        )
        for timeline in build_usable_timelines(readings)
    )


def compute_mean_directions(readings: DataFrame) -> DataFrame:
    """Compute the circular mean direction per turbine and day, so 350 and 10 degrees give north.

    `steadiness` is the mean resultant length: 1 for a constant direction, 0 if directions cancel.
    """
    length = F.least(F.hypot("east", "north"), F.lit(1.0))
    degrees = F.pmod(F.degrees(F.atan2("east", "north")), F.lit(360.0))
    direction = F.when(degrees.between(_EPSILON, 360 - _EPSILON), degrees).otherwise(
        0.0
    )
    return compute_direction_vectors(readings).select(
        "turbine_id",
        "date",
        F.when(length >= _EPSILON, direction).alias("circular_direction"),
        F.when(length >= _EPSILON, length).otherwise(0.0).alias("steadiness"),
        "avg_wind_direction",
        "reading_count",
    )


def compute_vane_offsets(daily_vectors: DataFrame) -> DataFrame:
    """Compare each turbine's daily direction vector with the leave-one-out mean of its group.

    Adds the number of `peers`, the length of their mean vector as `site_steadiness`, and the signed
    angle from it as `offset_degrees`. All three are null for a turbine with no group or no peers.
    """
    join_keys = ["group_id", "date"]
    site_totals = (
        filter_grouped_turbines(daily_vectors)
        .groupBy(*join_keys)
        .agg(
            (F.count("*") - 1).alias("peers"),
            F.sum("east").alias("_east"),
            F.sum("north").alias("_north"),
        )
        .filter("peers > 0")
    )
    east, north = F.col("east"), F.col("north")
    peer_east = F.col("_east") - east
    peer_north = F.col("_north") - north
    offset = F.atan2(
        east * peer_north - north * peer_east, north * peer_north + east * peer_east
    )
    return skew_safe_join(daily_vectors, site_totals, join_keys, "left").select(
        *daily_vectors.columns,
        "peers",
        (F.hypot(peer_east, peer_north) / F.col("peers")).alias("site_steadiness"),
        F.degrees(offset).alias("offset_degrees"),
    )


def find_misaligned_vanes(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Find turbine-days whose direction is over `MAX_VANE_OFFSET` from that of two or more peers.

    Days with variable wind are excluded because their mean direction is unreliable.
    """
    daily_vectors = materialize(
        join_registry(
            compute_direction_vectors(readings),
            filter_grouped_turbines(turbines),
            "group_id",
        )
    )
    is_steady = (
        F.least(F.hypot("east", "north"), F.col("site_steadiness")) >= MIN_STEADINESS
    )
    return (
        compute_vane_offsets(daily_vectors)
        .filter((F.col("peers") >= MIN_VANE_PEERS) & is_steady)
        .filter(F.abs("offset_degrees") > MAX_VANE_OFFSET)
        .select(
            "turbine_id", "date", "group_id", "reading_count", "peers", "offset_degrees"
        )
    )


def compute_wind_roses(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Aggregate each group's readings by compass sector and speed class."""
    turbine_totals = (
        usable_readings_by_day(readings)
        .groupBy(
            "turbine_id",
            compass_sector().alias("sector"),
            speed_class().alias("speed_class"),
        )
        .agg(F.count("*").alias("readings"), F.sum("power_output").alias("power"))
    )
    count = F.sum("readings")
    return (
        join_registry(turbine_totals, filter_grouped_turbines(turbines), "group_id")
        .groupBy("group_id", "sector", "speed_class")
        .agg(
            count.alias("reading_count"),
            (count / F.sum(count).over(Window.partitionBy("group_id"))).alias(
                "reading_share"
            ),
            (F.sum("power") / count).alias("avg_power_output"),
        )
    )


def speed_bin(width: float = CURVE_BIN_WIDTH) -> Column:
    """Round the wind speed down to a multiple of `width`, avoiding `floor`'s 64-bit limit."""
    return F.col("wind_speed") - F.col("wind_speed") % width


def compute_power_curves(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute the mean, median and standard deviation of power per model and wind speed bin."""
    bin_keys = ["model", "bin_start"]
    binned = with_turbine_model(usable_readings_by_day(readings), turbines).withColumn(
        "bin_start", speed_bin()
    )
    bin_stats = binned.groupBy(*bin_keys).agg(
        F.count("*").alias("reading_count"),
        F.count_distinct("turbine_id").alias("turbine_count"),
        F.avg("power_output").alias("mean_power"),
        sample_stddev("power_output").alias("sigma_power"),
    )
    return bin_stats.join(
        compute_medians(binned, bin_keys, F.col("power_output"), "median_power"),
        bin_keys,
    ).select(
        *bin_keys,
        "reading_count",
        "turbine_count",
        "mean_power",
        "median_power",
        "sigma_power",
    )


def circular_wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the circular and arithmetic mean wind direction per turbine and day."""
    return compute_mean_directions(read_table(spark, data_dir, "typed_readings"))


def vane_misalignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a turbine's wind vane was over 15 degrees off its group peers."""
    return find_misaligned_vanes(
        *read_tables(spark, data_dir, "typed_readings", "turbines")
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and mean power per group, compass sector and speed class."""
    return compute_wind_roses(
        *read_tables(spark, data_dir, "typed_readings", "turbines")
    )


def power_curve_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine model's measured power curve in bins of 0.5 m/s."""
    return compute_power_curves(
        *read_tables(spark, data_dir, "typed_readings", "turbines")
    )
