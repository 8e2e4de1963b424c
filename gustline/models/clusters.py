"""Cluster turbines by operating profile: mean load, load variability and idle fraction."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.fleet.register import filter_rated_turbines, join_registry
from gustline.functions.stats import clamp, denoise_stddev
from gustline.operators.timeline import usable_readings_by_day
from gustline.sources.folders import materialize
from gustline.sources.tables import read_tables

NUM_CLUSTERS = 4
FEATURES = ["mean_load", "sigma_load", "idle_share"]
_SEEDS = range(10)
# Overflowed loads are clamped to this magnitude so that squared distances stay finite.
_MAX_FEATURE_MAGNITUDE = 1e100


def build_operating_profiles(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each turbine that has usable readings and a rated power."""
    power = F.col("power_output")
    power_stats = (
        usable_readings_by_day(readings)
        .groupBy("turbine_id")
        .agg(
            F.avg(power).alias("mean"),
            denoise_stddev(F.stddev_pop(power), F.min(power), F.max(power)).alias(
                "sigma"
            ),
            (F.count_if(power == 0) / F.count("*")).alias("idle_share"),
        )
    )
    return join_registry(
        power_stats, filter_rated_turbines(turbines), "rated_power"
    ).select(
        "turbine_id",
        (F.col("mean") / F.col("rated_power")).alias("mean_load"),
        (F.col("sigma") / F.col("rated_power")).alias("sigma_load"),
        "idle_share",
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add `cluster_id` using k-means.

    Empty clusters are avoided, so too few distinct profiles yield fewer than `num_clusters`.
    """
    point = F.array(
        *(
            clamp(F.col(name), -_MAX_FEATURE_MAGNITUDE, _MAX_FEATURE_MAGNITUDE)
            for name in FEATURES
        )
    )
    points = materialize(profiles.withColumn("point", point))
    distinct_points = sorted(
        row.point for row in points.select("point").distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        position = F.array_position(
            F.lit(distinct_points).cast("array<array<double>>"), F.col("point")
        )
        return points.withColumn("cluster_id", (position - 1).cast("int")).drop("point")

    features_df = points.withColumn("features", array_to_vector("point"))
    kmeans = KMeans(k=num_clusters, maxIter=300, predictionCol="cluster_id")
    # K-means occasionally converges with an empty cluster; retry with another seed if it does.
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(features_df).drop("point", "features")


def turbine_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's operating profile and cluster, to find similar units and outliers."""
    return cluster_profiles(
        build_operating_profiles(
            *read_tables(spark, data_dir, "typed_readings", "turbines")
        )
    )
