"""Fit a Weibull distribution to each turbine's wind speeds by maximum likelihood.

Every solver iteration needs a full pass over the speeds. To avoid repeated scans, Spark aggregates
each turbine into a histogram of bounded size, fine enough to preserve about eight digits of the
fit, and the likelihood equations are solved on the histograms.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.joins import skew_safe_join
from gustline.operators.timeline import usable_readings_by_day
from gustline.sources.tables import read_table

MIN_READINGS = 30
# Bins are log-spaced in depth = ln(max speed / speed), which makes their precision independent of
# the shape parameter. The range of doubles allows about 11,000 bins.
_BINS_PER_LOG_UNIT = 256
_BISECTION_STEPS = 44
# Histograms are solved in chunks of about this many bins, regardless of the Arrow batch size.
_BINS_PER_BATCH = 1 << 15


def fit_weibull(readings: DataFrame, min_readings: int = MIN_READINGS) -> DataFrame:
    """Fit shape and scale per turbine, given enough usable positive speeds that are not all equal."""
    speed = F.col("wind_speed")
    count = F.col("count")
    depth = F.col("depth")
    speed_counts = (
        usable_readings_by_day(readings)
        .where(speed > 0)
        .groupBy("turbine_id", speed)
        .count()
    )
    max_speeds = speed_counts.groupBy("turbine_id").agg(F.max(speed).alias("top"))

    mean_depth = F.sum(count * depth) / F.sum(count)
    variance = F.sum(count * depth * depth) / F.sum(count) - mean_depth * mean_depth
    bin_index = F.floor(F.log(depth) * _BINS_PER_LOG_UNIT).alias("bin")
    bins = (
        skew_safe_join(speed_counts, max_speeds, ["turbine_id"])
        .withColumn("depth", F.log("top") - F.log(speed))
        .groupBy("turbine_id", "top", bin_index)
        .agg(
            F.sum(count).alias("count"),
            F.sum(count * speed).alias("speed_total"),
            mean_depth.alias("depth"),
            F.sqrt(F.abs(variance)).alias("width"),
        )
    )
    histograms = (
        bins.groupBy("turbine_id", "top")
        .agg(
            F.sum(count).alias("reading_count"),
            (F.sum("speed_total") / F.sum(count)).alias("avg_wind_speed"),
            *(F.collect_list(name).alias(name) for name in ("count", "depth", "width")),
        )
        .where((F.col("reading_count") >= min_readings) & (F.size("depth") > 1))
    )
    return histograms.withColumn(
        "fit", _solve_weibull_params(count, depth, F.col("width"))
    ).select(
        "turbine_id",
        "reading_count",
        "avg_wind_speed",
        F.col("fit.shape").alias("weibull_shape"),
        (F.col("top") * F.col("fit.scale")).alias("weibull_scale"),
    )


def _solve_weibull_params(counts: Column, depths: Column, stddevs: Column) -> Column:
    """Solve for each histogram's shape and scale (relative to max speed) by vectorized bisection.

    With u = ln(top / speed), the shape k is the root of mean(u) - E[u] - 1/k, where E weights by
    exp(-k u). This increases with k and changes sign between 1 / mean(u) and (1 + ln(n)) / mean(u).
    """
    num_steps = _BISECTION_STEPS
    bins_per_chunk = _BINS_PER_BATCH

    def solve_chunk(
        counts: pd.Series, depths: pd.Series, stddevs: pd.Series
    ) -> pd.DataFrame:
        import numpy as np

        # Represent each bin by two points at mean +/- stddev, preserving its first two moments.
        depth = np.concatenate(depths.values)
        stddev = np.concatenate(stddevs.values)
        u = np.column_stack([depth - stddev, depth + stddev]).ravel()
        weights = np.repeat(np.concatenate(counts.values) / 2, 2)
        num_points = 2 * counts.map(len).to_numpy()
        starts = np.cumsum(num_points) - num_points

        def segment_sum(values):
            return np.add.reduceat(values, starts)

        sample_size = segment_sum(weights)
        mean = segment_sum(weights * u) / sample_size
        low = 1 / mean
        high = (1 + np.log(sample_size)) / mean
        for _ in range(num_steps):
            shape = np.sqrt(low * high)
            exp_weights = weights * np.exp(-np.repeat(shape, num_points) * u)
            below_root = (
                mean - segment_sum(exp_weights * u) / segment_sum(exp_weights)
                < 1 / shape
            )
            low = np.where(below_root, shape, low)
            high = np.where(below_root, high, shape)
        return pd.DataFrame(
            {
                "shape": shape,
                "scale": (segment_sum(exp_weights) / sample_size) ** (1 / shape),
            }
        )

    @F.pandas_udf("shape double, scale double")
    def solve(counts: pd.Series, depths: pd.Series, stddevs: pd.Series) -> pd.DataFrame:
        chunk_indices = counts.groupby(
            counts.map(len).cumsum() // bins_per_chunk
        ).indices.values()
        fits = [
            solve_chunk(counts.iloc[idx], depths.iloc[idx], stddevs.iloc[idx])
            for idx in chunk_indices
        ]
        return pd.concat(fits, ignore_index=True)

    return solve(counts, depths, stddevs)


def weibull_wind_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each turbine's wind resource by fitting a Weibull distribution to its speeds."""
    return fit_weibull(read_table(spark, data_dir, "typed_readings"))
