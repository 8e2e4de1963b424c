"""Daily baselines with outliers removed by iterative two-sigma clipping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.stats import denoise_stddev, sample_stddev
from gustline.operators.joins import skew_safe_join, union
from gustline.operators.timeline import Timeline, build_usable_timelines
from gustline.sources.folders import materialize
from gustline.sources.tables import read_table

# Slightly above 2, so rounding error cannot clip a value at exactly two sigmas.
CLIP_SIGMAS = 2.000000001
MAX_ROUNDS = 10

_OUTPUT_COLUMNS = [
    "reading_count",
    "kept_count",
    "rounds",
    "clipped_mean",
    "clipped_sigma",
    "converged",
]


def sigma_clip_daily(readings: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of usable power per turbine-day.

    `rounds` counts the iterations that removed at least one value. `converged` is true if another
    iteration would remove none.
    """
    return union(
        (_clip_with_aggregations if line.crowded else _clip_with_arrays)(
            line, max_rounds
        ).select(*line.day, *_OUTPUT_COLUMNS)
        for line in build_usable_timelines(readings)
    )


def _within_clip_bounds(power: Column, mean: Column, sigma: Column) -> Column:
    return sigma.isNull() | (sigma == 0) | (F.abs(power - mean) <= CLIP_SIGMAS * sigma)


def _clip_with_arrays(line: Timeline, max_rounds: int) -> DataFrame:
    """Clip days small enough to fit in an array, running all iterations in one expression."""

    def clip_once(powers: Column, rounds: Column) -> Column:
        size = F.size(powers)

        def build_state(mean: Column, sigma: Column) -> Column:
            return F.struct(
                F.filter(
                    powers, lambda power: _within_clip_bounds(power, mean, sigma)
                ).alias("survivors"),
                size.cast("long").alias("kept_count"),
                rounds.alias("rounds"),
                mean.alias("clipped_mean"),
                sigma.alias("clipped_sigma"),
            )

        def clip_around_mean(mean: Column) -> Column:
            sum_of_squares = _array_sum(
                F.transform(powers, lambda power: (power - mean) * (power - mean))
            )
            stddev = F.sqrt(F.try_divide(sum_of_squares, size - 1))
            sigma = denoise_stddev(stddev, F.array_min(powers), F.array_max(powers))
            return _let(sigma, lambda value: build_state(mean, value))

        return _let(_array_sum(powers) / size, clip_around_mean)

    def has_converged(state: Column) -> Column:
        return F.size(state["survivors"]) == state["kept_count"]

    def update_state(state: Column, iteration: Column) -> Column:
        return F.when(has_converged(state), state).otherwise(
            clip_once(state["survivors"], iteration)
        )

    iterations = F.sequence(F.lit(1), F.lit(max_rounds))
    final_state = F.aggregate(
        iterations, clip_once(F.col("powers"), F.lit(0)), update_state
    )
    return (
        line.rows.groupBy(*line.day)
        .agg(
            F.collect_list("power_output").alias("powers"),
            F.count("*").alias("reading_count"),
        )
        .select(*line.day, "reading_count", F.inline(F.array(final_state)))
        .withColumn("converged", F.size("survivors") == F.col("kept_count"))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element that references it."""
    return F.transform(F.array(value), func)[0]


def _clip_with_aggregations(line: Timeline, max_rounds: int) -> DataFrame:
    """Clip oversized days with one aggregation per iteration.

    The retained power values always form a contiguous range.
    """
    power = F.col("power_output")
    mean = F.col("clipped_mean")
    sigma = F.col("clipped_sigma")
    powers = materialize(line.rows.select(*line.day, power))
    retained, results = powers, []
    for iteration in range(max_rounds + 1):
        converged = _within_clip_bounds(
            F.col("least"), mean, sigma
        ) & _within_clip_bounds(F.col("greatest"), mean, sigma)
        daily_stats = materialize(
            retained.groupBy(*line.day)
            .agg(
                (F.max("reading_count") if iteration else F.count("*")).alias(
                    "reading_count"
                ),
                F.count("*").alias("kept_count"),
                F.avg(power).alias("clipped_mean"),
                sample_stddev(power).alias("clipped_sigma"),
                F.min(power).alias("least"),
                F.max(power).alias("greatest"),
            )
            .withColumns({"rounds": F.lit(iteration), "converged": converged})
        )
        should_continue = ~F.col("converged") & F.lit(iteration < max_rounds)
        results.append(daily_stats.filter(~should_continue))
        if daily_stats.filter(should_continue).isEmpty():
            break
        retained = skew_safe_join(
            powers, daily_stats.filter(should_continue), line.day
        ).filter(
            power.between(F.col("least"), F.col("greatest"))
            & _within_clip_bounds(power, mean, sigma)
        )
    return union(results)


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of power per turbine-day, excluding outliers."""
    return sigma_clip_daily(read_table(spark, data_dir, "typed_readings"))
