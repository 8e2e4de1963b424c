"""Exact medians for groups of any size.

Spark's built-in exact median holds every distinct value of a group in one task. This module first
uses a histogram to find lower and upper bounds for the median. Clamping values to those bounds
preserves the median and leaves very few distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.stats import clamp
from gustline.operators.joins import skew_safe_join, union
from gustline.operators.sizing import split_skewed_keys
from gustline.operators.timeline import Timeline
from gustline.sources.folders import materialize

# Histogram bins are log-scaled; each spans 0.025% of its value.
_BINS_PER_LOG_UNIT = 4096
# Exceeds -log of the smallest positive double, so no bin mixes positive and negative values.
_LOG_OFFSET = 750


def compute_medians(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return `keys` and the median of `value`, which must be finite, as `output_col`.

    For an even count, the median is the midpoint of the two middle values.
    """
    values_df = df.select(*keys, value.cast("double").alias("_value"))
    clamped = clamp(F.col("_value"), F.col("_low"), F.col("_high"))
    # Materialize the bounds so Spark knows their size and can broadcast them to avoid a shuffle.
    return (
        skew_safe_join(
            values_df, materialize(_find_median_bounds(values_df, keys)), keys
        )
        .groupBy(*keys, clamped.alias("_value"))
        .count()
        .groupBy(*keys)
        .agg(F.percentile("_value", 0.5, F.col("count")).alias(output_col))
    )


def with_day_median(timeline: Timeline, value: Column, output_col: str) -> Timeline:
    """Add the entity's daily median of `value` to each reading."""
    if timeline.crowded:
        return timeline.with_day_facts(
            compute_medians(timeline.rows, timeline.day, value, output_col)
        )
    return timeline.with_day_totals(**{output_col: F.median(value)})


def with_group_median(
    df: DataFrame,
    partition_key: str,
    keys: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the median of non-null `value`, grouped by `partition_key` and `keys`.

    Most partition keys fit in one task and need a single shuffle, which leaves their rows
    co-located. Skewed keys are joined to the result of `compute_medians`. Scans `df` several times.
    """
    split = split_skewed_keys(df, [partition_key])
    group_keys = [partition_key, *keys]
    parts = [
        split.light.withColumn(
            output_col, F.median(value).over(Window.partitionBy(*group_keys))
        )
    ]
    if split.heavy is not None:
        medians_df = compute_medians(
            split.heavy.filter(value.isNotNull()), group_keys, value, output_col
        )
        parts.append(
            skew_safe_join(split.heavy, materialize(medians_df), group_keys, "left")
        )
    return union(parts)


def _find_median_bounds(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value = F.col("_value")
    magnitude = F.floor((F.log(F.abs(value)) + _LOG_OFFSET) * _BINS_PER_LOG_UNIT)
    bin_number = F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
    histogram_df = values_df.groupBy(*keys, bin_number.alias("_bin")).agg(
        F.count("*").alias("_size"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    )
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("_size").over(group_window.orderBy("_bin"))
    half_count = F.sum("_size").over(group_window) / 2
    return (
        histogram_df.withColumn(
            "_middle",
            half_count.between(cumulative_count - F.col("_size"), cumulative_count),
        )
        .filter("_middle")
        .groupBy(*keys)
        .agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"))
    )
