"""Power statistics over a trailing 24-hour window for each reading.

A sliding window frame costs O(readings * window size), which is quadratic for a high-frequency
turbine. Instead, the window is split into the current day up to the reading's time of day and the
previous day after it. Both are cumulative aggregates, which take linear time and need no
subtraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.clock import micros_into_day
from gustline.operators.joins import union
from gustline.operators.timeline import SLICES_PER_DAY, Timeline, build_usable_timelines
from gustline.sources.tables import read_table


def compute_trailing_24h_stats(readings: DataFrame) -> DataFrame:
    """Compute the count and power statistics over (t - 24h, t] for each usable reading."""
    return union(
        _compute_trailing_stats(timeline)
        for timeline in build_usable_timelines(readings)
    )


def _compute_trailing_stats(timeline: Timeline) -> DataFrame:
    power = F.col("power_output")
    cumulative_window = timeline.in_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    today_stats = _window_stats(power, cumulative_window).alias("today")
    df = timeline.rows.select(*timeline.slice, "timestamp", power, today_stats)

    # Duplicate each reading onto the next date, where it feeds the previous-day statistics.
    duplicated = df.withColumn("echo", F.explode(F.lit([0, 1]))).withColumn(
        "date", F.date_add("date", "echo")
    )
    reverse_window = (
        Window.partitionBy(*timeline.slice)
        .orderBy(micros_into_day("timestamp").desc(), "echo")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    yesterday_stats = _window_stats(F.when(F.col("echo") == 1, power), reverse_window)
    df = duplicated.withColumn("yesterday", yesterday_stats).filter("echo = 0")

    stats_columns = ["today", "yesterday"]
    if timeline.crowded:
        df = df.join(_aggregate_intervening_slices(timeline), timeline.slice)
        stats_columns.append("between")

    count = sum(F.col(name)["count"] for name in stats_columns)
    total = sum(F.coalesce(F.col(name)["sum"], F.lit(0.0)) for name in stats_columns)
    return df.select(
        "turbine_id",
        "timestamp",
        count.alias("reading_count"),
        F.least(*(F.col(name)["min"] for name in stats_columns)).alias(
            "min_power_output"
        ),
        F.greatest(*(F.col(name)["max"] for name in stats_columns)).alias(
            "max_power_output"
        ),
        (total / count).alias("avg_power_output"),
    )


def _window_stats(power: Column, window: WindowSpec) -> Column:
    agg_funcs = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
    return F.struct(
        *(func(power).over(window).alias(name) for name, func in agg_funcs.items())
    )


def _aggregate_intervening_slices(timeline: Timeline) -> DataFrame:
    """For each slice, aggregate those strictly between it and the same slice a day earlier."""
    slice_index = F.unix_date("date").cast("long") * SLICES_PER_DAY + F.col("_slice")
    window = (
        Window.partitionBy("turbine_id")
        .orderBy(slice_index)
        .rangeBetween(1 - SLICES_PER_DAY, -1)
    )
    stats = F.struct(
        F.coalesce(F.sum(F.count("power_output")).over(window), F.lit(0)).alias(
            "count"
        ),
        F.sum(F.sum("power_output")).over(window).alias("sum"),
        F.min(F.min("power_output")).over(window).alias("min"),
        F.max(F.max("power_output")).over(window).alias("max"),
    )
    return timeline.rows.groupBy(*timeline.slice).agg(stats.alias("between"))


def trailing_24h_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turbine's trailing 24-hour power statistics at each reading."""
    return compute_trailing_24h_stats(read_table(spark, data_dir, "typed_readings"))
