"""Find runs of consecutive readings (gaps and islands) per slice, then merge across slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import seconds_between
from gustline.operators.timeline import Timeline


def find_runs(
    timeline: Timeline,
    label: Column,
    wanted: Column,
    max_step_seconds: float = float("inf"),
    peak: Column | None = None,
) -> DataFrame:
    """Find each entity's maximal runs of consecutive readings with the same `label`.

    A gap longer than `max_step_seconds` also ends a run. The result contains the entity, `label`,
    `started_at`, `ended_at`, `reading_count` and maximum `peak` of each run that satisfies
    `wanted`, a filter condition on those columns.

    Only the first and last partial run of a slice can cross a slice boundary, so the only window
    that spans an entity's full history processes at most two rows per slice.
    """
    entity = timeline.feed.entity
    time = F.col(timeline.feed.time)
    single_runs_df = timeline.rows.select(
        *timeline.slice,
        label.alias("label"),
        time.alias("started_at"),
        time.alias("ended_at"),
        F.lit(1).alias("reading_count"),
        (F.lit(0.0) if peak is None else peak).alias("peak"),
        F.lag(time).over(timeline.in_order).isNull().alias("_opens"),
        F.lead(time).over(timeline.in_order).isNull().alias("_closes"),
    )
    at_boundary = F.col("_opens") | F.col("_closes")
    partial_runs_df = _merge_partial_runs(
        single_runs_df,
        timeline.slice,
        F.lit(True),
        max_step_seconds,
        at_boundary | wanted,
    )
    # A run that touches no slice boundary is already complete, so it gets its own window partition.
    partial_runs_df = partial_runs_df.withColumn(
        "_complete", F.when(~at_boundary, F.col("started_at"))
    )
    merged_df = _merge_partial_runs(
        partial_runs_df,
        [entity, "_complete"],
        F.col("_opens"),
        max_step_seconds,
        wanted,
    )
    return merged_df.drop("_complete", "_opens", "_closes")


def _merge_partial_runs(
    partial_runs_df: DataFrame,
    partition_cols: Sequence[str],
    is_adjacent: Column,
    max_step_seconds: float,
    run_filter: Column,
) -> DataFrame:
    """Merge each partial run into the previous one if it is adjacent and continues that run.

    Only runs that satisfy `run_filter` are returned. Most partial runs need no merging, so they
    are filtered before the aggregation.
    """
    window = Window.partitionBy(*partition_cols).orderBy("started_at")
    gap_seconds = seconds_between(F.lag("ended_at").over(window), "started_at")
    same_label = F.lag("label").over(window) == F.col("label")
    continues_run = is_adjacent & same_label & (gap_seconds <= max_step_seconds)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    needs_merge = F.col("_start").isNull() | F.lead(
        F.col("_start").isNull(), 1, False
    ).over(window)
    return (
        partial_runs_df.withColumn(
            "_start", F.when(continues_run, None).otherwise(F.col("started_at"))
        )
        .withColumns(
            {"started_at": F.max("_start").over(running_window), "_merges": needs_merge}
        )
        .filter(F.col("_merges") | run_filter)
        .groupBy(*partition_cols, "started_at", "label")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("reading_count").alias("reading_count"),
            F.max("peak").alias("peak"),
            F.max("_opens").alias("_opens"),
            F.max("_closes").alias("_closes"),
        )
        .filter(run_filter)
    )
