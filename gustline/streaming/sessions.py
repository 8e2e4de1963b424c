"""Sessionize readings, allowing late data to extend or merge existing sessions.

Spark's session windows need a watermark to emit results incrementally, which would drop the late
rows that must be handled here.
"""

from __future__ import annotations

import math
from collections.abc import Collection

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.feed import TURBINES, Feed
from gustline.functions.clock import (
    DAY,
    MICROS,
    period_index,
    seconds_between,
    utc_date,
)
from gustline.operators.calendar import collect_distinct_days
from gustline.plans.upsert import MAX_TOUCHED
from gustline.sources.folders import SharedPath, materialize, resolve_work_folder
from gustline.sources.store import RefreshedTable
from gustline.sources.tables import stream_table
from gustline.streaming.runner import start

MAX_GAP_SECONDS = 100 * 60
_LONGEST_DAYS_KEY = "longest_days"


def maintain_sessions(
    readings: DataFrame,
    folder: SharedPath,
    feed: Feed = TURBINES,
    max_gap: int = MAX_GAP_SECONDS,
    every: str | None = None,
) -> tuple[StreamingQuery, RefreshedTable]:
    """Maintain each entity's sessions: rows, valid or not, at most `max_gap` seconds apart.

    Sessions are partitioned by end date. A batch reads only the partitions that could hold a
    session adjoining its rows, a range bounded by the longest session so far. It re-sessionizes
    the sessions near each entity's new rows and overwrites the affected partitions.
    """
    end_date = utc_date("ended_at")
    table = RefreshedTable(folder, end_date)
    table.create(_aggregate_periods(readings, feed, max_gap).schema)

    def get_max_session_days() -> int:
        return int(table.note(table.last_batch(), _LONGEST_DAYS_KEY) or 0)

    def write_sessions(
        sessions: DataFrame, batch_id: int, days: Collection[str] = ()
    ) -> None:
        observation = Observation()
        session_days = F.datediff(end_date, utc_date("started_at"))
        table.write(
            sessions,
            batch_id,
            days,
            lambda rows: rows.observe(observation, F.max(session_days).alias("days")),
            lambda: {
                _LONGEST_DAYS_KEY: str(
                    max(get_max_session_days(), observation.get["days"] or 0)
                )
            },
        )

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        intervals = _aggregate_periods(rows, feed, max_gap).withColumn(
            "fresh", F.lit(True)
        )
        if not table.batches():
            write_sessions(
                _aggregate_sessions(_linked(intervals, feed, max_gap), feed), batch_id
            )
            return

        intervals = materialize(intervals)
        bounds = _compute_merge_bounds(intervals, feed, max_gap)
        epoch_days_agg = F.collect_set(period_index("started_at", DAY))
        epoch_days, entity_count = intervals.agg(
            epoch_days_agg, F.count_distinct(feed.entity)
        ).first()
        bounds = F.broadcast(bounds) if entity_count <= MAX_TOUCHED else bounds

        def read_sessions(days: list[str], join_type: str) -> DataFrame:
            overlaps_bounds = (
                (F.col(feed.entity) == F.col("_entity"))
                & (F.unix_micros("ended_at") >= F.col("_from"))
                & (F.unix_micros("started_at") <= F.col("_until"))
            )
            return table.read(days).join(bounds, overlaps_bounds, join_type)

        # An interval lasts at most `max_gap` and can merge with a session another `max_gap` away.
        margin = math.ceil(2 * max_gap / DAY)
        nearby = read_sessions(
            _select_nearby_days(
                table.days_since(-1),
                epoch_days,
                margin,
                margin + get_max_session_days(),
            ),
            "semi",
        )
        all_intervals = intervals.unionByName(nearby.withColumn("fresh", F.lit(False)))
        sessionized = materialize(_linked(all_intervals, feed, max_gap))
        days = collect_distinct_days(sessionized.filter("touched"), end_date)
        merged = _aggregate_sessions(sessionized, feed).filter(
            end_date.cast("string").isin(days)
        )
        write_sessions(merged.unionByName(read_sessions(days, "anti")), batch_id, days)

    return start(readings.select(*feed.key), table, process_batch, every), table


def _select_nearby_days(
    days: Collection[str], epoch_days: Collection[int], before: int, after: int
) -> list[str]:
    """Return the `days` at most `before` days before or `after` days after any of `epoch_days`."""
    reference_days = np.array(epoch_days, np.int64)

    def is_nearby(day: str) -> bool:
        offsets = np.datetime64(day).astype(np.int64) - reference_days
        return ((offsets >= -before) & (offsets <= after)).any()

    return list(filter(is_nearby, days))


def _aggregate_periods(rows: DataFrame, feed: Feed, max_gap: int) -> DataFrame:
    """Pre-aggregate to one interval per entity and `max_gap`-second period.

    A session cannot break within a period. This bounds an entity's row count by the time range
    covered, however often it reports.
    """
    period = period_index(feed.time, max_gap).alias("_period")
    return (
        rows.groupBy(feed.entity, period)
        .agg(
            F.min(feed.time).alias("started_at"),
            F.max(feed.time).alias("ended_at"),
            F.count("*").alias("row_count"),
        )
        .drop("_period")
    )


def _compute_merge_bounds(intervals: DataFrame, feed: Feed, max_gap: int) -> DataFrame:
    """Return each `_entity`'s epoch microsecond range in which sessions could join its intervals."""
    return intervals.groupBy(F.col(feed.entity).alias("_entity")).agg(
        (F.unix_micros(F.min("started_at")) - max_gap * MICROS).alias("_from"),
        (F.unix_micros(F.max("ended_at")) + max_gap * MICROS).alias("_until"),
    )


def _linked(intervals: DataFrame, feed: Feed, max_gap: int) -> DataFrame:
    """Assign each interval a `session`, and flag sessions with a new interval as `touched`."""
    window = Window.partitionBy(feed.entity).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = seconds_between(previous_end, "started_at") <= max_gap
    return (
        intervals.withColumn(
            "session", F.when(within_gap, None).otherwise(F.col("started_at"))
        )
        .withColumn("session", F.max("session").over(window))
        .withColumn(
            "touched", F.max("fresh").over(Window.partitionBy(feed.entity, "session"))
        )
    )


def _aggregate_sessions(sessionized: DataFrame, feed: Feed) -> DataFrame:
    return sessionized.groupBy(feed.entity, F.col("session").alias("started_at")).agg(
        F.max("ended_at").alias("ended_at"), F.sum("row_count").alias("row_count")
    )


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream `typed_readings` and return each turbine's sessions, split at gaps over 100 minutes."""
    readings = stream_table(spark, data_dir, "typed_readings")
    query, table = maintain_sessions(
        readings, resolve_work_folder(spark, output) / "sessions"
    )
    query.awaitTermination()
    return table.read()
