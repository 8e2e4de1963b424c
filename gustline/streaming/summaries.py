"""Streaming summaries that stay correct under late and revised readings.

A resent reading can replace one already included in a minimum or mean, and a running aggregate
cannot retract it. Each batch is therefore appended to a date-partitioned readings table, and the
affected aggregates are recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.feed import TURBINES, Feed
from gustline.functions.clock import HOUR, period_start, utc_date
from gustline.operators.calendar import shift_days
from gustline.operators.casting import cleanse
from gustline.operators.dedupe import first_per_key
from gustline.operators.joins import skew_safe_join
from gustline.operators.rules import is_usable, keep
from gustline.operators.summary import summarise_days
from gustline.plans.upsert import plan_incremental_change, upsert_summary
from gustline.sources.folders import SharedPath, resolve_work_folder
from gustline.sources.readings import ReadingsTable
from gustline.sources.store import RefreshedTable, Table
from gustline.sources.tables import read_table, stream_table
from gustline.streaming.runner import start

WINDOW_HOURS = 6
SLIDE_HOURS = 2


def maintain_daily_summary(
    raw: DataFrame, folder: SharedPath, feed: Feed = TURBINES, every: str | None = None
) -> tuple[StreamingQuery, RefreshedTable]:
    """Maintain the daily summary from a stream of raw string records."""
    valid_df = keep(cleanse(raw.select(*feed.names), feed), feed.bounds)
    readings = ReadingsTable(folder / "readings", feed)
    summary = RefreshedTable(folder / "summary", F.col("date"))
    readings.create(valid_df.schema)
    summary.create(summarise_days(valid_df, feed).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings.write(batch_df, batch_id)
        upsert_summary(summary, readings, feed)

    return start(valid_df, readings, process_batch, every), summary


def maintain_group_windows(
    typed_df: DataFrame,
    turbines: DataFrame,
    folder: SharedPath,
    every: str | None = None,
) -> tuple[StreamingQuery, RefreshedTable]:
    """Maintain each group's power and wind aggregates in six-hour windows sliding every two hours.

    Readings are pre-aggregated into two-hour panes for the group-days a batch affects. A window
    that spans midnight is then rebuilt from the adjacent day's panes rather than its readings.
    """
    usable_df = typed_df.select(*TURBINES.names).filter(is_usable())
    readings = Table(folder / "readings", utc_date("timestamp"))
    panes = RefreshedTable(folder / "panes", utc_date("pane"))
    windows = RefreshedTable(folder / "windows", utc_date("window_start"))
    readings.create(usable_df.schema)

    def with_group_id(df: DataFrame) -> DataFrame:
        return skew_safe_join(
            df, turbines.select("turbine_id", "group_id").dropna(), ["turbine_id"]
        )

    windows.create(
        _aggregate_windows(_panes(with_group_id(readings.read(days=())))).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings.write(batch_df, batch_id)
        if change := plan_incremental_change(
            panes, readings, "group_id", prepare=with_group_id
        ):
            panes.apply(change, _panes(change.rows))
        days = shift_days(panes.days_since(windows.last_batch()), [-1, 0])
        recomputed_df = _aggregate_windows(panes.read(shift_days(days, [0, 1])))
        windows.write(
            recomputed_df.filter(windows.day.cast("string").isin(list(days))),
            batch_id,
            days,
        )

    return start(usable_df, readings, process_batch, every), windows


def _panes(readings: DataFrame) -> DataFrame:
    return (
        first_per_key(readings, TURBINES.key, TURBINES.measures)
        .groupBy(
            "group_id", period_start("timestamp", SLIDE_HOURS * HOUR).alias("pane")
        )
        .agg(
            F.count("*").alias("readings"),
            F.sum("power_output").alias("power"),
            F.max("power_output").alias("peak_power"),
            F.sum("wind_speed").alias("speed"),
        )
    )


def _aggregate_windows(panes: DataFrame) -> DataFrame:
    reading_count = F.sum("readings")
    return (
        panes.groupBy(
            "group_id",
            F.window("pane", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours"),
        )
        .agg(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            reading_count.alias("reading_count"),
            (F.sum("power") / reading_count).alias("avg_power_output"),
            F.max("peak_power").alias("max_power_output"),
            (F.sum("speed") / reading_count).alias("avg_wind_speed"),
        )
        .drop("window")
    )


def stream_daily_summary_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream `raw_readings` and return the incrementally maintained daily summary."""
    raw = stream_table(spark, data_dir, "raw_readings")
    query, summary = maintain_daily_summary(
        raw, resolve_work_folder(spark, output) / "live_summary"
    )
    query.awaitTermination()
    return summary.read()


def stream_sliding_group_power(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream `typed_readings` and return each group's six-hour sliding windows."""
    query, windows = maintain_group_windows(
        stream_table(spark, data_dir, "typed_readings"),
        read_table(spark, data_dir, "turbines"),
        resolve_work_folder(spark, output) / "group_windows",
    )
    query.awaitTermination()
    return windows.read()
