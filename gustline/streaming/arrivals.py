"""Process each reading exactly once, on first arrival.

Deduplication looks up existing keys in the stored table, reading only the batch's turbine-days.
A state store would retain every key indefinitely and send all duplicates of a key to one task.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.feed import TURBINES, Feed
from gustline.functions.clock import utc_date
from gustline.functions.stats import (
    exceeds_threshold,
    denoise_stddev,
    sum_squared_deviations,
    z_score,
)
from gustline.operators.calendar import collect_distinct_days
from gustline.operators.dedupe import first_per_key_salted, dedupe_order
from gustline.operators.joins import skew_safe_join
from gustline.operators.rules import is_usable
from gustline.plans.upsert import AffectedKeys
from gustline.sources.folders import SharedPath, resolve_work_folder
from gustline.sources.store import Table
from gustline.sources.tables import get_max_batch_bytes, stream_table
from gustline.streaming.runner import start


def append_deduplicated(
    readings: DataFrame,
    folder: SharedPath,
    feed: Feed = TURBINES,
    every: str | None = None,
) -> tuple[StreamingQuery, Table]:
    """Append deduplicated readings to a table, dropping duplicates however late they arrive."""
    table = Table(folder, utc_date(feed.time))
    table.create(readings.schema)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        _append_new_rows(rows, table, batch_id, feed, dedupe_order(rows, feed))

    return start(readings, table, process_batch, every), table


def append_arrival_alerts(
    readings: DataFrame, folder: SharedPath, feed: Feed = TURBINES
) -> Table:
    """Append an alert for each reading that is anomalous against its day's baseline on arrival.

    All available input is consumed, and every ingestion run in it must be complete by the end.
    Files may arrive out of run order: rows are staged by ingestion date, and those dates are
    evaluated in order, in size-bounded chunks. Only the first usable copy of a reading is used,
    and alerts are never updated or retracted.
    """
    usable = readings.filter(is_usable(feed)).select(*feed.names, "_ingested_at")
    staged = Table(folder / "staged", utc_date("_ingested_at"))
    seen = Table(folder / "first_arrivals", utc_date(feed.time))
    alerts = Table(folder / "alerts")
    for table in (staged, seen):
        table.create(usable.schema)
    empty_df = seen.read(days=())
    alerts.create(arrival_alerts(empty_df, empty_df, feed).schema)
    start(usable, staged, staged.write).awaitTermination()

    for batch_id, rows in _iter_staged_chunks(
        staged, folder / "portions", alerts.last_batch() + 1
    ):
        _append_new_rows(rows, seen, batch_id, feed, ["_ingested_at", *feed.measures])
        new_df = history_df = seen.read_since(batch_id - 1)
        if batch_id:
            stored_df = seen.read(seen.days_since(batch_id - 1))
            history_df = AffectedKeys.by(new_df, feed.entity, seen.day).inside(
                stored_df, seen.day
            )
        alerts.write(arrival_alerts(new_df, history_df, feed), batch_id)
    return alerts


def _iter_staged_chunks(
    staged: Table, plan_dir: SharedPath, start_id: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the staged rows in numbered chunks of whole days, starting at `start_id`.

    Each chunk's plan is persisted before it is yielded, so a restart replays the same chunk.
    """

    def read_plan(chunk_id: int) -> dict:
        initial_plan = {"until": -1, "later": []}
        return (
            json.loads((plan_dir / f"portion={chunk_id}").read_text())
            if chunk_id >= 0
            else initial_plan
        )

    for chunk_id in count(start_id):
        if not (plan_dir / f"portion={chunk_id}").exists():
            if (plan := _plan_next_chunk(staged, read_plan(chunk_id - 1))) is None:
                return
            (plan_dir / f"portion={chunk_id}").pin(json.dumps(plan))
        plan = read_plan(chunk_id)
        yield chunk_id, staged.read_since(plan["after"], plan["days"], plan["until"])


def _plan_next_chunk(staged: Table, plan: dict) -> dict | None:
    """Return the chunk plan that follows `plan`, or None if no staged rows remain.

    A plan holds a batch range (`after`, `until`], the `days` to read from it, and the days
    deferred to `later` chunks.
    """
    if not plan["later"]:
        batch_range = {"after": plan["until"], "until": staged.last_batch()}
        plan = batch_range | {"later": sorted(staged.day_sizes(**batch_range).items())}
    if not plan["later"]:
        return None
    days, sizes = zip(*plan["later"])
    num_days = max(
        bisect_right(list(accumulate(sizes)), get_max_batch_bytes(staged.spark)), 1
    )
    return plan | {"days": days[:num_days], "later": plan["later"][num_days:]}


def arrival_alerts(
    new_df: DataFrame, history_df: DataFrame, feed: Feed = TURBINES
) -> DataFrame:
    """Return the anomalies in `new_df`, scored against `history_df` as of each row's ingestion."""
    value = F.col(feed.measure)
    day_keys = [feed.entity, "date"]
    date_column = {"date": utc_date(feed.time)}
    run_stats = (
        history_df.withColumns(date_column)
        .groupBy(*day_keys, "_ingested_at")
        .agg(
            F.count("*").alias("size"),
            F.avg(value).alias("mean"),
            sum_squared_deviations(value).alias("spread"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )

    # Centre on the first run's mean when pooling variances, to avoid catastrophic cancellation.
    cumulative = Window.partitionBy(*day_keys).orderBy("_ingested_at")
    centred = run_stats.withColumn("centre", F.first("mean").over(cumulative))
    size = F.col("size")
    offset = F.col("mean") - F.col("centre")
    total = F.sum(size).over(cumulative)
    shift = F.sum(size * offset).over(cumulative) / total
    sum_squares = (
        F.sum(F.col("spread") + size * offset * offset).over(cumulative)
        - total * shift * shift
    )
    stddev = F.sqrt(F.try_divide(F.abs(sum_squares), total - 1))
    sigma = denoise_stddev(
        stddev, F.min("least").over(cumulative), F.max("greatest").over(cumulative)
    )
    mean_col = f"mean_{feed.measure}"
    baselines = centred.select(
        *day_keys,
        "_ingested_at",
        total.alias("observations"),
        (F.col("centre") + shift).alias(mean_col),
        sigma.alias("sigma"),
    )

    return (
        skew_safe_join(
            new_df.withColumns(date_column), baselines, [*day_keys, "_ingested_at"]
        )
        .withColumn("deviation_sigmas", z_score(value, F.col(mean_col), F.col("sigma")))
        .filter(exceeds_threshold(F.col("deviation_sigmas"), feed.threshold))
        .select(
            *feed.key,
            feed.measure,
            "_ingested_at",
            "observations",
            mean_col,
            "deviation_sigmas",
        )
    )


def _append_new_rows(
    rows: DataFrame,
    table: Table,
    batch_id: int,
    feed: Feed,
    order_by: Sequence[Column | str],
) -> None:
    if table.has_batch(batch_id):
        return
    new_df = first_per_key_salted(rows, feed.key, order_by)
    if table.batches():
        partitions_df = table.read(collect_distinct_days(rows, table.day))
        stored_df = AffectedKeys.by(rows, feed.entity, table.day).inside(
            partitions_df, table.day
        )
        # Spark would push an anti join below the deduplication, where keys still have duplicates.
        new_df = (
            new_df.join(
                stored_df.select(*feed.key, F.lit(True).alias("_seen")),
                feed.key,
                "left",
            )
            .filter("_seen IS NULL")
            .select(*rows.columns)
        )
    table.write(new_df, batch_id)


def stream_dedupe_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream `typed_readings` and return the deduplicated readings."""
    readings = stream_table(spark, data_dir, "typed_readings")
    query, table = append_deduplicated(
        readings, resolve_work_folder(spark, output) / "unique_readings"
    )
    query.awaitTermination()
    return table.read()


def stream_arrival_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect anomalies in `typed_readings` on arrival and return all alerts."""
    readings = stream_table(spark, data_dir, "typed_readings")
    return append_arrival_alerts(
        readings, resolve_work_folder(spark, output) / "arrival_alerts"
    ).read()
