"""Small current-state tables maintained by streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.feed import TURBINES, Feed
from gustline.operators.casting import failed_casts, with_typed_columns
from gustline.operators.rules import any_of, is_usable
from gustline.sources.folders import SharedPath, resolve_work_folder
from gustline.sources.store import RefreshedTable, Table
from gustline.sources.tables import stream_table
from gustline.streaming.runner import start, start_upsert

MAX_INVALID_PERCENT = 5


def maintain_latest_readings(
    readings: DataFrame,
    folder: SharedPath,
    feed: Feed = TURBINES,
    every: str | None = None,
) -> tuple[StreamingQuery, RefreshedTable]:
    """Maintain each entity's latest usable reading and the last ingestion time of any of its rows.

    Readings are ordered by event time, so a late arrival never overwrites a newer reading.
    """
    # Negate the measures so a single max picks the latest time, with ties going to the lowest values.
    sort_key = F.struct(
        feed.time, *((-F.col(name)).alias(name) for name in feed.measures)
    )
    measure_columns = {name: -F.col("newest")[name] for name in feed.measures}
    latest_df = (
        readings.groupBy(feed.entity)
        .agg(
            F.max(F.when(is_usable(feed), sort_key)).alias("newest"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
        .withColumns({feed.time: F.col("newest")[feed.time], **measure_columns})
        .select(*feed.names, "last_ingested_at")
    )
    table = RefreshedTable(folder)
    return (
        start_upsert(
            latest_df, table, [feed.entity], F.col(feed.time).isNotNull(), every
        ),
        table,
    )


def maintain_file_alerts(
    raw: DataFrame,
    folder: SharedPath,
    feed: Feed = TURBINES,
    max_invalid_percent: float = MAX_INVALID_PERCENT,
    every: str | None = None,
) -> tuple[StreamingQuery, RefreshedTable]:
    """Maintain one alert per file whose cast failure rate exceeds `max_invalid_percent`.

    An alert is updated as more of its file arrives, and retracted if the rate drops again. Each
    batch's per-file counts go to a table because a state store would retain every file forever.
    """
    file_counts = Table(folder / "tallies")
    alerts = RefreshedTable(folder / "alerts")
    file_counts.create(_count_invalid_by_file(raw, feed).schema)
    alerts.create(
        _summarize_file_errors(
            file_counts.read_since(file_counts.last_batch()), feed
        ).schema
    )
    exceeds_limit = (
        F.col("invalid_rows") * 100 > F.col("total_rows") * max_invalid_percent
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_counts.write(_count_invalid_by_file(batch_df, feed), batch_id)
        batch_files = file_counts.read_since(batch_id - 1).select("_source_file")
        file_errors = _summarize_file_errors(
            file_counts.read().join(batch_files, "_source_file", "semi"), feed
        )
        unchanged_alerts = alerts.read().join(batch_files, "_source_file", "anti")
        alerts.write(
            file_errors.filter(exceeds_limit).unionByName(unchanged_alerts), batch_id
        )

    return start(raw, alerts, process_batch, every), alerts


def _count_invalid_by_file(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count each file's total rows, invalid rows and cast failures, with one column per field."""
    cast_failures = failed_casts(feed)
    return (
        with_typed_columns(raw, feed)
        .groupBy("_source_file")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(any_of(cast_failures.values())).alias("invalid_rows"),
            F.max("_ingested_at").alias("last_ingested_at"),
            *(
                F.count_if(failure).alias(name)
                for name, failure in cast_failures.items()
            ),
        )
    )


def _summarize_file_errors(file_counts: DataFrame, feed: Feed) -> DataFrame:
    failure_counts = F.array(*map(F.sum, feed.names))
    worst_field_index = F.array_position(
        failure_counts, F.array_max(failure_counts)
    ).cast("int")
    return file_counts.groupBy("_source_file").agg(
        *(F.sum(name).alias(name) for name in ("total_rows", "invalid_rows")),
        F.element_at(F.lit(feed.names), worst_field_index).alias("worst_field"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


def stream_latest_reading(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream `typed_readings` and return each turbine's latest usable reading."""
    readings = stream_table(spark, data_dir, "typed_readings")
    folder = resolve_work_folder(spark, output) / "latest_readings"
    query, table = maintain_latest_readings(readings, folder)
    query.awaitTermination()
    return table.read()


def invalid_row_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream `raw_readings` and return the files in which over 5% of rows fail to cast."""
    raw = stream_table(spark, data_dir, "raw_readings")
    query, table = maintain_file_alerts(
        raw, resolve_work_folder(spark, output) / "file_alerts"
    )
    query.awaitTermination()
    return table.read()
