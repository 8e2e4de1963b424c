"""Deduplicate readings and report duplicate keys with conflicting values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.operators.dedupe import dedupe
from gustline.operators.repeats import with_duplicate_count
from gustline.sources.tables import read_table


def summarize_duplicate_keys(readings: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Return the row, distinct payload and file counts and ingest time range per duplicate key.

    Distinct counts are expensive, so they run only on the few rows with a duplicate key.
    """
    distinct_payloads = F.count_distinct(*feed.measures)
    return (
        with_duplicate_count(readings, feed)
        .filter("copies > 1")
        .groupBy(*feed.key, "copies")
        .agg(
            distinct_payloads.alias("distinct_payloads"),
            (distinct_payloads > 1).alias("is_conflict"),
            F.count_distinct("_source_file").alias("file_count"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
    )


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per turbine and timestamp, resolving conflicts deterministically."""
    return dedupe(read_table(spark, data_dir, "typed_readings"))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate keys and whether their rows have conflicting values."""
    return summarize_duplicate_keys(read_table(spark, data_dir, "typed_readings"))
