"""Reports on cast failures and null values in raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.clock import utc_date
from gustline.functions.csv_text import concat_matching_labels
from gustline.operators.casting import failed_casts, typed_column, with_typed_columns
from gustline.operators.rules import any_of
from gustline.sources.tables import read_table

# At this size, the top-k sketch's count error is below 0.1% of the total failures.
MAX_TRACKED_VALUES = 4096
MIN_BAD_VALUE_SHARE = 0.015


def find_incomplete(raw: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Return the records with a null typed value, listing the affected fields in `null_fields`.

    `missing_only` flags records whose nulls all come from blanks rather than failed casts. They
    are in neither the cleansed table nor the quarantine, so they appear only in this report.
    """
    null_fields = concat_matching_labels(
        {name: typed_column(name).isNull() for name in feed.fields}
    )
    missing_only = ~any_of(failed_casts(feed).values())
    return (
        with_typed_columns(raw, feed)
        .select(
            *raw.columns,
            null_fields.alias("null_fields"),
            missing_only.alias("missing_only"),
        )
        .filter("null_fields != ''")
    )


def profile_nulls(raw: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Count blank values and failed casts per ingest date and field."""
    field_stats = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("blank_count"),
            F.count_if(cast_failed).alias("failed_count"),
        )
        for name, cast_failed in failed_casts(feed).items()
    ]
    return (
        with_typed_columns(raw, feed)
        .groupBy(utc_date("_ingested_at").alias("ingest_date"))
        .agg(F.array(*field_stats).alias("fields"))
        .select("ingest_date", F.inline("fields"))
        .withColumn("null_count", F.col("blank_count") + F.col("failed_count"))
    )


def find_frequent_bad_values(raw: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Return the raw values that account for more than about 1.5% of a field's failed casts.

    Each task keeps a fixed-size sketch, so the long tail of rare values is never shuffled.
    """
    cast_failures = failed_casts(feed)
    bad_values = [
        F.when(cast_failed, F.col(name)).alias(name)
        for name, cast_failed in cast_failures.items()
    ]
    top_k = int(1 / MIN_BAD_VALUE_SHARE) + 1
    return (
        with_typed_columns(raw, feed)
        .filter(any_of(cast_failures.values()))
        .select(*bad_values)
        .unpivot([], feed.names, "field_name", "text")
        .dropna()
        .groupBy("field_name")
        .agg(
            F.expr(f"approx_top_k(text, {top_k}, {MAX_TRACKED_VALUES})").alias("top"),
            F.count("*").alias("failed_total"),
        )
        .select(
            "field_name",
            F.inline("top").alias("bad_value", "estimated_count"),
            "failed_total",
        )
        .filter(F.col("estimated_count") >= MIN_BAD_VALUE_SHARE * F.col("failed_total"))
    )


def typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with a typed column for each field, for inspecting failed casts."""
    return with_typed_columns(read_table(spark, data_dir, "raw_readings"))


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with a null typed value, including those dropped only for blanks."""
    return find_incomplete(read_table(spark, data_dir, "raw_readings"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blanks and failed casts per ingest date and field."""
    return profile_nulls(read_table(spark, data_dir, "raw_readings"))


def approx_frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw values that most often fail to cast in each field, with estimated counts."""
    return find_frequent_bad_values(read_table(spark, data_dir, "raw_readings"))
