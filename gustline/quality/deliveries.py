"""Completeness, timeliness and duplicate checks for file deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import (
    DAY,
    HOUR,
    is_late_arrival,
    utc_midnight,
    seconds_between,
    utc_date,
)
from gustline.operators.calendar import collect_distinct_days, cross_join_days
from gustline.operators.joins import skew_safe_join
from gustline.operators.medians import compute_medians
from gustline.sources.folders import materialize
from gustline.sources.tables import read_table, read_tables

# The daily run starts at 10:15 UTC and expects the previous day's files.
DEADLINE_SECONDS = DAY + 10 * HOUR + 15 * 60
# No data logger buffers readings for this long.
MAX_AGE_DAYS = 365
# A group's daily file: date, group id and an optional suffix such as "_retry".
GROUP_FILE_PATTERN = r"(?s)\A(\d{4}-\d\d-\d\d)/group_(\d+)(?:_.*)?\.csv\z"
_TWO_LINES_PATTERN = r"\A\s*+\S[^\n]*+\n\s*+\S"


def measure_lateness(readings: DataFrame) -> DataFrame:
    """Return arrival delays and the number of existing turbine-days updated, per ingest date."""
    arrivals = readings.select(
        "turbine_id",
        utc_date("timestamp").alias("date"),
        utc_date("_ingested_at").alias("ingest_date"),
        seconds_between("timestamp", "_ingested_at").alias("delay"),
        is_late_arrival("timestamp", "_ingested_at").alias("late"),
    )
    first_ingest_date = F.min("ingest_date").over(
        Window.partitionBy("turbine_id", "date")
    )
    totals = (
        arrivals.groupBy("turbine_id", "date", "ingest_date")
        .agg(
            F.count("*").alias("rows"),
            F.count_if("late").alias("late"),
            F.max("delay").alias("delay"),
        )
        .withColumn("reopens", F.col("ingest_date") > first_ingest_date)
        .groupBy("ingest_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("late").alias("late_rows"),
            F.max("delay").alias("max_delay_seconds"),
            F.count_if("reopens").alias("reopened_days"),
        )
    )
    median_delays = compute_medians(
        arrivals, ["ingest_date"], F.col("delay"), "median_delay_seconds"
    )
    return totals.join(median_delays, "ingest_date").select(
        "ingest_date",
        "row_count",
        "late_rows",
        "median_delay_seconds",
        "max_delay_seconds",
        "reopened_days",
    )


def find_clock_faults(
    readings: DataFrame, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Summarize, per turbine and file, rows timestamped after ingestion or implausibly long before.

    These rows pass every validation rule and then create spurious days in the summary.
    """
    age_seconds = seconds_between("timestamp", "_ingested_at")
    fault = F.when(age_seconds < 0, "ahead").when(
        age_seconds > max_age_days * DAY, "reset"
    )
    return (
        readings.withColumn("fault", fault)
        .dropna(subset="fault")
        .groupBy("turbine_id", "_source_file", "fault")
        .agg(
            F.count("*").alias("row_count"),
            F.min("timestamp").alias("first_stamp"),
            F.max("timestamp").alias("last_stamp"),
            F.count_distinct(utc_date("timestamp")).alias("false_days"),
        )
    )


def check_completeness(files: DataFrame, groups: DataFrame) -> DataFrame:
    """Mark each group's delivery as on time, late or missing for every date found in a file path."""
    parsed_files = files.select(
        F.regexp_extract("file_path", GROUP_FILE_PATTERN, 1)
        .try_cast("date")
        .alias("date"),
        F.regexp_extract("file_path", GROUP_FILE_PATTERN, 2)
        .try_cast("long")
        .alias("group_id"),
        "landed_at",
    )
    landed_df = parsed_files.groupBy("group_id", "date").agg(
        F.count("*").alias("file_count"), F.min("landed_at").alias("first_landed_at")
    )
    status = (
        F.when(F.col("first_landed_at").isNull(), "missing")
        .when(
            seconds_between(utc_midnight("date"), "first_landed_at")
            <= DEADLINE_SECONDS,
            "on_time",
        )
        .otherwise("late")
    )
    expected_df = cross_join_days(
        groups.select("group_id"), collect_distinct_days(parsed_files, F.col("date"))
    )
    return (
        expected_df.join(landed_df.dropna(), ["group_id", "date"], "left")
        .fillna({"file_count": 0})
        .withColumn("status", status)
    )


def find_resent_files(files: DataFrame) -> DataFrame:
    """Return the files with at least one record whose content already landed under another name.

    Contents are read once and compared by their SHA-256, so only digests are shuffled.
    """
    digests = materialize(
        files.filter(F.col("content").rlike(_TWO_LINES_PATTERN)).select(
            "file_path",
            "landed_at",
            F.sha2("content", 256).alias("digest"),
            F.octet_length("content").cast("long").alias("content_bytes"),
        )
    )
    earliest_file = F.min(F.struct("landed_at", "file_path"))
    originals = (
        digests.groupBy("digest")
        .agg(earliest_file.alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        skew_safe_join(digests, originals, ["digest"])
        .filter("file_path != original.file_path")
        .select(
            "file_path",
            F.col("original.file_path").alias("original_path"),
            seconds_between("original.landed_at", "landed_at").alias("delay_seconds"),
            "content_bytes",
        )
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late each day's readings were, and how many published turbine-days they updated."""
    return measure_lateness(read_table(spark, data_dir, "typed_readings"))


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the turbines and files with readings from a clock that was reset or runs ahead."""
    return find_clock_faults(read_table(spark, data_dir, "typed_readings"))


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each group's daily file landed, and whether it met the run's deadline."""
    return check_completeness(
        *read_tables(spark, data_dir, "csv_files", "turbine_groups")
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate files that were redelivered under another name."""
    return find_resent_files(read_table(spark, data_dir, "csv_files"))
