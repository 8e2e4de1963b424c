"""Data volume reports that use stored table metadata to avoid full scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.plans.target import Target
from gustline.sources.archive import to_archive_path, restore_landing
from gustline.sources.arrivals import record_arrivals
from gustline.sources.folders import resolve_work_folder
from gustline.sources.readings import ReadingsTable
from gustline.sources.tables import stream_table
from gustline.streaming.cleansing import append_cleansed

# The smallest percentage of all rows that the per-batch sketches are guaranteed to detect.
HOT_KEY_PERCENT = 0.5


def find_hot_keys(
    readings: ReadingsTable, percent: float = HOT_KEY_PERCENT
) -> DataFrame:
    """Return the exact count and share of each entity and `date` with over `percent` of all rows.

    Such a key must also exceed that share in at least one batch, so it appears among that batch's
    heavy hitters. Only those candidate entities and days are read and counted.
    """
    if percent < HOT_KEY_PERCENT:
        raise ValueError(
            f"days with under {HOT_KEY_PERCENT}% of the rows are not all noted"
        )
    candidates = {
        pair for heavy_hitters in readings.heaviest() for pair in heavy_hitters
    }
    entity = F.col(readings.entity)
    total_rows = readings.read().count()
    return (
        readings.read({day for day, _ in candidates})
        .filter(entity.isin(sorted({name for _, name in candidates if name})))
        .groupBy(entity, readings.day.alias("date"))
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") * 100 > total_rows * percent)
        .withColumn("row_share", F.col("row_count") / total_rows)
    )


def compute_folder_volumes(arrivals: DataFrame) -> DataFrame:
    """Aggregate the arrivals ledger into delivery counts and byte sizes per landing `folder`."""
    folder = F.regexp_extract("_source_file", r"(?s)\A(.*)/", 1).alias("folder")
    return arrivals.groupBy(folder).agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("_delivery") > 1).alias("overwrites"),
        F.count_if(F.col("size") == 0).alias("empty_files"),
        F.sum("size").alias("total_bytes"),
        F.max("size").alias("largest_bytes"),
    )


def flooding_turbines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cleanse `raw_readings` and return the turbine-days that account for over 0.5% of the rows."""
    target = Target(resolve_work_folder(spark, output), "from_raw_readings")
    append_cleansed(
        stream_table(spark, data_dir, "raw_readings"), target
    ).awaitTermination()
    return find_hot_keys(target.cleansed)


def landed_volumes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived files and report deliveries and bytes per folder from file metadata."""
    root = resolve_work_folder(spark, output)
    ledger = Target(root).arrivals
    record_arrivals(restore_landing(root, data_dir), ledger)
    return compute_folder_volumes(
        ledger.read().withColumn("_source_file", to_archive_path("_source_file"))
    )
