"""Structural checks on delivered files: headers, ragged lines and recovery from schema drift."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.csv_text import (
    extract_header,
    count_non_empty,
    field_value,
    find_column_positions,
    split_fields,
)
from gustline.operators.joins import skew_safe_join
from gustline.sources import landing as csv
from gustline.sources.archive import to_archive_path, restore_landing
from gustline.sources.folders import SharedPath, materialize, resolve_work_folder
from gustline.sources.tables import read_table


def check_headers(files: DataFrame, pinned_header_path: SharedPath) -> DataFrame:
    """Compare the header in each file's `content` with the one stored at `pinned_header_path`.

    If no header is pinned yet, the earliest file's header is stored and never changed afterwards.
    """
    header = extract_header(F.col("content")).alias("header")
    headers = materialize(files.select("file_path", "landed_at", header))
    if not pinned_header_path.exists():
        sorted_headers = headers.dropna(subset="header").orderBy(
            "landed_at", "file_path"
        )
        if first_row := sorted_headers.select("header").first():
            pinned_header_path.pin(json.dumps(first_row.header))
    pinned_header = (
        json.loads(pinned_header_path.read_text())
        if pinned_header_path.exists()
        else []
    )
    return headers.select(
        "file_path", *csv.build_header_check(F.col("header"), pinned_header)
    )


def profile_files(landing_dir: SharedPath) -> DataFrame:
    """Count records, ragged lines and blank fields for every file in a folder, with any header."""
    lines, files = csv.scan_folder(landing_dir)
    header = split_fields(F.col("_header_line"))
    header_stats = files.select(
        "_uri",
        F.size(header).alias("header_fields"),
        count_non_empty(header).alias("named"),
    )

    # The header is aggregated like any other line, then subtracted from the totals.
    fields = F.col("fields")
    header_width = F.col("header_fields")
    blank_count = F.sum(
        header_width - count_non_empty(F.slice(fields, 1, header_width))
    ) - (header_width - F.col("named"))
    profiles = (
        skew_safe_join(lines, header_stats, ["_uri"])
        .withColumn("fields", split_fields(F.col("line")))
        .groupBy("_uri", header_width, "named")
        .agg(
            (F.count("*") - 1).alias("record_count"),
            F.count_if(F.size(fields) < header_width).alias("short_records"),
            F.count_if(F.size(fields) > header_width).alias("long_records"),
            blank_count.alias("null_fields"),
        )
    )

    # Empty files produce no rows in a scan, so take them from Spark's file listing.
    listed_files = csv.get_input_files(csv.read_lines(landing_dir))
    file_path = csv.relative_path(F.col("_uri"), landing_dir).alias("file_path")
    return (
        listed_files.select(file_path)
        .join(
            profiles.select(file_path, "*").drop("_uri", "named"), "file_path", "left"
        )
        .fillna(0)
    )


def recover_drifted_records(
    landing_dir: SharedPath, feed: Feed = TURBINES
) -> DataFrame:
    """Recover records from files whose header differs from the feed's, matching fields by name.

    Matching ignores case and surrounding spaces, and uses the first occurrence of a duplicate name.
    Values in unmatched columns are kept in `rescued` as name=value pairs.
    """
    lines, files = csv.scan_folder(landing_dir)
    header = F.col("header")
    fields = F.col("fields")
    column_positions = F.col("bound")
    drifted_files = materialize(
        csv.with_header_check(files, feed.names)
        .filter("status != 'ok'")
        .withColumn("bound", find_column_positions(feed.names, header))
        .withColumn(
            "unbound",
            F.array_except(F.sequence(F.lit(0), F.size(header) - 1), column_positions),
        )
    )

    def format_name_value(index: Column) -> Column:
        return F.concat(header[index], F.lit("="), field_value(fields, index))

    numbered_lines = csv.with_line_numbers(
        materialize(skew_safe_join(lines, drifted_files, ["_uri"], "left_semi"))
    )
    rescued = F.nullif(
        F.concat_ws(";", F.transform("unbound", format_name_value)), F.lit("")
    )
    return (
        skew_safe_join(numbered_lines.filter("line_no > 1"), drifted_files, ["_uri"])
        .withColumn("fields", split_fields(F.col("line")))
        .select(
            F.col("_source_file").alias("file_path"),
            (F.col("line_no") - 1).alias("record_no"),
            *(
                field_value(fields, column_positions[i]).alias(name)
                for i, name in enumerate(feed.fields)
            ),
            rescued.alias("rescued"),
        )
    )


def schema_pinning_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pin the column names of the first delivery, and compare every file's header with them."""
    pinned_header_path = resolve_work_folder(spark, output) / "pinned_header.json"
    return check_headers(read_table(spark, data_dir, "csv_files"), pinned_header_path)


def csv_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived files, and batch-read those with the expected header as strings."""
    records = csv.read_records(
        restore_landing(resolve_work_folder(spark), data_dir), TURBINES.names
    )
    return records.withColumn("_source_file", to_archive_path("_source_file"))


def csv_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived files, and count each one's records, ragged lines and blank fields."""
    profiles = profile_files(restore_landing(resolve_work_folder(spark), data_dir))
    return profiles.withColumn("file_path", to_archive_path("file_path"))


def drifted_file_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived files, and recover records from those that ingestion would reject."""
    records = recover_drifted_records(
        restore_landing(resolve_work_folder(spark), data_dir)
    )
    return records.withColumn("file_path", to_archive_path("file_path"))
