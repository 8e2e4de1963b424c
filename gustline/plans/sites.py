"""Run the daily pipeline for multiple sites, each with its own CSV schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.csv_text import extract_header
from gustline.operators.joins import union
from gustline.plans.daily_run import run_daily, run_concurrently
from gustline.plans.target import Target
from gustline.sources.archive import to_archive_path, restore_files
from gustline.sources.folders import SharedPath, resolve_work_folder
from gustline.sources.listing import visible_entries
from gustline.sources.tables import read_table

_PROFILE_SCHEMA = (
    "_source_file string, column_no int, column_name string, filled_rows bigint, raw_rows bigint, "
    "cleansed_rows bigint, max_power_output double"
)


def run_sites(spark: SparkSession, landing: str, root: str, **options) -> list[Target]:
    """Run the daily pipeline for each subfolder of `landing`, into the target of the same name.

    A site's raw schema comes from its first delivery. A failing site does not block the others;
    its error is raised once all have finished. `options` are passed to `run_daily`.
    """
    entries = visible_entries(SharedPath(spark, landing), "")
    sites = [entry.name for entry in entries if entry.size is None]
    run_site = partial(run_daily, spark, root=root, own_columns=True, **options)
    return run_concurrently(
        spark, *(partial(run_site, f"{landing}/{site}", target=site) for site in sites)
    )


def profile_columns(site: Target) -> DataFrame:
    """Return non-null counts per ingested file and pinned column, with cleansed stats per file."""
    header = site.pinned_header()
    raw_df = site.raw.read()
    measure = site.feed.measure
    positional_cols = [f"_{i}" for i in range(len(header))]
    counts_df = (
        raw_df.toDF(*positional_cols, *raw_df.columns[len(header) :])
        .groupBy("_source_file")
        .agg(
            F.array(*map(F.count, positional_cols)).alias("filled"),
            F.count("*").alias("raw_rows"),
        )
    )
    max_col = f"max_{measure}"
    agg_exprs = [F.count("*").alias("cleansed_rows"), F.max(measure).alias(max_col)]
    cleansed_stats_df = site.cleansed.read().groupBy("_source_file").agg(*agg_exprs)
    return (
        counts_df.join(cleansed_stats_df, "_source_file", "left")
        .select("*", F.posexplode("filled").alias("place", "filled_rows"))
        .select(
            "_source_file",
            (F.col("place") + 1).alias("column_no"),
            F.lit(header)[F.col("place")].alias("column_name"),
            "filled_rows",
            "raw_rows",
            F.coalesce("cleansed_rows", F.lit(0)).alias("cleansed_rows"),
            max_col,
        )
    )


def site_columns_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group the archived files into sites by header, run each, and return the column profiles."""
    root = resolve_work_folder(spark, output)
    archive_df = read_table(spark, data_dir, "csv_files")
    header = extract_header(F.col("content"))
    site_name = F.concat(
        F.lit("site-"), F.left(F.sha2(F.to_json(header), 256), F.lit(16))
    )
    restore_files(archive_df.filter(header.isNotNull()), root / "landing", site_name)
    sites = run_sites(
        spark, f"{root}/landing", str(root), outputs=["cast_quarantine", "summary"]
    )
    profiles_df = union(
        [
            spark.createDataFrame([], _PROFILE_SCHEMA).limit(0),
            *map(profile_columns, sites),
        ]
    )
    return profiles_df.select(
        to_archive_path("_source_file").alias("file_path"), *profiles_df.columns[1:]
    )
