"""Verify the published tables against the stored tables, and repair any mismatches.

Other tools use the published folders and may delete, copy or corrupt files there. A regular run
would not detect this, since it publishes only its own changes. Both sides are aggregated to a row
count and checksum per file, so no data rows are shuffled, and then compared per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.joins import union
from gustline.plans.catalog import register
from gustline.plans.publishing import (
    NO_ROWS,
    Publication,
    published_folder,
    published_tables,
)
from gustline.plans.target import Target
from gustline.sources.landing import get_input_files

# A table with more mismatched partitions than this is republished in full, not per partition.
MAX_REPAIRED_CELLS = 10_000
_FINDINGS_SCHEMA = "table_name string, cell string, stored_rows long, published_rows long, status string"


def verify_published(target: Target) -> DataFrame:
    """Return `stored_rows`, `published_rows` and `status` per `table_name` and partition (`cell`).

    The status is current, missing, altered, or unreadable if any file in the partition yields no
    rows. Files outside the partition folders are grouped into one partition with an empty name.
    """
    comparisons = [
        _compare_table(target, table_name)
        for table_name in sorted(published_tables(target))
    ]
    return (
        union(comparisons)
        if comparisons
        else target.home.spark.createDataFrame([], _FINDINGS_SCHEMA)
    )


def repair_published(target: Target) -> list[str]:
    """Republish the partitions that are not current, and return the names of the repaired tables.

    The previous contents are retained under `_versions`, like any replaced folder.
    """
    if published_tables(target) and not target.is_current():
        raise ValueError(f"{target.folder} is not the generation that readers use")
    repaired_tables = []
    for table_name in sorted(published_tables(target)):
        mismatched_df = (
            _compare_table(target, table_name)
            .filter("status != 'current'")
            .select("cell")
        )
        if partitions := {
            row.cell for row in mismatched_df.take(MAX_REPAIRED_CELLS + 1)
        }:
            publication = Publication(target, table_name)
            publication.include(
                None
                if "" in partitions or len(partitions) > MAX_REPAIRED_CELLS
                else partitions
            )
            publication.write()
            publication.release()
            repaired_tables.append(table_name)
    if repaired_tables:
        register(target)
    return repaired_tables


def _compare_table(target: Target, table_name: str) -> DataFrame:
    table = getattr(target, table_name)
    published_path = published_folder(target, table_name)
    stored_df = table.read()
    reader = published_path.spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=True
    )
    file_stats = [_compute_file_checksums(stored_df, "stored")]
    if published_path.exists():
        published_df = reader.schema(stored_df.schema).parquet(str(published_path))
        listed_files = get_input_files(published_df).filter(
            ~F.col("_uri").endswith(f"/{table_name}/{NO_ROWS}")
        )
        file_stats += [
            _compute_file_checksums(published_df, "published"),
            listed_files.withColumn("listed", F.lit(True)),
        ]
    else:
        file_stats.append(
            _compute_file_checksums(stored_df.limit(0), "published").withColumn(
                "listed", F.lit(True)
            )
        )

    subpartition_pattern = "".join(
        f"/{level}=[^/]+" for level in list(table.levels)[1:]
    )
    partition = F.regexp_extract(
        "_uri", rf"/day=([-+\d]+{subpartition_pattern})/[^/]+\z", 1
    ).alias("cell")
    row_counts = {
        side: F.coalesce(F.sum(f"{side}_rows"), F.lit(0))
        for side in ("stored", "published")
    }
    is_match = (row_counts["stored"] == row_counts["published"]) & (
        F.sum("stored") == F.sum("published")
    )
    status = (
        F.when(F.count("listed") > F.count("published"), "unreadable")
        .when(row_counts["published"] == 0, "missing")
        .when(is_match, "current")
        .otherwise("altered")
    )
    count_columns = (total.alias(f"{side}_rows") for side, total in row_counts.items())
    comparison_df = (
        union(file_stats, fill_missing=True)
        .groupBy(partition)
        .agg(*count_columns, status.alias("status"))
    )
    return comparison_df.select(F.lit(table_name).alias("table_name"), "*")


def _compute_file_checksums(df: DataFrame, side: str) -> DataFrame:
    """Return each file's row count and an order-independent checksum (the sum of its row hashes)."""
    # xxhash64 skips nulls, so hash the null flags too to detect values shifted between columns.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(28)")
    hashes_df = df.select(
        F.col("_metadata.file_path").alias("_uri"), row_hash.alias("hash")
    )
    aggregations = F.count("*").alias(f"{side}_rows"), F.sum("hash").alias(side)
    return hashes_df.groupBy("_uri").agg(*aggregations)
