"""Compare each delivery with the previous delivery at the same path.

When file names are reused, most files simply contain the next day's data. Some, however, repeat,
extend, truncate or correct the previous delivery. Corrections need handling: deduplication picks a
reading by its values rather than by arrival order, so the superseded delivery must be withdrawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.feed import DELIVERY_COLUMNS, TURBINES, Feed
from gustline.operators.joins import skew_safe_join
from gustline.plans.daily_run import split, withdraw_and_refresh
from gustline.plans.target import Target
from gustline.plans.withdrawal import exclude_withdrawn
from gustline.sources.archive import restore_landing, to_restored_path
from gustline.sources.folders import materialize, resolve_work_folder
from gustline.sources.tables import read_table
from gustline.streaming.ingest import append_raw, register_deliveries

COUNT_COLUMNS = ("unchanged", "revised", "added", "dropped")


def compare_deliveries(readings: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Compare each delivery of typed `readings` with the `previous` non-empty one at its path.

    A key is `unchanged` if it has the same set of values in both deliveries, `revised` if the
    values differ, and `added` or `dropped` if it appears in only one. `kind` is the first match
    among new_data (no keys in common), correction, repeat, extension, truncation and overlap.

    Each key is compared with its previous version using `lag` instead of a self-join, so a window
    spans only the deliveries of one key, and duplicate rows are collapsed before the shuffle.
    """
    key_cols = list(feed.key)
    delivery_cols = list(DELIVERY_COLUMNS)
    versions = (
        readings.select(
            *delivery_cols, *key_cols, F.xxhash64(*feed.measures).alias("_values")
        )
        .distinct()
        .groupBy(*delivery_cols, *key_cols)
        .agg(F.bit_xor("_values").alias("_values"))
    )
    key_window = Window.partitionBy("_source_file", *key_cols).orderBy("_delivery")
    key_changes = versions.select(
        *delivery_cols,
        F.lag("_delivery").over(key_window).alias("seen_in"),
        (F.lag("_values").over(key_window) != F.col("_values")).alias("differs"),
    )
    totals = (
        key_changes.groupBy(*delivery_cols, "seen_in")
        .agg(F.count("*").alias("keys"), F.count_if("differs").alias("revised"))
        .groupBy(*delivery_cols)
        .agg(
            F.sum("keys").alias("own"),
            F.max(F.struct("seen_in", "keys", "revised")).alias("met"),
        )
    )
    path_window = Window.partitionBy("_source_file").orderBy("_delivery")
    previous = F.lag("_delivery").over(path_window)
    shared, revised = (
        F.when(F.col("met.seen_in") == previous, F.col("met")[name]).otherwise(0)
        for name in ("keys", "revised")
    )
    counts = (
        shared - revised,
        revised,
        F.col("own") - shared,
        F.lag("own").over(path_window) - shared,
    )
    count_cols = (count.alias(name) for count, name in zip(counts, COUNT_COLUMNS))
    comparisons = totals.select(*delivery_cols, previous.alias("previous"), *count_cols)
    return comparisons.filter("previous IS NOT NULL").withColumn(
        "kind", _classify_delivery()
    )


def _classify_delivery() -> Column:
    unchanged, revised, added, dropped = (F.col(name) > 0 for name in COUNT_COLUMNS)
    return (
        F.when(~unchanged & ~revised, "new_data")
        .when(revised, "correction")
        .when(~added & ~dropped, "repeat")
        .when(~dropped, "extension")
        .when(~added, "truncation")
        .otherwise("overlap")
    )


def find_superseded_deliveries(comparisons: DataFrame) -> DataFrame:
    """Return deliveries fully restated by a later correction, so withdrawing them loses no keys."""
    path_window = Window.partitionBy("_source_file").orderBy(F.desc("_delivery"))

    def next_delivery_with(count_col: str) -> Column:
        return F.min(F.when(F.col(count_col) > 0, F.col("_delivery"))).over(path_window)

    next_correction = next_delivery_with("revised")
    next_drop = next_delivery_with("dropped")
    is_restated = next_correction.isNotNull() & (
        next_drop.isNull() | (next_correction < next_drop)
    )
    restated_df = comparisons.withColumn("restated", is_restated).filter("restated")
    return restated_df.select("_source_file", F.col("previous").alias("_delivery"))


def compare_overwrites(target: Target) -> DataFrame:
    """Run `compare_deliveries` on a target's reused paths, excluding withdrawn deliveries."""
    reused_paths = target.arrivals.read().filter("_delivery = 2").select("_source_file")
    readings = skew_safe_join(
        exclude_withdrawn(target, target.cleansed.read()),
        reused_paths,
        ["_source_file"],
        "semi",
    )
    return compare_deliveries(readings, target.feed)


def accept_corrections(target: Target) -> DataFrame:
    """Withdraw superseded deliveries from all derived and published tables, and return them."""
    superseded = materialize(find_superseded_deliveries(compare_overwrites(target)))
    if not superseded.isEmpty():
        withdraw_and_refresh(target, superseded)
    return superseded


def successive_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archived files and compare each with the previous file from the same sender.

    A sender is identified by the file name, ignoring the folder and any `_retry` suffix.
    """
    root = resolve_work_folder(spark, output)
    target = Target(root)
    landing = restore_landing(root, data_dir)
    register_deliveries(landing, target)
    append_raw(landing, target)
    split(target.raw, target, outputs=())

    file_name = F.regexp_replace(
        F.substring_index("file_path", "/", -1), r"_retry\.csv\z", ".csv"
    )
    delivery_no = F.row_number().over(
        Window.partitionBy(file_name).orderBy("landed_at", "file_path")
    )
    senders = read_table(spark, data_dir, "csv_files").select(
        to_restored_path(F.col("file_path")).alias("_source_file"),
        F.struct(
            file_name.alias("_source_file"), delivery_no.cast("long").alias("_delivery")
        ).alias("sent"),
    )
    joined_df = skew_safe_join(target.cleansed.read(), senders, ["_source_file"])
    renames = {
        "_source_file": "file_name",
        "_delivery": "delivery_no",
        "previous": "previous_no",
    }
    return compare_deliveries(
        joined_df.select(*TURBINES.names, "sent.*")
    ).withColumnsRenamed(renames)
