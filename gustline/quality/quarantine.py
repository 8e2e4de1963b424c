"""Monitor, sample and repair quarantined records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.feed import LINEAGE_COLUMNS, TURBINES, Feed
from gustline.functions.clock import utc_date
from gustline.operators.casting import (
    cast_fields,
    failed_casts,
    malformed_records,
    typed_column,
    with_typed_columns,
)
from gustline.operators.repeats import DUPLICATE
from gustline.operators.rules import (
    REASONS_COLUMN,
    all_rules_pass,
    any_rule_fails,
    failures_by_reason,
    keep,
)
from gustline.sources.folders import materialize, resolve_work_folder
from gustline.sources.store import RefreshedTable
from gustline.sources.tables import read_table

SAMPLE_SIZE = 20

# Formatting errors that are safe to fix: (pattern, replacement) pairs per field, applied in order.
_DECIMAL_COMMA = (",", ".")
_WHOLE_NUMBER = (r"\.0\z", "")
REPAIRS = {
    "turbine_id": [_WHOLE_NUMBER],
    "wind_speed": [(r" m/s\z", ""), _DECIMAL_COMMA],
    "wind_direction": [(r"°\z", ""), _WHOLE_NUMBER],
    "power_output": [(r" MW\z", ""), _DECIMAL_COMMA],
}


def compute_reason_trend(raw: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Count the raw rows sent to either quarantine, by ingest date and individual reason.

    The text is parsed once. Rows are pre-aggregated by key and date, so the window that detects
    duplicate keys sees one row per date regardless of the number of duplicates.
    """
    cast_failures = {
        f"cast {name}": failed for name, failed in failed_casts(feed).items()
    }
    records = with_typed_columns(raw, feed).select(
        utc_date("_ingested_at").alias("ingest_date"),
        *(typed_column(name).alias(name) for name in feed.fields),
        *(failed.alias(label) for label, failed in cast_failures.items()),
    )
    is_cleansed = all_rules_pass(feed.required)
    reasons = {label: F.col(label) for label in cast_failures}
    for reason, rule_failed in failures_by_reason(feed.bounds).items():
        reasons[f"rule {reason}"] = is_cleansed & rule_failed
    key_cols = [F.when(is_cleansed, F.col(name)).alias(name) for name in feed.key]
    counts_by_key = records.groupBy("ingest_date", *key_cols).agg(
        F.count("*").alias("rows"),
        *(F.count_if(condition).alias(label) for label, condition in reasons.items()),
    )

    rows_per_key = F.sum("rows").over(Window.partitionBy(*feed.key))
    duplicate_count = F.when(
        F.col(feed.time).isNotNull() & (rows_per_key > 1), F.col("rows")
    )
    labels = [*reasons, f"rule {DUPLICATE}"]
    return (
        counts_by_key.withColumn(labels[-1], duplicate_count)
        .groupBy("ingest_date")
        .agg(*(F.sum(name).alias(name) for name in ["rows", *labels]))
        .unpivot(["ingest_date", "rows"], labels, "label", "row_count")
        .filter("row_count > 0")
        .select(
            "ingest_date",
            F.substring_index("label", " ", 1).alias("stage"),
            F.regexp_replace("label", r"\A\w+ ", "").alias("reason"),
            "row_count",
            (F.col("row_count") / F.col("rows")).alias("row_share"),
        )
    )


def sample_for_review(
    quarantined: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a deterministic, uniform sample of up to `size` rows per combination of reasons.

    Each row gets an exponentially distributed sort key from a hash of its content, and the rows
    with the smallest keys are selected. Identical rows would share a hash, so they are counted and
    their keys generated as order statistics: the smallest of n independent exponential draws is
    one draw divided by n, the next adds another draw divided by n - 1, and so on.
    """
    fields = [name for name in quarantined.columns if name != REASONS_COLUMN]
    distinct_df = materialize(
        quarantined.groupBy(REASONS_COLUMN, *fields).agg(F.count("*").alias("copies"))
    )
    strata = distinct_df.groupBy(REASONS_COLUMN).agg(
        F.sum("copies").alias("stratum_rows")
    )

    # xxhash64 skips nulls, so include a null flag for each field in the hash.
    null_flags = [F.col(name).isNull() for name in fields]
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *fields, *null_flags, "copy"), 12
    )
    increment = -F.log((hash_bits + 0.5) / 2**52) / (F.col("copies") - F.col("copy"))
    candidate_indexes = F.sequence(F.lit(0), F.least("copies", F.lit(size)) - 1)
    duplicate_window = Window.partitionBy(REASONS_COLUMN, *fields).orderBy("copy")
    stratum_window = Window.partitionBy(REASONS_COLUMN).orderBy("wait", *fields)
    sampled_df = (
        distinct_df.withColumn("copy", F.explode(candidate_indexes))
        .withColumn("wait", F.sum(increment).over(duplicate_window))
        .withColumn("sample_no", F.row_number().over(stratum_window))
        .filter(F.col("sample_no") <= size)
    )
    return sampled_df.join(strata, REASONS_COLUMN).select(
        REASONS_COLUMN, "sample_no", "stratum_rows", *fields
    )


def apply_repairs(quarantined: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Apply `REPAIRS` and cast the fields, keeping the input record in the `original` column.

    Fields that still fail to cast are null. Repairs never change text that already casts, so valid
    fields keep their value.
    """
    repaired_cols = [_repair_field(name).alias(name) for name in feed.fields]
    return cast_fields(
        quarantined.select(*repaired_cols, F.struct("*").alias("original")), feed
    )


def _repair_field(name: str) -> Column:
    text = F.trim(name)
    for pattern, replacement in REPAIRS.get(name, []):
        text = F.regexp_replace(text, pattern, replacement)
    return text


def quarantine_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both quarantines by date and individual reason, to detect rising error rates early."""
    return compute_reason_trend(read_table(spark, data_dir, "raw_readings"))


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to twenty quarantined records per combination of reasons for manual review."""
    return sample_for_review(
        malformed_records(read_table(spark, data_dir, "raw_readings"))
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair quarantined records, then write and return those that now cast successfully.

    The remaining records are written to `still_quarantined` with their original text.
    """
    folder = resolve_work_folder(spark, output)
    quarantined = malformed_records(read_table(spark, data_dir, "raw_readings"))
    repaired = materialize(apply_repairs(quarantined))
    released = keep(repaired, TURBINES.required).select(
        *TURBINES.names,
        *(f"original.{name}" for name in LINEAGE_COLUMNS),
        F.col("original")[REASONS_COLUMN].alias("repaired_fields"),
    )
    still_failing = repaired.filter(any_rule_fails(TURBINES.required)).select(
        "original.*"
    )
    RefreshedTable(folder / "still_quarantined").replace(still_failing)
    return RefreshedTable(folder / "released").replace(released)
