"""Row count reconciliation by pipeline stage and by rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.stats import exceeds_threshold
from gustline.operators.casting import (
    cast_fields,
    failed_casts,
    typed_column,
    with_typed_columns,
)
from gustline.operators.dedupe import dedupe
from gustline.operators.joins import union
from gustline.operators.rules import (
    all_rules_pass,
    any_rule_fails,
    any_of,
    keep,
    rule_metrics,
)
from gustline.operators.scoring import with_score
from gustline.operators.timeline import DayPartitions, slice_of_day, split_by_skew
from gustline.sources.folders import materialize
from gustline.sources.tables import read_table

# Every row of a stage must be counted in exactly one of its listed outcomes.
RECONCILIATION_RULES = {
    "raw": ("cleansed", "cast_quarantine", "missing_only"),
    "cleansed": ("validated", "duplicates_collapsed", "bounds_dropped"),
}


def count_stages(raw: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Return the `row_count` of every `stage`. Fails if the independent counts do not reconcile."""
    records = materialize(
        with_typed_columns(raw, feed).select(
            *(typed_column(name).alias(name) for name in feed.fields),
            any_of(failed_casts(feed).values()).alias("malformed"),
        )
    )
    cleansed_df = keep(records, feed.required).drop("malformed")
    partial_counts = [
        _count_casting_stages(records, feed),
        *map(_count_validation_stages, split_by_skew(cleansed_df, feed)),
    ]
    counts = union(partial_counts, fill_missing=True)
    stages = counts.columns
    counts = counts.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in stages)
    )
    for stage, outcomes in RECONCILIATION_RULES.items():
        is_reconciled = F.col(stage) == sum(F.col(outcome) for outcome in outcomes)
        error_message = f"{stage} is not {' + '.join(outcomes)}"
        counts = counts.filter(F.assert_true(is_reconciled, error_message).isNull())
    return counts.unpivot([], stages, "stage", "row_count")


def _count_casting_stages(records: DataFrame, feed: Feed) -> DataFrame:
    return records.agg(
        F.count("*").alias("raw"),
        F.count_if(all_rules_pass(feed.required)).alias("cleansed"),
        F.count_if("malformed").alias("cast_quarantine"),
        F.count_if(any_rule_fails(feed.required) & ~F.col("malformed")).alias(
            "missing_only"
        ),
    )


def _count_validation_stages(part: DayPartitions) -> DataFrame:
    """Count dedupe, bounds and scoring outcomes of cleansed rows, in one shuffle for unskewed days."""
    feed = part.feed
    copies = F.col("copies")
    is_invalid = F.col("kept.broken")
    out_of_bounds = any_rule_fails(feed.bounds)
    deduped_df = part.rows.groupBy(*part.day, feed.time).agg(
        F.count("*").alias("copies"),
        F.count_if(out_of_bounds).alias("out_of_bounds"),
        F.min(F.struct(out_of_bounds.alias("broken"), *feed.measures)).alias("kept"),
    )
    if part.crowded:
        deduped_df = deduped_df.withColumn("_slice", slice_of_day(feed))
    value = F.when(
        ~is_invalid | F.lit(not feed.bounds_first), F.col("kept")[feed.measure]
    )
    scored = with_score(part.with_rows(deduped_df), "score", value)
    count_exprs = {
        "duplicates_collapsed": F.sum(copies - 1),
        "bounds_dropped": F.count_if(F.col("out_of_bounds") == copies),
        "rule_quarantine": F.sum(
            F.when(copies > 1, copies).otherwise(F.col("out_of_bounds"))
        ),
        "validated": F.count_if(~is_invalid),
        "anomalies": F.count_if(
            ~is_invalid & exceeds_threshold(F.col("score"), feed.threshold)
        ),
    }
    daily_counts = scored.rows.groupBy(*part.day).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    totals = [F.sum(name).alias(name) for name in count_exprs]
    return daily_counts.agg(
        *totals, F.count_if(F.col("validated") > 0).alias("summary_rows")
    )


def count_rule_failures(raw: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Count the rows that pass and fail each not-null rule, and each bound after deduplication."""
    records = cast_fields(raw.select(*feed.names), feed)
    metrics_by_stage = {
        "cleansed": rule_metrics(records, feed.required),
        "validated": rule_metrics(
            dedupe(keep(records, feed.required), feed), feed.bounds
        ),
    }
    return union(
        df.select(F.lit(stage).alias("stage"), "*")
        for stage, df in metrics_by_stage.items()
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every raw row: typed, quarantined, incomplete, duplicate, dropped or validated."""
    return count_stages(read_table(spark, data_dir, "raw_readings"))


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passing and failing rows for each named rule of the cleansed and validated tables."""
    return count_rule_failures(read_table(spark, data_dir, "raw_readings"))
