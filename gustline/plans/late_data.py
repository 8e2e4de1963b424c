"""Report how late-arriving and resent readings change previously published results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.feed import TURBINES
from gustline.functions.clock import is_late_arrival, utc_date
from gustline.operators.joins import sift, union
from gustline.operators.rules import all_rules_pass
from gustline.operators.scoring import SCORE_COLUMNS
from gustline.operators.timeline import split_by_skew
from gustline.plans import views
from gustline.plans.target import Target
from gustline.plans.upsert import upsert_summary
from gustline.sources.folders import materialize, resolve_work_folder
from gustline.sources.store import RefreshedTable
from gustline.sources.tables import read_table

_ON_TIME, _LATE = 0, 1
_DAY_KEY = ["turbine_id", "date"]


def late_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary after loading late readings, with each day's previous count."""
    target = _run_with_late_data(
        spark,
        data_dir,
        lambda tables: upsert_summary(tables.daily_summary, tables.cleansed),
    )
    previous_counts_df = target.daily_summary.read(as_of=_ON_TIME).select(
        *_DAY_KEY, F.col("reading_count").alias("previous_count")
    )
    late_days_df = (
        target.cleansed.read_since(_ON_TIME)
        .select("turbine_id", utc_date("timestamp").alias("date"))
        .distinct()
        .withColumn("had_late_rows", F.lit(True))
    )
    return (
        target.daily_summary.read()
        .join(previous_counts_df, _DAY_KEY, "left")
        .join(late_days_df, _DAY_KEY, "left")
        .fillna({"previous_count": 0, "had_late_rows": False})
    )


def late_data_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalies raised or cleared by late readings, with scores before and after."""

    def rescore(tables: Target) -> None:
        views.refresh_validated(tables)
        views.refresh_anomalies(tables)

    return find_flag_changes(
        _run_with_late_data(spark, data_dir, rescore), _ON_TIME, _LATE
    )


def find_flag_changes(target: Target, before: int, after: int) -> DataFrame:
    """Return the readings whose anomaly flag differs between batches `before` and `after`."""
    key_cols = target.feed.key
    days = target.anomalies.days_since(before)

    def read_scores(table: RefreshedTable, batch_id: int, alias: str) -> DataFrame:
        return table.read(days, as_of=batch_id).select(
            *key_cols, F.col("deviation_sigmas").alias(alias)
        )

    was_flagged = F.col("was").isNotNull()
    is_flagged = F.col("now").isNotNull()
    changed_df = materialize(
        read_scores(target.anomalies, before, "was")
        .join(read_scores(target.anomalies, after, "now"), key_cols, "full")
        .filter(was_flagged != is_flagged)
        .select(
            *key_cols,
            F.when(is_flagged, "raised").otherwise("cleared").alias("flag_change"),
        )
    )
    scores_df = read_scores(target.validated, before, "sigmas_before").unionByName(
        read_scores(target.validated, after, "sigmas_after"), allowMissingColumns=True
    )
    return (
        sift(scores_df, changed_df, key_cols)
        .join(changed_df, key_cols)
        .groupBy(*key_cols, "flag_change")
        .agg(*(F.max(name).alias(name) for name in ("sigmas_before", "sigmas_after")))
    )


def late_refresh_by_bucket(
    spark: SparkSession, data_dir: str, buckets: int = 4
) -> DataFrame:
    """Load late readings, rewriting only the affected buckets, and return the validated table."""
    validated = _run_with_late_data(
        spark, data_dir, views.refresh_validated, buckets
    ).validated
    return validated.read().select(*TURBINES.names, *SCORE_COLUMNS)


def _run_with_late_data(
    spark: SparkSession,
    data_dir: str,
    refresh: Callable[[Target], None],
    buckets: int | None = None,
) -> Target:
    """Write the on-time readings and then the late ones, calling `refresh` after each batch."""
    target = Target(resolve_work_folder(spark))
    readings_df = read_table(spark, data_dir, "typed_readings")
    is_late = is_late_arrival("timestamp", "_ingested_at")
    for batch_id, condition in [(_ON_TIME, ~is_late), (_LATE, is_late)]:
        target.cleansed.write(
            readings_df.filter(condition).select(*TURBINES.names), batch_id
        )
        target.buckets.choose(target.cleansed, buckets)
        refresh(target)
    return target


def summary_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each turbine-day's summary, one per run that changed it."""
    return build_summary_revisions(read_table(spark, data_dir, "typed_readings"))


def build_summary_revisions(readings_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the daily power summary.

    Each version applies from `valid_from` until `valid_to`, which is null for the current one.
    """
    splits = split_by_skew(readings_df, where=all_rules_pass(TURBINES.bounds))
    return _aggregate_versions(union(_spans(split.rows) for split in splits))


def _spans(valid_df: DataFrame) -> DataFrame:
    """Aggregate power output per turbine-day and validity interval (`since`, `until`)."""
    key_cols = [*_DAY_KEY, "timestamp"]
    run_window = Window.partitionBy(*key_cols).orderBy("since")
    previous_min = F.min("offered").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    power = F.col("offered.power_output")
    return (
        valid_df.groupBy(*key_cols, F.col("_ingested_at").alias("since"))
        .agg(F.min(F.struct(*TURBINES.measures)).alias("offered"))
        .withColumn(
            "ignored", F.coalesce(F.col("offered") >= previous_min, F.lit(False))
        )
        .filter("NOT ignored")
        .withColumn("until", F.lead("since").over(run_window))
        .groupBy(*_DAY_KEY, "since", "until")
        .agg(
            F.count("*").alias("size"),
            F.sum(power).alias("total"),
            F.min(power).alias("least"),
            F.max(power).alias("greatest"),
        )
    )


def _aggregate_versions(intervals_df: DataFrame) -> DataFrame:
    """Aggregate the validity intervals that are active at each run.

    Values are never subtracted, because a minimum or a NaN cannot be retracted. Open intervals
    use running aggregates; the few closed by a resend are exploded into one row per run they cover.
    """
    day_window = Window.partitionBy(*_DAY_KEY)
    is_open = F.col("until").isNull()
    active_runs = F.filter(
        "runs", lambda run: (run >= F.col("since")) & (run < F.col("until"))
    )
    exploded_df = intervals_df.withColumn(
        "runs", F.collect_set("since").over(day_window)
    ).withColumn(
        "valid_from",
        F.explode(F.when(is_open, F.array("since")).otherwise(active_runs)),
    )
    agg_fns = {"size": F.sum, "total": F.sum, "least": F.min, "greatest": F.max}
    running_window = day_window.orderBy("valid_from")
    agg_exprs = []
    for name, agg_fn in agg_fns.items():
        agg_exprs.append(
            agg_fn(agg_fn(F.when(is_open, F.col(name))))
            .over(running_window)
            .alias(name)
        )
        agg_exprs.append(agg_fn(F.when(~is_open, F.col(name))).alias(f"ended_{name}"))
    versions_df = exploded_df.groupBy(*_DAY_KEY, "valid_from").agg(*agg_exprs)
    reading_count, total_power = (
        F.coalesce(name, F.lit(0)) + F.coalesce(f"ended_{name}", F.lit(0))
        for name in ("size", "total")
    )
    return versions_df.select(
        *_DAY_KEY,
        "valid_from",
        F.lead("valid_from").over(running_window).alias("valid_to"),
        reading_count.alias("reading_count"),
        F.least("least", "ended_least").alias("min_power_output"),
        F.greatest("greatest", "ended_greatest").alias("max_power_output"),
        (total_power / reading_count).alias("avg_power_output"),
    )
