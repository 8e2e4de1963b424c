"""Derived tables that depend on a full day of readings, and so are refreshed, not appended to.

A late, resent or withdrawn reading can change every score in its own turbine-day, but no others.
A refresh recomputes those turbine-days from all their rows, with the same result as a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gustline.feed import TURBINES, Feed, Rule
from gustline.operators import timeline
from gustline.operators.repeats import suspect_readings
from gustline.operators.scoring import (
    SCORE_COLUMNS,
    context_columns,
    list_anomalies,
    score,
    validate,
)
from gustline.operators.summary import daily_summary, summarise_days, summarise_hours
from gustline.operators.timeline import SkewedDays, ShardLayout
from gustline.plans.input_files import InputFileTracker
from gustline.plans.run_log import observe_row_count
from gustline.plans.target import Target
from gustline.plans.upsert import AffectedKeys, plan_incremental_change
from gustline.plans.withdrawal import read_changed_readings, exclude_withdrawn
from gustline.sources.folders import resolve_work_folder
from gustline.sources.store import (
    RefreshBatch,
    RefreshedTable,
    Table,
    get_partition_day,
)
from gustline.sources.tables import read_table

# A transformation that derives a table from typed readings, given the skewed entity-days.
Derivation = Callable[[DataFrame, Feed, SkewedDays], DataFrame]
# Tables derived from an input table use their own target, separate from the daily run's tables.
_TARGET_NAME = "from_typed_readings"


def refresh_validated(target: Target) -> None:
    """Score and store the changed turbine-days in one shuffle."""
    table, feed = target.validated, target.feed
    change, days = _get_pending_cleansed_change(target, table)

    def score_readings(df: DataFrame) -> DataFrame:
        shard_layout = ShardLayout.of(
            table.spark, target.cleansed.day_rows(days), target.buckets.count
        )
        return score(df, feed, target.cleansed.crowded_entities(days), shard_layout)

    _apply_change(target, table, change, score_readings, feed.bounds, by_day=True)


def refresh_rule_quarantine(target: Target) -> None:
    change, days = _get_pending_cleansed_change(target, target.rule_quarantine)

    def find_suspect_readings(df: DataFrame) -> DataFrame:
        return suspect_readings(df, target.feed, target.cleansed.crowded_entities(days))

    _apply_change(target, target.rule_quarantine, change, find_suspect_readings)


def refresh_anomalies(target: Target) -> None:
    _refresh_from_validated(target, target.anomalies, list_anomalies)


def refresh_daily_summary(target: Target) -> None:
    _refresh_from_validated(target, target.daily_summary, summarise_days)


def refresh_hourly_summary(target: Target) -> None:
    _refresh_from_validated(target, target.hourly_summary, summarise_hours)


# Refresh function for each report, keyed by table name. All derive from the validated table.
REFRESH_FUNCTIONS = {
    "anomalies": refresh_anomalies,
    "daily_summary": refresh_daily_summary,
    "hourly_summary": refresh_hourly_summary,
}


def _get_pending_cleansed_change(
    target: Target, table: RefreshedTable
) -> tuple[RefreshBatch | None, set[str]]:
    """Return the pending change for `table` from non-withdrawn readings, and the days it covers."""
    change = _get_pending_change(
        target, table, target.cleansed, lambda df: exclude_withdrawn(target, df)
    )
    return change, set(map(get_partition_day, change.days if change else ()))


def _refresh_from_validated(
    target: Target,
    table: RefreshedTable,
    transform: Callable[[DataFrame, Feed], DataFrame],
) -> None:
    change = _get_pending_change(target, table, target.validated, lambda df: df)
    _apply_change(target, table, change, lambda df: transform(df, target.feed))


def _get_pending_change(
    target: Target,
    table: RefreshedTable,
    source: Table,
    prepare: Callable[[DataFrame], DataFrame],
) -> RefreshBatch | None:
    """Plan the incremental refresh of `table` from `source`.

    Derived batches reuse the cleansed batch numbers, so the cleansed table shows what has changed.
    The tables share a bucket layout, so those at the same batch reuse the cached affected keys.
    """
    cleansed = target.cleansed
    entity = target.feed.entity
    last_batch = table.last_batch()

    def compute_affected_keys(days: set[str]) -> AffectedKeys:
        changed_df = read_changed_readings(target, last_batch, days)
        return AffectedKeys.by(changed_df, entity, cleansed.day, target.buckets.count)

    def get_affected_keys(days: set[str]) -> AffectedKeys:
        return target.once(
            (last_batch, cleansed.last_batch(), frozenset(days)),
            lambda: compute_affected_keys(days),
        )

    return plan_incremental_change(table, source, entity, get_affected_keys, prepare)


def _apply_change(
    target: Target,
    table: RefreshedTable,
    change: RefreshBatch | None,
    transform: Callable[[DataFrame], DataFrame],
    rules: Sequence[Rule] = (),
    by_day: bool = False,
) -> None:
    """Transform the changed rows, enforce `rules`, commit the result and log the row counts."""
    if change is None:
        target.log.catch_up(table)
        return
    df, input_count = observe_row_count(change.rows)
    write_options = {"carried": change.carried, "by_day": by_day}
    target.log.commit(
        table,
        change.batch,
        transform(df),
        rules,
        change.days,
        input_count,
        **write_options,
    )


def validated_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Store the validated table: deduplicate, score power by day, then enforce bounds.

    An out-of-bounds row affects its day's baseline before it is dropped. Failure counts per bound
    are written to the run log.
    """
    target = Target(resolve_work_folder(spark, output), _TARGET_NAME)
    validated_df = _sync_with_input(
        target, target.validated, data_dir, output, buckets, score, TURBINES.bounds
    )
    return validated_df.drop(*context_columns())


def validated_bounds_first(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Store the validated table with bounds enforced first, so no bad value distorts a baseline."""
    feed = replace(TURBINES, bounds_first=True)
    target = Target(
        resolve_work_folder(spark, output), f"{_TARGET_NAME}_bounds_first", feed
    )
    validated_df = _sync_with_input(
        target, target.validated, data_dir, output, buckets, score
    )
    return validated_df.select(*feed.names, *SCORE_COLUMNS)


def rule_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Store the readings that are out of bounds or have a duplicate key, with the reasons."""
    target = Target(resolve_work_folder(spark, output), _TARGET_NAME)
    return _sync_with_input(
        target, target.rule_quarantine, data_dir, output, buckets, suspect_readings
    )


def turbine_daily_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Store each turbine's daily power range and mean, wind means and number of valid readings."""
    target = Target(resolve_work_folder(spark, output), _TARGET_NAME)
    return _sync_with_input(
        target, target.daily_summary, data_dir, output, buckets, daily_summary
    )


def anomaly_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Store the anomalous readings, each with its score, baseline mean and day's reading count."""

    def detect_anomalies(
        readings: DataFrame, feed: Feed, skewed_days: SkewedDays
    ) -> DataFrame:
        return list_anomalies(
            validate(readings.select(*feed.names), feed, skewed_days), feed
        )

    target = Target(resolve_work_folder(spark, output), _TARGET_NAME)
    return _sync_with_input(
        target, target.anomalies, data_dir, output, buckets, detect_anomalies
    )


def _sync_with_input(
    target: Target,
    table: RefreshedTable,
    data_dir: str,
    output: str | None,
    buckets: int | None,
    transform: Derivation,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Bring `table` up to date with `typed_readings`.

    A table persisted in `output` tracks what each input file contains. Only data affected by added,
    changed or removed files is recomputed, and unchanged input is not read at all. Each day is
    split into `buckets`; the default count is sized for the largest day of the initial load.
    """
    feed, input_name = target.feed, "typed_readings"

    def write_change(change: RefreshBatch | None, skewed_days: SkewedDays) -> None:
        _apply_change(
            target, table, change, lambda df: transform(df, feed, skewed_days), rules
        )

    if output is None:
        change = table.rebuild(read_table(table.spark, data_dir, input_name))
        write_change(change, timeline.crowded_entities(change.rows, feed))
    else:
        tracker = InputFileTracker(table, data_dir, input_name, feed)
        if change := tracker.change():
            target.choose_buckets(tracker, buckets)
        write_change(change, change and tracker.crowded_entities(change))
        tracker.remember()
    return table.read()
