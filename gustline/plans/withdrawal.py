"""Withdraw untrusted deliveries from the published tables.

The append-only tables keep every row. Withdrawn files are filtered out of everything derived from
the cleansed table, and an empty batch appended to that table marks their days for recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.stats import is_finite
from gustline.operators.calendar import collect_distinct_days
from gustline.operators.casting import failed_casts, with_typed_columns
from gustline.operators.rules import all_of, any_of
from gustline.plans.run_log import last_consumed_position
from gustline.plans.target import Target
from gustline.plans.upsert import MAX_PUSHDOWN_KEYS
from gustline.sources.folders import materialize

MAX_MALFORMED_PERCENT = 5
_ORIGIN = "withdrawals"


def find_malformed_files(
    raw: DataFrame,
    feed: Feed = TURBINES,
    max_malformed_percent: float = MAX_MALFORMED_PERCENT,
) -> DataFrame:
    """Return each `_source_file` in which over `max_malformed_percent` of records fail a cast."""
    malformed_count = F.count_if(any_of(failed_casts(feed).values()))
    return (
        with_typed_columns(raw, feed)
        .groupBy("_source_file")
        .agg(
            (malformed_count * 100 > F.count("*") * max_malformed_percent).alias(
                "garbled"
            )
        )
        .filter("garbled")
        .drop("garbled")
    )


def find_files_with_non_finite(readings: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Return each `_source_file` that has a typed reading containing NaN or infinity."""
    float_columns = [
        name for name in feed.measures if feed.fields[name] in ("double", "float")
    ]
    return (
        readings.filter(~all_of(map(is_finite, float_columns)))
        .select("_source_file")
        .distinct()
    )


def withdraw(target: Target, files: DataFrame) -> None:
    """Record each `_source_file` in `files` as withdrawn. The next refresh removes its readings.

    If `_delivery` is given, only that delivery of the path is withdrawn. Otherwise all deliveries
    of the path are withdrawn, including future ones.
    """
    table = target.withdrawals
    delivery_number = (
        F.col("_delivery") if "_delivery" in files.columns else F.lit(None)
    )
    requested_df = files.select(
        "_source_file", delivery_number.cast("long").alias("_delivery")
    )
    table.create(requested_df.schema)
    new_withdrawals = materialize(
        requested_df.dropna(subset="_source_file").subtract(table.read())
    )
    if not new_withdrawals.isEmpty():
        target.log.commit(table, table.last_batch() + 1, new_withdrawals)


def reopen_withdrawn_days(target: Target) -> None:
    """Mark the days of newly withdrawn files as changed."""
    cleansed = target.cleansed
    position = target.withdrawals.last_batch()
    if position >= 0 and position > (
        applied_position := last_consumed_position(cleansed, _ORIGIN)
    ):
        readings = cleansed.read()
        new_withdrawals = target.withdrawals.read_since(applied_position)
        file_paths = [
            row["_source_file"] for row in new_withdrawals.take(MAX_PUSHDOWN_KEYS + 1)
        ]
        if len(file_paths) <= MAX_PUSHDOWN_KEYS:
            readings = readings.filter(F.col("_source_file").isin(file_paths))
        days = collect_distinct_days(
            _join_withdrawals(readings, new_withdrawals, "left_semi"), cleansed.day
        )
        target.log.append(
            cleansed, _ORIGIN, position, cleansed.read(days=()), days=days
        )


def exclude_withdrawn(target: Target, readings: DataFrame) -> DataFrame:
    """Filter out the readings from withdrawn deliveries."""
    if not target.withdrawals.batches():
        return readings
    return _join_withdrawals(readings, target.withdrawals.read(), "left_anti")


def read_changed_readings(target: Target, batch: int, days: set[str]) -> DataFrame:
    """Return the cleansed rows for `days` that were added after `batch`, plus any withdrawn since."""
    cleansed = target.cleansed
    added_df = cleansed.read_since(batch, days)
    if last_consumed_position(cleansed, _ORIGIN, after=batch) < 0:
        return added_df
    return added_df.unionByName(
        _join_withdrawals(cleansed.read(days), target.withdrawals.read(), "left_semi")
    )


def _join_withdrawals(
    readings: DataFrame, withdrawals: DataFrame, how: str
) -> DataFrame:
    """Join readings to withdrawals. Readings without a `_delivery` column default to delivery 1."""
    delivery_number = (
        F.col("_delivery") if "_delivery" in readings.columns else F.lit(1)
    )
    same_file = F.col("_source_file") == F.col("_withdrawn_file")
    same_delivery = F.coalesce(
        delivery_number == F.col("_withdrawn_delivery"), F.lit(True)
    )
    renamed_df = withdrawals.toDF("_withdrawn_file", "_withdrawn_delivery")
    return readings.join(renamed_df, same_file & same_delivery, how)
