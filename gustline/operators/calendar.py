"""The dates that occur in a frame. However many rows it has, the calendar bounds their number."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import DAY
from gustline.operators.rules import any_of


def collect_distinct_days(rows: DataFrame, date: Column) -> list[str]:
    """The values of `date` as ISO text. Runs a job."""
    days = rows.select(date.alias("day")).dropna().distinct()
    return sorted(row.day for row in days.select(F.col("day").cast("string")).collect())


def within_days(time: str, days: Iterable[str]) -> Column:
    """Whether `time` is on one of the UTC `days`, as ranges that Parquet's statistics can test."""
    numbers = np.unique(np.array(list(days), "datetime64[D]").astype(np.int64))
    runs = (
        np.split(numbers, np.flatnonzero(np.diff(numbers) > 1) + 1)
        if len(numbers)
        else []
    )

    def reached(day: np.int64) -> Column:
        return F.col(time) >= F.timestamp_seconds(F.lit(int(day) * DAY))

    return any_of(reached(run[0]) & ~reached(run[-1] + 1) for run in runs)


def shift_days(days: Iterable[str], offsets: list[int]) -> set[str]:
    """Each of `days` moved by each of `offsets`. Unlike `datetime`, numpy knows year 0."""
    return {str(np.datetime64(day) + offset) for day in days for offset in offsets}


def cross_join_days(rows: DataFrame, days: Iterable[str]) -> DataFrame:
    """Repeat every row once per day, as `date`."""
    dates = F.array_remove(F.split(F.lit(",".join(days)), ","), "").cast("array<date>")
    return rows.withColumn("date", F.explode(dates))
