"""Running sums and maxima for keys with too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import HOUR, MICROS


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_micros: Column,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace the named columns with their running sum or maximum per key, by `time_micros`.

    Rows with the same timestamp are included in each other's totals. Each hour is accumulated
    separately and combined with the totals of earlier hours, so the window over a whole key
    processes only one row per hour. Keys and summed values must not be null.
    """
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    hour_keys = [*keys, "_hour"]
    with_hour_df = df.withColumn("_hour", F.floor(time_micros / (HOUR * MICROS)))

    prior_hours_window = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals_df = with_hour_df.groupBy(*hour_keys).agg(
        *(
            agg(agg(name)).over(prior_hours_window).alias(f"_carried_{name}")
            for name, agg in agg_funcs.items()
        )
    )

    hour_window = Window.partitionBy(*hour_keys).orderBy(time_micros)
    running_totals = {
        name: F.sum(name).over(hour_window) + F.coalesce(f"_carried_{name}", F.lit(0))
        for name in sums
    } | {
        name: F.greatest(F.max(name).over(hour_window), F.col(f"_carried_{name}"))
        for name in maxima
    }
    return (
        with_hour_df.join(prior_totals_df, hour_keys)
        .withColumns(running_totals)
        .select(*df.columns)
    )
