"""Tests that compare sketch estimates and samples with exact counts."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from gustline import jobs, malformed_records
from gustline.fleet.sketches import (
    QUANTILES,
    estimate_daily_quantiles,
    estimate_daily_distinct_counts,
)
from gustline.operators.dedupe import select_usable_readings
from gustline.operators.rules import REASONS_COLUMN
from gustline.quality.casts import find_frequent_bad_values
from gustline.quality.quarantine import sample_for_review
from gustline.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.tables import make_timestamp, collect_column, make_df, record, collect_rows


def generate_readings(spark, num_rows: int):
    """Generate ten days of readings with enough distinct values to exceed sketch capacity."""
    epoch_seconds = int(make_timestamp().timestamp()) + F.col("id") * 864_000 / num_rows
    return spark.range(num_rows, numPartitions=7).select(
        F.timestamp_seconds(epoch_seconds).alias("timestamp"),
        (F.col("id") * 7919 % 90_001).alias("turbine_id"),
        (F.rand(1) * 25).alias("wind_speed"),
        F.lit(1).alias("wind_direction"),
        F.greatest(F.randn(2), F.lit(0.0)).alias("power_output"),
    )


def test_quantiles_are_within_rank_error(spark, odd_dir):
    for readings in [
        read_table(spark, odd_dir, "typed_readings"),
        generate_readings(spark, 100_000),
    ]:
        usable_pdf = select_usable_readings(readings).toArrow().to_pandas()
        readings_by_date = dict(list(usable_pdf.groupby(usable_pdf.timestamp.dt.date)))
        estimates = collect_rows(estimate_daily_quantiles(readings))
        assert len(estimates) == 2 * len(readings_by_date)
        for row in estimates:
            values = readings_by_date[row["date"]][row["field_name"]]
            assert row["reading_count"] == len(values)
            for name, level in QUANTILES.items():
                assert (values < row[name]).sum() <= (level + 0.005) * len(values) + 1
                assert (values <= row[name]).sum() >= (level - 0.005) * len(values) - 1


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark, odd_dir):
    for readings in [
        read_table(spark, odd_dir, "typed_readings"),
        generate_readings(spark, 400_000),
    ]:
        readings_pdf = readings.toArrow().to_pandas()
        dates = readings_pdf.timestamp.dt.date
        estimates = estimate_daily_distinct_counts(readings)
        assert estimates.count() == dates.nunique()
        for row in collect_rows(estimates):
            day_pdf = readings_pdf[dates == row["date"]]
            week_pdf = readings_pdf[
                dates.between(row["date"] - timedelta(days=6), row["date"])
            ]
            exact_counts = {
                "turbines_day": day_pdf.turbine_id.nunique(),
                "turbines_week": week_pdf.turbine_id.nunique(),
                "readings_day": len(
                    day_pdf.drop_duplicates(["turbine_id", "timestamp"])
                ),
            }
            assert row["row_count"] == len(day_pdf)
            assert all(
                abs(row[name] - count) <= 0.05 * count
                for name, count in exact_counts.items()
            )

        estimates_with_duplicates = estimate_daily_distinct_counts(
            readings.union(readings).repartition(3)
        )
        assert_same_rows(
            estimates_with_duplicates.drop("row_count"), estimates.drop("row_count")
        )


def test_finds_frequent_bad_values_in_long_tailed_data(spark):
    # Synthetic invalid sensor values: a few frequent strings mixed with 30,000 unique ones.
    value_counts = {"ERR": 3000, "err": 800, "": 800, " é ": 900, "rare": 300}
    bad_values = [value for value, count in value_counts.items() for _ in range(count)]
    bad_values += [f"fault-{i}" for i in range(30_000)]
    np.random.default_rng(1).shuffle(bad_values)
    raw_rows = [record(speed=value) for value in bad_values] + [
        record(speed=None),
        record(turbine="WT-1"),
    ]

    results = collect_rows(
        find_frequent_bad_values(
            make_df(spark, "raw_readings", raw_rows).repartition(5)
        )
    )
    assert {
        (row["field_name"], row["bad_value"], row["failed_total"]) for row in results
    } == {
        ("turbine_id", "WT-1", 1),
        *(
            ("wind_speed", value, len(bad_values))
            for value in value_counts
            if value != "rare"
        ),
    }
    for row in results:
        assert abs(
            row["estimated_count"] - value_counts.get(row["bad_value"], 1)
        ) <= 0.01 * len(bad_values)


def test_review_sample_is_numbered_deterministic_subset_of_quarantine(spark, odd_dir):
    quarantined = malformed_records(read_table(spark, odd_dir, "raw_readings"))
    sample = jobs.quarantine_review_sample(spark, odd_dir)
    sampled_rows = collect_rows(sample)
    stratum_sizes = Counter(row[REASONS_COLUMN] for row in collect_rows(quarantined))

    assert max(stratum_sizes.values()) > 20
    assert sorted(
        (row[REASONS_COLUMN], row["sample_no"], row["stratum_rows"])
        for row in sampled_rows
    ) == [
        (reasons, i + 1, size)
        for reasons, size in sorted(stratum_sizes.items())
        for i in range(min(size, 20))
    ]
    assert sample.select(*quarantined.columns).exceptAll(quarantined).count() == 0
    assert_same_rows(sample, sample_for_review(quarantined.repartition(7)))


def test_duplicate_rows_are_sampled_with_equal_probability(spark):
    # Each of the 500 strata has 90 identical rows and 10 unique rows.
    df = spark.range(50_000).select(
        (F.col("id") % 500).cast("string").alias(REASONS_COLUMN),
        (F.col("id") % 500).alias("stratum"),
        F.when(F.col("id") < 5_000, F.col("id")).alias("lone"),
    )
    sample = sample_for_review(df)
    unique_per_stratum = collect_column(
        sample.groupBy(REASONS_COLUMN).agg(F.count("lone").alias("n")), "n"
    )
    # The hypergeometric distribution of 20 draws has mean 2 and variance 1.45.
    assert abs(np.mean(unique_per_stratum) - 2) < 0.2
    assert abs(np.var(unique_per_stratum) - 1.45) < 0.35
