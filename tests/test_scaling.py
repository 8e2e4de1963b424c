"""Test the query plans and partition sizes that let jobs scale to large, skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline import daily_summary, dedupe, flag_anomalies, jobs, validate
from gustline.fleet.trailing import compute_trailing_24h_stats
from gustline.operators import repeats, timeline
from gustline.operators.joins import skew_safe_join
from gustline.operators.timeline import SKEWED_DAY_SETTING, crowded_entities
from gustline.sources.tables import read_table
from tests.comparing import assert_same_rows, run_reference_sql
from tests.tables import make_timestamp

NUM_ROWS = 90_000


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_share(df: DataFrame) -> float:
    partition_sizes_df = df.groupBy(F.spark_partition_id()).count().select("count")
    return partition_sizes_df.agg(F.max("count")).first()[0] / NUM_ROWS


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Build readings where a third share one turbine-day and another third duplicate one row."""
    configure(SKEWED_DAY_SETTING, 1_000)
    configure("spark.sql.shuffle.partitions", 24)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    row_id, group = F.col("id"), F.col("id") % 3
    offset_seconds = (
        F.when(group == 0, row_id % 86_400)
        .when(group == 1, 0)
        .otherwise(row_id % 24 * 3600)
    )
    return spark.range(NUM_ROWS, numPartitions=24).select(
        F.timestamp_micros(
            (int(make_timestamp().timestamp()) + offset_seconds) * 1_000_000
        ).alias("timestamp"),
        F.when(group < 2, group + 1)
        .otherwise(10 + F.floor(row_id / 24))
        .alias("turbine_id"),
        F.lit(8.5).alias("wind_speed"),
        F.lit(120).alias("wind_direction"),
        F.when(group == 1, 2.0).otherwise(row_id % 97 / 10).alias("power_output"),
    )


def test_detects_skewed_turbines(skewed):
    assert sorted(crowded_entities(skewed)) == [1, 2]


@pytest.mark.parametrize(
    "job",
    [
        flag_anomalies,
        repeats.with_duplicate_count,
        validate,
        compute_trailing_24h_stats,
    ],
)
def test_hot_keys_do_not_skew_partitions(skewed, job):
    assert max_partition_share(job(skewed)) < 0.1


def test_partial_deduplication_runs_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(dedupe(skewed)).partition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_results_are_complete_when_hot_key_limits_are_exceeded(
    spark, odd_dir, configure, monkeypatch
):
    configure(SKEWED_DAY_SETTING, 1)
    monkeypatch.setattr(timeline, "MAX_CROWDED_ENTITIES", 3)
    monkeypatch.setattr(repeats, "MAX_BROADCAST_KEYS", 2)
    for job_name in ["duplicate_key_report", "daily_baseline"]:
        assert_same_rows(
            getattr(jobs, job_name)(spark, odd_dir),
            run_reference_sql(odd_dir, job_name),
        )


def test_skew_join_optimization_applies_between_two_aggregations(skewed, configure):
    configure("spark.sql.adaptive.enabled", "true")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    means_df = skewed.groupBy("turbine_id").agg(F.avg("power_output").alias("mean"))
    joined_df = skew_safe_join(skewed, means_df, ["turbine_id"])
    result_df = joined_df.groupBy("turbine_id").agg(
        F.max(F.col("power_output") - F.col("mean"))
    )
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


@pytest.mark.parametrize("job", [validate, daily_summary])
def test_unskewed_readings_are_scanned_shuffled_and_sorted_once(spark, odd_dir, job):
    plan = get_executed_plan(job(read_table(spark, odd_dir, "typed_readings")))
    assert [
        len(re.findall(pattern, plan))
        for pattern in ("FileScan", "Exchange", r"\bSort ")
    ] == [1] * 3


@pytest.mark.parametrize(
    ("name", "ordinary", "crowded"),
    [
        ("stage_counts", (2, 3), (4, 7)),
        ("delivery_lateness", (3, 5), (3, 5)),
        ("csv_batch_scan", (3, 0), (3, 0)),
        ("anomaly_summary_join", (1, 1), (5, 6)),
    ],
)
def test_final_plan_has_expected_scan_and_shuffle_counts(
    spark, odd_dir, configure, name, ordinary, crowded
):
    def count_scans_and_shuffles() -> tuple[int, ...]:
        plan = get_executed_plan(getattr(jobs, name)(spark, odd_dir))
        return tuple(
            len(re.findall(pattern, plan)) for pattern in ("FileScan", r"- Exchange ")
        )

    configure("spark.sql.adaptive.enabled", "false")
    unskewed_counts = count_scans_and_shuffles()
    configure(SKEWED_DAY_SETTING, 2)
    assert (unskewed_counts, count_scans_and_shuffles()) == (ordinary, crowded)


def test_all_days_are_split_when_skewed_turbines_exceed_limit(skewed, monkeypatch):
    monkeypatch.setattr(timeline, "MAX_CROWDED_ENTITIES", 0)
    assert max_partition_share(flag_anomalies(skewed)) < 0.1


def test_hot_keys_over_broadcast_limit_are_split_and_counted(skewed, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_BROADCAST_KEYS", 0)
    counted_df = repeats.with_duplicate_count(skewed)
    assert "BroadcastExchange" not in get_executed_plan(counted_df)
    assert max_partition_share(counted_df) < 0.1
    key_counts_df = counted_df.groupBy("turbine_id", "timestamp", "copies").agg(
        F.count("*").alias("rows")
    )
    totals_df = key_counts_df.agg(
        F.sum("rows"), F.max("copies"), F.count_if(F.col("rows") != F.col("copies"))
    )
    assert tuple(totals_df.first()) == (NUM_ROWS, NUM_ROWS // 3, 0)


def test_summary_pushes_down_range_filters_and_prunes_lineage_columns(
    spark, odd_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    summary_df = daily_summary(read_table(spark, odd_dir, "typed_readings"))
    scan = get_executed_plan(summary_df).partition("FileScan")[2]
    assert "LessThanOrEqual(wind_direction,360)" in scan
    assert "_source_file" not in scan


def test_timestamp_is_parsed_once_despite_multiple_references(spark, odd_dir):
    assert (
        get_executed_plan(jobs.incomplete_rows(spark, odd_dir)).count("as timestamp)")
        == 1
    )
