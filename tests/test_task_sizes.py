"""Tests that the number of rows per task stays bounded as the input grows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline import dedupe, jobs
from gustline.operators.dedupe import first_per_key, dedupe_order
from gustline.operators.sizing import TASK_ROWS_SETTING
from gustline.operators.timeline import split_by_skew
from gustline.plans.history import ReadingHistory
from gustline.sources.store import Table
from tests.comparing import assert_same_rows, run_reference_sql
from tests.tables import make_timestamp

ROWS, TASK_ROWS = 24_000, 1_000


@pytest.fixture
def many(spark, configure) -> DataFrame:
    """Return one day of hourly readings for 1,000 turbines."""
    configure(TASK_ROWS_SETTING, TASK_ROWS)
    row_id = F.col("id")
    return spark.range(ROWS, numPartitions=4).select(
        F.timestamp_seconds(
            int(make_timestamp().timestamp()) + row_id % 24 * 3600
        ).alias("timestamp"),
        F.floor(row_id / 24).alias("turbine_id"),
        F.lit(8.5).alias("wind_speed"),
        F.lit(120).alias("wind_direction"),
        (row_id % 97 / 10).alias("power_output"),
    )


def max_partition_rows(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames passed to Table.write."""
    written_dfs, original_write = [], Table.write

    def spy_write(table, df, *args, **kwargs):
        written_dfs.append(df)
        original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "write", spy_write)
    return written_dfs


def test_task_count_scales_with_daily_row_count(many, spark, odd_dir, configure):
    (part,) = split_by_skew(many)
    assert max_partition_rows(part.rows) < 2 * TASK_ROWS
    configure(TASK_ROWS_SETTING, 20)
    name = "sensor_downtime"
    assert_same_rows(
        jobs.sensor_downtime(spark, odd_dir), run_reference_sql(odd_dir, name)
    )


def test_large_dedupe_sorts_only_hot_keys_before_shuffle(many):
    assert "Partial" not in get_executed_plan(dedupe(many))
    assert max_partition_rows(dedupe(many)) < 2 * TASK_ROWS

    hot_key_df = many.withColumns(
        {"turbine_id": F.lit(1), "timestamp": F.lit(make_timestamp())}
    )
    null_turbine_df = many.withColumn("turbine_id", F.lit(None).cast("long"))
    skewed_df = many.union(hot_key_df).union(null_turbine_df)
    assert get_executed_plan(dedupe(skewed_df)).count("Partial") == 1
    expected_df = first_per_key(
        skewed_df, ["turbine_id", "timestamp"], dedupe_order(skewed_df)
    )
    assert sorted(dedupe(skewed_df).collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_large_merge_join_reuses_dedupe_partitioning(many, folder, written):
    history = ReadingHistory(folder / "history")
    history.merge(many)
    updates_df = many.withColumn(
        "power_output", F.col("power_output") + F.col("turbine_id") % 2
    )
    history.merge(updates_df.withColumn("turbine_id", F.col("turbine_id").cast("int")))
    assert all(max_partition_rows(df) < 2 * TASK_ROWS for df in written)
    assert get_executed_plan(written[1]).count("Exchange") == 2
    action_counts = dict(history.read().groupBy("merge_action").count().collect())
    assert action_counts == {"updated": ROWS // 2, "unchanged": ROWS // 2}


def test_large_micro_batch_is_deduplicated_in_bounded_partitions(
    many, spark, tmp_path, monkeypatch
):
    max_partition_sizes = []
    original_write = Table.write

    def spy_write(table, df, batch):
        max_partition_sizes.append(max_partition_rows(df))
        original_write(table, df, batch)

    monkeypatch.setattr(Table, "write", spy_write)
    many.union(many).write.parquet(str(tmp_path / "typed_readings.parquet"))
    assert jobs.stream_dedupe_readings(spark, str(tmp_path)).count() == ROWS
    assert max(max_partition_sizes) < 2 * TASK_ROWS
