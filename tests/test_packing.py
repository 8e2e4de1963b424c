"""Test that large inputs are shuffled to daily files as compressed columns without data changes."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gustline import jobs
from gustline.operators import packing
from gustline.operators.packing import repartition_packed
from gustline.operators.sizing import TASK_ROWS_SETTING
from tests.comparing import assert_same_rows, run_reference_sql
from tests.tables import (
    make_timestamp,
    make_df,
    hourly,
    make_reading,
    record,
    write_tables,
)

READINGS = [
    row
    for turbine in (3, 1, 2)
    for day in range(2)
    for row in hourly([1] * 9 + [9], day, turbine=turbine)
]


@pytest.fixture
def plans(monkeypatch, configure) -> dict[str, list[str]]:
    """Capture the physical plan of every write by table, with the task size set to 20 rows."""
    configure(TASK_ROWS_SETTING, 20)
    configure("spark.sql.maxMetadataStringLength", 1000)
    plans_by_table = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, *args, **kwargs):
        if table_match := re.search(r"(\w+)/_drafts/", path):
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            plans_by_table.setdefault(table_match[1], []).append(plan)
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans_by_table


def is_packed(plan: str) -> bool:
    return bool(re.search(r"Exchange .*\n.*MapInArrow pack\(", plan))


@pytest.mark.parametrize("task_rows", [7, 1000])
def test_packed_repartition_preserves_rows(spark, configure, task_rows):
    configure(TASK_ROWS_SETTING, task_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    edge_cases = [
        make_reading(make_timestamp(3), power, turbine=None)
        for power in (0.0, -0.0, math.nan, math.inf, None)
    ]
    df = make_df(spark, "typed_readings", [*READINGS, *edge_cases, make_reading(None)])
    df = df.withColumn("day", F.to_date("timestamp"))
    repartitioned_df = repartition_packed(df, "day", "turbine_id")
    assert sorted(map(repr, repartitioned_df.collect())) == sorted(
        map(repr, df.collect())
    )
    assert repartition_packed(df.limit(0), "day", "turbine_id").count() == 0


def test_packed_repartition_colocates_and_sorts_each_day(spark):
    df = make_df(spark, "typed_readings", READINGS).withColumn(
        "day", F.to_date("timestamp")
    )
    repartitioned_df = repartition_packed(df.repartition(3), "day", "turbine_id")
    rows_by_day = {}
    for row in repartitioned_df.withColumn("task", F.spark_partition_id()).collect():
        rows_by_day.setdefault(row.day, []).append((row.task, row.turbine_id))
    assert all(
        rows == sorted(rows) and rows[0][0] == rows[-1][0]
        for rows in rows_by_day.values()
    )


def test_late_refresh_writes_cleansed_readings_with_packed_shuffle(
    spark, tmp_path, plans
):
    late_reading = make_reading(
        make_timestamp(minutes=30), 500, ingested=make_timestamp(9)
    )
    data_dir = write_tables(tmp_path, typed_readings=[*READINGS, late_reading])
    stored_df = jobs.late_refresh_by_bucket(spark, data_dir)
    assert list(map(is_packed, plans["cleansed"])) == [True, True]
    assert_same_rows(stored_df, run_reference_sql(data_dir, "late_refresh_by_bucket"))


@pytest.mark.parametrize(("task_rows", "coded_rows"), [(7, 1 << 15), (1000, 4)])
def test_dictionary_encoded_rows_reach_target_partition_unchanged(
    spark, configure, monkeypatch, task_rows, coded_rows
):
    configure(TASK_ROWS_SETTING, task_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    monkeypatch.setattr(packing, "_CODED_ROWS", coded_rows)
    edge_cases = [
        make_reading(make_timestamp(3), power, turbine=None)
        for power in (0.0, -0.0, math.nan, math.inf, None)
    ]
    extra_columns = {
        "day": F.to_date("timestamp"),
        "pair": F.array("wind_speed", "power_output"),
        "nothing": F.lit(None).cast("string"),
        "task": F.coalesce("turbine_id", F.lit(0)).cast("int"),
    }
    df = make_df(
        spark, "typed_readings", [*READINGS, *edge_cases, make_reading(None)]
    ).withColumns(extra_columns)
    repartitioned_df = packing.repartition_dictionary_encoded(df, "task", 4)
    assert sorted(map(repr, repartitioned_df.collect())) == sorted(
        map(repr, df.collect())
    )
    assert (
        repartitioned_df.filter(F.col("task") != F.spark_partition_id()).collect() == []
    )
