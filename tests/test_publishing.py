"""Test published tables as seen by external consumers that do not use this library."""

from __future__ import annotations

import json
import subprocess
import sys
from itertools import count

import pyarrow.parquet as pq
import pytest
from gustline.plans.target import Target
from tests.tables import csv_lines, write_landing_csv

PUBLISH_STEPS = ["anomalies", "summary", "published"]
READER_SCRIPT = """
import json, sys, duckdb
def powers(table, column):
    rows = duckdb.sql(f"SELECT turbine_id, {column} FROM '{sys.argv[1]}/{table}/**/*.parquet'")
    return sorted(rows.fetchall())
summaries = [powers(f"{period}_summary", "avg_power_output") for period in ("daily", "hourly")]
print(json.dumps([powers("anomalies", "power_output"), *summaries]))
"""


def read_from_subprocess(target: Target) -> list:
    """Return (turbine ID, power) pairs from the anomaly, daily and hourly summary tables."""
    command = [sys.executable, "-c", READER_SCRIPT, f"{target.home}/published"]
    return json.loads(subprocess.check_output(command, cwd=str(target.home)))


def files(spark, *names: str):
    return spark.createDataFrame([(name,) for name in names], "_source_file string")


def test_publish_does_not_overwrite_table_it_does_not_own(spark, run, landing):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.daily_summary")
    write_landing_csv(landing, "a.csv", csv_lines([1]))
    with pytest.raises(ValueError, match="not a table that gustline has published"):
        run(outputs=["summary"], database="taken")
    assert spark.table("taken.daily_summary").count() == 3
