"""Tests that materialized views rewrite the data affected by new files and match a full rebuild."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gustline import jobs
from gustline.plans.target import Target
from tests.comparing import assert_same_rows, run_reference_sql
from tests.runs import SPIKE
from tests.tables import add_file, make_timestamp, hourly, make_reading

pytestmark = pytest.mark.slow

TURBINES = range(40)
VIEWS = [
    "validated_readings",
    "validated_bounds_first",
    "rule_quarantine",
    "turbine_daily_summary",
    "anomaly_report",
]


@pytest.fixture
def data(tmp_path) -> Path:
    """Write two days of readings for 40 turbines, one file per day."""
    for table in ("csv_files", "raw_readings"):
        add_file(tmp_path / "data", table, [])
    for day, powers in enumerate([SPIKE, [*SPIKE, -1]]):
        rows = [
            row
            for turbine_id in TURBINES
            for row in hourly(powers, day, turbine=turbine_id)
        ]
        add_file(tmp_path / "data", "typed_readings", rows)
    return tmp_path / "data"


@pytest.fixture
def refresh(spark, data, folder):
    """Run a job with persisted output, check it against its reference SQL and return the tables."""

    def run_job(name: str = "turbine_daily_summary", buckets: int | None = 8) -> Target:
        stored_df = getattr(jobs, name)(spark, str(data), str(folder / "out"), buckets)
        assert_same_rows(stored_df, run_reference_sql(data, name))
        return Target(folder / "out", "from_typed_readings")

    return run_job


def test_late_row_with_null_turbine_id_is_quarantined(spark, data, folder):
    for rows in ([], [make_reading(make_timestamp(hours=9), -1, turbine=None)]):
        add_file(data, "typed_readings", rows)
        stored_df = jobs.rule_quarantine(spark, str(data), str(folder / "out"), 8)
    assert stored_df.filter("turbine_id IS NULL").count() == 1
    assert_same_rows(stored_df, jobs.rule_quarantine(spark, str(data)))
