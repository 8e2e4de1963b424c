"""Tests that compare each job's output with its reference SQL definition."""

from __future__ import annotations

import re

import pytest

from gustline import jobs
from gustline.definitions import get_sql_definition
from gustline.operators import timeline
from gustline.operators.timeline import SKEWED_DAY_SETTING
from tests.comparing import assert_same_rows, run_reference_sql
from tests.tables import write_tables

pytestmark = pytest.mark.slow

JOBS_WITH_SQL = [name for name in jobs.__all__ if get_sql_definition(name)]
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


def assert_job_matches_sql(spark, data_dir: str, job_name: str) -> int:
    expected = run_reference_sql(data_dir, job_name)
    result = getattr(jobs, job_name)(spark, data_dir)
    assert not UNSCALABLE_OPERATORS.search(
        result._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(result, expected)
    return expected.num_rows


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_and_without_skew(
    spark, odd_dir, configure, monkeypatch, name
):
    calls, find_skewed = [], timeline.crowded_entities
    monkeypatch.setattr(
        timeline,
        "crowded_entities",
        lambda *args: calls.append(args) or find_skewed(*args),
    )
    assert assert_job_matches_sql(spark, odd_dir, name) > 0
    # If the job checked for skewed turbines, rerun it with a threshold low enough to flag some.
    if calls:
        configure(SKEWED_DAY_SETTING, 23)
        assert_job_matches_sql(spark, odd_dir, name)


@pytest.mark.parametrize("name", jobs.__all__)
def test_job_handles_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path)
    if name in JOBS_WITH_SQL:
        assert_job_matches_sql(spark, data_dir, name)
    else:
        assert getattr(jobs, name)(spark, data_dir).collect() == []
