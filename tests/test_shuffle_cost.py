"""Test that jobs avoid unnecessary shuffles and sorts of readings."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gustline import jobs
from gustline.fleet import energy
from gustline.operators import joins
from gustline.operators.sizing import TASK_ROWS_SETTING
from gustline.operators.timeline import SKEWED_DAY_SETTING
from gustline.plans import late_data, views
from gustline.plans.target import Target
from tests.comparing import assert_same_rows, run_reference_sql
from tests.tables import make_timestamp, make_df, hourly, make_reading, write_tables

READINGS = [
    row
    for turbine in range(12)
    for day in range(2)
    for row in hourly([1] * 23 + [9], day, turbine=turbine)
]


@pytest.fixture
def shuffles(monkeypatch) -> dict[str, list[int]]:
    """Capture the shuffle count of every write plan, keyed by stored or published table."""
    counts_by_table = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, *args, **kwargs):
        if table_match := re.search(r"(\w+)/_drafts/|(table=\w+)/", path):
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            counts_by_table.setdefault(table_match[1] or table_match[2], []).append(
                plan.count("- Exchange ")
            )
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return counts_by_table


@pytest.mark.parametrize(("task_rows", "crowded_rows"), [(500_000, 100_000), (30, 23)])
def test_energy_losses_are_independent_of_task_size_and_skew_threshold(
    spark, odd_dir, configure, task_rows, crowded_rows
):
    configure(TASK_ROWS_SETTING, task_rows)
    configure(SKEWED_DAY_SETTING, crowded_rows)
    expected = run_reference_sql(odd_dir, "lost_energy_by_cause")
    assert_same_rows(jobs.lost_energy_by_cause(spark, odd_dir), expected)


def test_service_visits_are_looked_up_once_per_reading_segment(spark, monkeypatch):
    lookup_counts = []
    original_lookup = energy.with_covering_intervals
    monkeypatch.setattr(
        energy,
        "with_covering_intervals",
        lambda *args: lookup_counts.append(args[0].count()) or original_lookup(*args),
    )
    visits_df = make_df(
        spark,
        "service_visits",
        [(1, 0, make_timestamp(hours=3), make_timestamp(hours=5), "repair", "")],
    )
    losses_df = energy.attribute_losses(
        make_df(spark, "typed_readings", READINGS), visits_df
    )
    assert [
        row.held_hours for row in losses_df.filter("cause = 'service'").collect()
    ] == [2]
    # One lookup for each of the 24 turbine-days, plus three around the service visit.
    assert lookup_counts == [27]


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    df = spark.range(10_000)
    retained_ids = {
        row.id for row in joins.sift(df, df.filter("id % 1000 = 0"), ["id"]).collect()
    }
    assert set(range(0, 10_000, 1000)) <= retained_ids
    assert len(retained_ids) < 2_000


def test_only_scores_with_changed_flags_are_shuffled(spark, tmp_path, monkeypatch):
    filtered_dfs = []

    def sift_spy(*args):
        filtered_dfs.append(joins.sift(*args))
        return filtered_dfs[-1]

    monkeypatch.setattr(late_data, "sift", sift_spy)
    late_reading = make_reading(
        make_timestamp(minutes=30), 500, ingested=make_timestamp(9)
    )
    data_dir = write_tables(tmp_path, typed_readings=[*READINGS, late_reading])
    changes_df = jobs.late_data_flag_changes(spark, data_dir)
    assert sorted(row.flag_change for row in changes_df.collect()) == [
        "cleared",
        "raised",
    ]
    assert filtered_dfs[0].count() == 3


def test_large_days_are_written_from_shards_without_extra_shuffle(
    spark, folder, configure, shuffles
):
    configure(TASK_ROWS_SETTING, 100)
    target = Target(folder)
    target.buckets.choose(target.cleansed, 2)
    for batch_id, rows in enumerate(
        [READINGS, [make_reading(make_timestamp(minutes=30), 500)]]
    ):
        target.cleansed.write(make_df(spark, "typed_readings", rows), batch_id)
        views.refresh_validated(target)
    assert shuffles["validated"] == [1, 1]
    first_batch_files = (
        target.validated.read(as_of=0).groupBy(F.input_file_name()).count().collect()
    )
    assert len(first_batch_files) > 4
    assert_same_rows(target.validated.read(), views.validate(target.cleansed.read()))
