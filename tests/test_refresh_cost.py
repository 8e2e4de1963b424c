"""Test that incremental refreshes process only changed data and log metrics without extra jobs."""

from __future__ import annotations

import re
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from gustline import jobs
from gustline.operators import timeline
from gustline.operators.timeline import SKEWED_DAY_SETTING
from gustline.plans.daily_run import READING_OUTPUTS
from gustline.plans.input_files import InputFileTracker
from gustline.quality.runs import summarize_stream_batches
from gustline.sources import readings
from gustline.sources.buckets import BUCKET_BYTES_SETTING, BucketSpec
from gustline.sources.readings import ReadingsTable
from gustline.sources.store import RefreshedTable, Table
from tests.runs import (
    DERIVED_TABLES,
    SPIKE,
    assert_same_tables,
    get_last_run_details,
    with_turbine_id,
)
from tests.tables import (
    add_file,
    collect_column,
    csv_lines,
    make_df,
    hourly,
    write_landing_csv,
)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch, configure) -> dict[str, str]:
    """Capture the physical plan of each table's latest write."""
    configure("spark.sql.maxMetadataStringLength", 1000)
    plans_by_table, original_write = {}, Table.write

    def write_spy(table, rows, batch, days=(), screen=lambda df: df, *args, **kwargs):
        def capture_plan(final_df: DataFrame) -> DataFrame:
            plans_by_table[table.name] = get_executed_plan(final_df)
            return screen(final_df)

        original_write(table, rows, batch, days, capture_plan, *args, **kwargs)

    monkeypatch.setattr(Table, "write", write_spy)
    return plans_by_table


def test_one_late_row_rewrites_only_its_bucket(run, landing, written_plans):
    day_lines = csv_lines(SPIKE) + csv_lines([-1], first_hour=23)
    write_landing_csv(
        landing,
        "a.csv",
        [line for turbine in range(80) for line in with_turbine_id(turbine, day_lines)],
    )
    initial_tables = run(outputs=READING_OUTPUTS, buckets=8)
    initial_folders = {
        name: set(getattr(initial_tables, name).current_folders())
        for name in DERIVED_TABLES
    }
    write_landing_csv(landing, "late.csv", csv_lines([1], first_hour=6))
    tables = run(outputs=READING_OUTPUTS)
    metrics = get_last_run_details(tables)
    plan = written_plans["validated"]

    num_carried_turbines = metrics["daily_summary"]["carried_rows"]
    assert 0 < num_carried_turbines < 80 / 4
    for name, (output_rows, rows_per_turbine) in zip(
        DERIVED_TABLES, [(7, 6), (1, 1), (1, 1), (1, 1)]
    ):
        table = getattr(tables, name)
        assert len(initial_folders[name] - set(table.current_folders())) == 1
        assert metrics[name]["output_rows"] == output_rows
        assert metrics[name]["carried_rows"] == num_carried_turbines * rows_per_turbine
        assert (
            table.read_since(0).count()
            == output_rows + num_carried_turbines * rows_per_turbine
        )

    # Carried-over rows are unioned in after all shuffles, and the turbine filter is pushed down.
    assert plan.splitlines()[1].startswith("+- Union")
    assert " Exchange " not in plan[plan.rindex("\n   +- ") :]
    assert "EqualTo(turbine_id,1)" in plan
    assert_same_tables(
        tables, run(target="rebuilt", outputs=READING_OUTPUTS), DERIVED_TABLES
    )
    with pytest.raises(ValueError, match="8 buckets"):
        run(buckets=4)


def test_bucket_count_is_sized_for_largest_day_and_stays_fixed(
    spark, folder, configure
):
    table = ReadingsTable(folder / "readings")
    bucket_spec = BucketSpec(folder / "buckets")
    bucket_spec.choose(table)
    rows = [row for turbine in (9, 3, 5) for row in hourly(range(24), turbine=turbine)]
    table.write(make_df(spark, "typed_readings", rows + hourly([1], day=1)), 0)
    (file,) = Path(str(table.folder)).glob("*/day=2024-03-01/*.parquet")
    assert pq.read_table(file)["turbine_id"].unique().to_pylist() == [3, 5, 9]
    for size_ratio in (2.5, 50):
        configure(BUCKET_BYTES_SETTING, int(file.stat().st_size / size_ratio))
        bucket_spec.choose(table)
        assert bucket_spec.count == 3


def test_run_avoids_skew_detection_scans_and_count_actions(
    run, landing, configure, monkeypatch, written_plans
):
    configure(SKEWED_DAY_SETTING, 8)
    write_landing_csv(
        landing,
        "a.csv",
        csv_lines(SPIKE) + with_turbine_id(2, csv_lines(SPIKE) + csv_lines([1])),
    )
    with monkeypatch.context() as patch:
        patch.delattr(timeline, "crowded_entities")
        with monkeypatch.context() as count_patch:
            count_patch.setattr("pyspark.sql.classic.dataframe.DataFrame.count", None)
            assert (
                get_last_run_details(run(outputs=READING_OUTPUTS))["anomalies"][
                    "input_rows"
                ]
                == 12
            )
        assert "_slice" not in written_plans["validated"]
        # The turbine-day exceeds the skew threshold only when both deliveries are combined.
        write_landing_csv(
            landing, "b.csv", csv_lines([1]) + csv_lines([1] * 3, first_hour=6)
        )
        tables = run(outputs=READING_OUTPUTS)

    assert all(
        "_slice" in written_plans[name] for name in ("validated", "rule_quarantine")
    )
    assert get_last_run_details(tables)["validated"]["input_rows"] == 10
    assert tables.cleansed.crowded_entities(["2024-03-01"]) == ["1"]
    assert tables.cleansed.crowded_entities(["2024-03-02"]) == []
    configure(SKEWED_DAY_SETTING, 100)
    assert_same_tables(
        tables, run(target="rebuilt", outputs=READING_OUTPUTS), DERIVED_TABLES
    )


def test_skew_lookup_returns_none_when_skewed_days_exceed_batch_stats_limit(
    spark, folder, configure, monkeypatch
):
    monkeypatch.setattr(readings, "HEAVIEST", 2)
    table = ReadingsTable(folder / "readings")
    rows = [row for size in (3, 4, 5) for row in hourly([1] * size, turbine=size)]
    table.write(make_df(spark, "typed_readings", rows), 0)
    for skew_threshold, expected in [(4, ["5"]), (2, None)]:
        configure(SKEWED_DAY_SETTING, skew_threshold)
        assert table.crowded_entities(["2024-03-01"]) == expected


def test_materialized_view_reads_only_files_for_changed_days(
    spark, tmp_path, folder, configure
):
    data_dir = tmp_path / "data"
    table = RefreshedTable(folder / "copy")
    configure("spark.sql.maxMetadataStringLength", 1000)

    def refresh():
        tracker = InputFileTracker(table, str(data_dir), "typed_readings")
        if change := tracker.change():
            table.write(change.rows, change.batch)
            tracker.remember()
        return change

    for days in ([0], [1, 2], [3]):
        add_file(
            data_dir,
            "typed_readings",
            [row for day in days for row in hourly([day], day)],
        )
    refresh()
    add_file(data_dir, "typed_readings", hourly([8, 9], day=2))
    change = refresh()

    assert change.days == {"2024-03-03"}
    assert sorted(collect_column(change.rows, "power_output")) == [2, 8, 9]
    assert sorted(Path(file).stem for file in change.rows.inputFiles()) == [
        "part-1",
        "part-3",
    ]
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", get_executed_plan(change.rows)
    )[1]
    assert (
        "GreaterThanOrEqual(timestamp," in pushed_filters
        and "LessThan(timestamp," in pushed_filters
    )
    assert refresh() is None


def test_every_micro_batch_has_row_counts_and_durations_after_restart(
    spark, run, landing, monkeypatch
):
    write_landing_csv(landing, "a.csv", csv_lines([1, 2]))
    run(outputs=[])
    original_write = ReadingsTable.write

    def fail_after_writing(*args):
        original_write(*args)
        raise OSError("made-up failure")

    write_landing_csv(landing, "b.csv", [*csv_lines([1, 2], day=2), "made-up garbage"])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(ReadingsTable, "write", fail_after_writing)
        run(outputs=[])
    write_landing_csv(landing, "c.csv", csv_lines([1], day=3))
    batches_df = (
        summarize_stream_batches(run(outputs=[]).log.read())
        .groupBy("flow_name", "position")
        .sum()
    )

    cleansed_batches_df = batches_df.filter("flow_name = 'cleansed'")
    assert collect_column(cleansed_batches_df, "sum(input_rows)", "position") == [
        2,
        3,
        1,
    ]
    assert collect_column(cleansed_batches_df, "sum(output_rows)", "position") == [
        2,
        2,
        1,
    ]
    # The batch committed before the failure is not read again.
    assert collect_column(cleansed_batches_df, "sum(streamed_rows)", "position") == [
        2,
        0,
        1,
    ]
    assert collect_column(
        batches_df.filter("flow_name = 'raw'"), "sum(streamed_rows)"
    ) == [1, 1, 1]
    for duration_column in ("sum(write_seconds)", "sum(trigger_seconds)"):
        assert (
            min(
                collect_column(
                    batches_df.filter("flow_name != 'deliveries'"), duration_column
                )
            )
            > 0
        )
    assert len(spark.streams._jsqm.listListeners()) == 0
