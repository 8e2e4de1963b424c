"""Tests for the daily run across multiple deliveries, failures and targets."""

from __future__ import annotations

import pytest

from gustline import TURBINES, jobs
from gustline.cli import main
from gustline.plans import upsert, views
from gustline.plans.daily_run import READING_OUTPUTS
from gustline.plans.history import ReadingHistory
from gustline.plans.target import Target
from gustline.plans.withdrawal import withdraw
from gustline.quality.runs import compute_flow_counts, compute_rule_failure_rates
from gustline.sources.folders import SharedPath
from gustline.sources.store import Table
from tests.comparing import assert_same_rows
from tests.runs import (
    DERIVED_TABLES,
    TABLES,
    assert_same_tables,
    with_turbine_id,
    get_file_mtimes,
)
from tests.tables import (
    HEADER,
    add_file,
    collect_column,
    csv_lines,
    make_df,
    hourly,
    write_landing_csv,
    collect_rows,
    write_tables,
)

# Synthetic bad records: a cast failure, a blank field and an out-of-bounds wind direction.
INVALID_LINES = [
    "2024-03-02 09:00:00,1,bad,120,1",
    "2024-03-02 10:00:00,1,8.5,120,",
    "2024-03-02 11:00:00,1,8.5,999,1",
]


def get_logged_counts(target: Target) -> tuple[list, list]:
    """Return row counts per table and pass/fail counts per rule, summed over all runs."""
    events = target.log.read()
    flow_counts = (
        compute_flow_counts(events)
        .groupBy("flow_name")
        .sum("input_rows", "output_rows")
    )
    rule_counts = (
        compute_rule_failure_rates(events)
        .groupBy("flow_name", "rule_name")
        .sum("passed", "failed")
    )
    return sorted(flow_counts.collect()), sorted(rule_counts.collect())


def test_incremental_run_with_late_files_matches_full_rebuild(run, landing):
    on_time_lines = csv_lines([1, 1, 1, 1, 7], day=1) + csv_lines(
        [1, 1, 1, 1, 1, 7], day=3
    )
    write_landing_csv(landing, "day 1/a+b.csv", on_time_lines)
    write_landing_csv(landing, "day 2/a.csv", csv_lines([2, 2], day=2) + INVALID_LINES)
    first_run = run()
    assert [row["date"].day for row in collect_rows(first_run.anomalies.read())] == [3]
    unaffected_files = first_run.validated.read(["2024-03-02"]).inputFiles()

    late_lines = csv_lines([1], day=1, first_hour=5) + csv_lines(
        [7], day=3, first_hour=6
    )
    write_landing_csv(landing, "late.csv", late_lines + csv_lines([1], day=1))
    second_run = run()

    assert [row["date"].day for row in collect_rows(second_run.anomalies.read())] == [1]
    assert collect_column(second_run.daily_summary.read(), "reading_count", "date") == [
        6,
        2,
        7,
    ]
    assert second_run.validated.read(["2024-03-02"]).inputFiles() == unaffected_files
    source_files = set(collect_column(second_run.raw.read(), "_source_file"))
    assert source_files == {"day 1/a+b.csv", "day 2/a.csv", "late.csv"}
    assert_same_tables(second_run, run(target="rebuilt"))


@pytest.mark.parametrize(("most_touched", "rescored"), [(100, 4), (0, 10)])
def test_one_late_row_rescores_one_turbine_day(
    run, landing, monkeypatch, most_touched, rescored
):
    monkeypatch.setattr(upsert, "MAX_TOUCHED", most_touched)
    write_landing_csv(
        landing,
        "a.csv",
        csv_lines([1, 2, 3]) + with_turbine_id(2, csv_lines([1, 1, 1, 1, 1, 7])),
    )
    run(outputs=READING_OUTPUTS)
    write_landing_csv(landing, "late.csv", csv_lines([4], first_hour=3))
    tables = run(outputs=READING_OUTPUTS)

    latest_counts = compute_flow_counts(tables.log.read()).filter(
        f"run_id = {tables.log.run_id}"
    )
    input_rows_by_flow = {
        row.flow_name: row.input_rows for row in latest_counts.collect()
    }
    assert [input_rows_by_flow[name] for name in DERIVED_TABLES] == [rescored] * 4
    assert_same_tables(
        tables, run(target="rebuilt", outputs=READING_OUTPUTS), DERIVED_TABLES
    )


def test_views_return_one_row_per_key_after_late_file(spark, run, landing):
    write_landing_csv(landing, "a.csv", csv_lines([1]) + csv_lines([1], day=2))
    run(outputs=["summary", "anomalies"], database="published")
    write_landing_csv(landing, "late.csv", csv_lines([2], first_hour=1))
    tables = run(outputs=["summary", "anomalies"])

    assert collect_column(
        spark.table("published.daily_summary"), "reading_count", "date"
    ) == [2, 1]
    for name in ("raw", "validated", "anomalies"):
        assert_same_rows(
            spark.table(f"published.{name}").drop("day"), getattr(tables, name).read()
        )


@pytest.mark.parametrize("reread", [False, True])
def test_interrupted_full_refresh_resumes(run, landing, monkeypatch, reread):
    write_landing_csv(landing, "a.csv", csv_lines([1, 2]))
    run(outputs=[])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(views, "refresh_validated", lambda tables: 1 / 0)
        run(outputs=[], full_refresh=True, reread=reread)
    resumed = run(outputs=[], full_refresh=True, reread=reread)

    assert str(resumed.folder).endswith("generation=1")
    rows_written = dict((row[0], row[2]) for row in get_logged_counts(resumed)[0])
    assert (rows_written["raw"], rows_written["cleansed"]) == (2 + 2 * reread, 2 * 2)
    assert resumed.validated.read().count() == 2


def test_audit_trail_and_alerts_cover_each_file_exactly_once(run, landing):
    write_landing_csv(landing, "a.csv", ["", *csv_lines([1]), *INVALID_LINES])
    run(outputs=["alerts"])
    write_landing_csv(landing, "refused.csv", ["1,2"], "x,y")
    (landing / "nothing.csv").touch()
    run(outputs=["alerts"])
    (landing / "nothing either.csv").touch()
    run(outputs=["alerts"])
    tables = run(outputs=["alerts"])

    assert collect_column(
        tables.audit_trail.read(), "outcome", "_source_file", "line_no"
    ) == [
        *("header", "blank", "cleansed", "quarantined", "missing_only", "cleansed"),
        *("empty", "empty", "header", "refused"),
    ]
    assert sorted(map(tuple, tables.alerts.read().drop("_delivery").collect())) == [
        *(
            ("a.csv", reason, 4, 1)
            for reason in ("failed_cast", "missing_only", "out_of_bounds")
        ),
        ("nothing either.csv", "empty", 0, 0),
        ("nothing.csv", "empty", 0, 0),
        ("refused.csv", "refused", 1, 1),
    ]
    statuses = collect_column(tables.deliveries.read(), "status", "_source_file")
    assert statuses == ["ok", "empty", "empty", "changed"]


def test_drifted_and_repaired_records_are_aggregated_exactly_once(run, landing):
    drifted_lines = [
        "2,2024-03-01 01:00:00,1,8.5,120",
        '"3,0",2024-03-01 02:00:00,1,8,90°',
        "x,y",
    ]
    write_landing_csv(
        landing, "a.csv", [*csv_lines([1]), "2024-03-01 03:00:00,1.0,8.5 m/s,120,4 MW"]
    )
    write_landing_csv(
        landing,
        "b.csv",
        drifted_lines,
        "POWER_OUTPUT,timestamp,turbine_id,wind_speed,wind_direction",
    )
    assert collect_column(
        run(outputs=["summary"]).daily_summary.read(), "reading_count"
    ) == [1]
    run(outputs=["summary"], recovery=True)
    write_landing_csv(landing, "c.csv", csv_lines([5], first_hour=4))
    mtimes_before = get_file_mtimes(run(outputs=["summary"], recovery=True))
    tables = run(outputs=["summary"], recovery=True)

    assert get_file_mtimes(tables) == mtimes_before
    cleansed = (
        tables.cleansed.read()
        .orderBy("power_output")
        .select("power_output", "_source_file")
    )
    assert cleansed.collect() == list(
        enumerate(["a.csv", "b.csv", "b.csv", "a.csv", "c.csv"], 1)
    )
    assert collect_column(tables.daily_summary.read(), "avg_power_output") == [3]
    assert "x" in collect_column(tables.cast_quarantine.read(), "power_output")


def test_withdrawn_file_stays_excluded_and_remaining_duplicates_are_used(
    spark, run, landing
):
    write_landing_csv(
        landing, "good.csv", csv_lines([5, 6]) + with_turbine_id(2, csv_lines([2]))
    )
    write_landing_csv(landing, "bad.csv", csv_lines([1]) + csv_lines([9], day=2))
    withdrawals = spark.createDataFrame([("bad.csv",)], "_source_file string")
    withdraw(run(outputs=["summary"]), withdrawals)
    mtimes_before = get_file_mtimes(tables := run(outputs=["summary"]))
    assert collect_column(
        tables.daily_summary.read(), "avg_power_output", "turbine_id"
    ) == [5.5, 2]
    assert tables.raw.read().count() == 5

    withdraw(tables, withdrawals)
    assert get_file_mtimes(run(outputs=["summary"])) == mtimes_before
    write_landing_csv(landing, "late.csv", csv_lines([7], first_hour=2))
    for tables in (
        run(outputs=["summary"]),
        run(outputs=["summary"], full_refresh=True),
    ):
        assert collect_column(
            tables.daily_summary.read(), "avg_power_output", "turbine_id"
        ) == [6, 2]


def test_hourly_summary_is_backfilled_then_updated_incrementally(run, landing):
    write_landing_csv(landing, "a.csv", csv_lines([1, 2]))
    run(outputs=["summary"])
    hourly_summary = run(outputs=["summary"], period="hour").hourly_summary
    assert collect_column(
        hourly_summary.read(), "avg_power_output", "period_start"
    ) == [1, 2]
    write_landing_csv(landing, "late.csv", ["2024-03-01 01:59:59,1,8.5,120,4"])
    tables = run(outputs=["summary"], period="hour")
    assert collect_column(
        hourly_summary.read(), "avg_power_output", "period_start"
    ) == [1, 3]
    assert tables.raw.read().count() == 3


def test_run_without_new_files_is_noop(run, landing):
    with pytest.raises(FileNotFoundError):
        run()
    landing.mkdir()
    assert run().daily_summary.read().count() == 0
    write_landing_csv(landing, "a.csv", csv_lines([1, 2]))
    mtimes_before = get_file_mtimes(run())
    tables = run()
    assert get_file_mtimes(tables) == mtimes_before
    assert collect_column(tables.daily_summary.read(), "reading_count") == [2]


def test_file_with_schema_drift_is_reported_and_not_loaded(run, landing):
    write_landing_csv(landing, "good.csv", csv_lines([1]))
    write_landing_csv(
        landing,
        "swapped.csv",
        csv_lines([2], day=2),
        HEADER.replace("wind_speed", "gusts"),
    )
    tables = run(outputs=[])

    assert collect_column(tables.raw.read(), "_source_file") == ["good.csv"]
    (rejected,) = collect_rows(tables.deliveries.read().filter("status != 'ok'"))
    assert (rejected["missing_columns"], rejected["extra_columns"]) == (
        "wind_speed",
        "gusts",
    )
    assert tables.raw.read().filter("_ingested_at IS NULL").count() == 0
    failure_rates = compute_rule_failure_rates(tables.log.read()).filter(
        "rule_name = 'pinned_header'"
    )
    assert collect_column(failure_rates, "failure_rate") == [0.5]


@pytest.mark.parametrize("stored_first", [False, True])
def test_next_run_recovers_from_write_failure_on_any_table(
    run, landing, monkeypatch, stored_first
):
    write_landing_csv(
        landing, "a.csv", csv_lines([1, 1, 1, 1, 1, 7], day=2) + INVALID_LINES
    )
    original_write, failed_tables = Table.write, set()

    def fail_once(table, *args, **kwargs):
        if table.name in failed_tables:
            return original_write(table, *args, **kwargs)
        failed_tables.add(table.name)
        if stored_first:
            original_write(table, *args, **kwargs)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(Table, "write", fail_once)
        for _ in range(len(TABLES) + 3):
            try:
                recovered = run()
                break
            except Exception as error:
                assert "made-up failure" in str(error)

    assert failed_tables == {*TABLES, "arrivals", "deliveries"}
    assert recovered.log.read().filter("details LIKE '%FAILED%'").count() >= len(TABLES)
    baseline = run(target="undisturbed")
    assert_same_tables(recovered, baseline)
    assert get_logged_counts(recovered) == get_logged_counts(baseline)


def test_rule_change_requires_full_refresh_of_affected_target_only(
    spark, run, landing, tmp_path
):
    write_landing_csv(landing, "a.csv", csv_lines([1, 5]))
    prod, old_dev = run(target="prod"), run()
    prod_mtimes = get_file_mtimes(prod)
    strict_feed = TURBINES.with_bound(
        "valid_power_output", "power_output BETWEEN 0 AND 3"
    )

    with pytest.raises(ValueError, match="full refresh"):
        run(feed=strict_feed)
    invalid_feed = TURBINES.with_bound("valid_power_output", "no_such_column > 0")
    with pytest.raises(Exception, match="no_such_column"):
        run(feed=invalid_feed, full_refresh=True)
    assert str(Target(SharedPath(spark, tmp_path / "tables")).folder) == str(
        old_dev.folder
    )

    run(feed=strict_feed, full_refresh=True)
    assert collect_column(
        run(feed=strict_feed).daily_summary.read(), "max_power_output"
    ) == [1]
    assert get_file_mtimes(prod) == prod_mtimes


def test_log_counts_rows_and_rule_failures_when_all_rows_are_invalid(run, landing):
    write_landing_csv(landing, "a.csv", INVALID_LINES)
    events = run().log.read()

    flow_counts = collect_rows(compute_flow_counts(events))
    assert {
        row["flow_name"]: (row["input_rows"], row["output_rows"]) for row in flow_counts
    } == {
        "deliveries": (1, 1),
        "raw": (3, 3),
        "audit_trail": (4, 4),
        "alerts": (4, 3),
        "cleansed": (3, 1),
        "cast_quarantine": (3, 1),
        "validated": (1, 0),
        "rule_quarantine": (1, 1),
        "anomalies": (0, 0),
        "daily_summary": (0, 0),
    }
    failure_rates = collect_rows(
        compute_rule_failure_rates(events), "flow_name", "rule_name"
    )
    assert len(failure_rates) == 9
    assert [
        (r["flow_name"], r["rule_name"], r["passed"])
        for r in failure_rates
        if r["failed"]
    ] == [
        ("cleansed", "valid_power_output", 2),
        ("cleansed", "valid_wind_speed", 2),
        ("validated", "valid_wind_direction", 0),
    ]


def test_materialized_view_reflects_input_changes_between_runs(spark, tmp_path):
    def run_summary_job(*rows) -> list[int]:
        data_dir = write_tables(tmp_path / "data", typed_readings=rows)
        summary = jobs.turbine_daily_summary(spark, data_dir, str(tmp_path / "out"))
        return collect_column(summary, "reading_count", "date")

    assert run_summary_job(*hourly([1]), *hourly([1, 2], day=1)) == [1, 2]
    assert run_summary_job(*hourly([1, 2, 3], day=1)) == [3]


@pytest.mark.parametrize("job", [jobs.turbine_daily_summary, jobs.validated_readings])
def test_materialized_view_rewrites_only_affected_partitions(spark, tmp_path, job):
    def run_and_list_files() -> set[str]:
        return set(
            job(spark, str(tmp_path / "data"), str(tmp_path / "out")).inputFiles()
        )

    add_file(tmp_path / "data", "typed_readings", hourly([1]) + hourly([2], day=1))
    initial_files = run_and_list_files()
    output_paths = set((tmp_path / "out").rglob("*"))
    assert (
        run_and_list_files() == initial_files
        and set((tmp_path / "out").rglob("*")) == output_paths
    )
    add_file(tmp_path / "data", "typed_readings", hourly([2, 3], day=1))
    assert [
        "day=2024-03-01" in path for path in run_and_list_files() & initial_files
    ] == [True]


def test_merging_same_delivery_twice_leaves_measures_unchanged(spark, folder):
    history = ReadingHistory(folder / "history")
    history.merge(
        make_df(spark, "typed_readings", hourly([1, 2, 3]) + hourly([4], day=1))
    )
    delivery = make_df(spark, "typed_readings", hourly([1, 9, -1, 5]))

    history.merge(delivery)
    actions = collect_column(history.read(), "merge_action", "timestamp")
    assert actions == ["unchanged", "updated", "kept", "inserted", "kept"]
    history.merge(delivery)
    assert collect_column(history.read(), "power_output", "timestamp") == [
        1,
        9,
        3,
        5,
        4,
    ]
    assert set(collect_column(history.read(), "merge_action")) == {"unchanged", "kept"}


def test_cli_commands(spark, landing, tmp_path, odd_dir, capsys):
    write_landing_csv(landing, "a.csv", csv_lines([1, 2]))
    main(
        ["run", "--landing", str(landing), "--root", str(tmp_path), "--target", "prod"]
    )
    assert Target(SharedPath(spark, tmp_path), "prod").validated.read().count() == 2

    main(["deliveries", "--root", str(tmp_path), "--target", "prod"])
    assert "ingested" in capsys.readouterr().out

    main(["job", "null_profile", "--data", odd_dir, "--save", str(tmp_path / "saved")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "saved")), jobs.null_profile(spark, odd_dir)
    )

    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(jobs.__all__)
