"""Tests that streaming jobs match their reference SQL across incremental runs and failures."""

from __future__ import annotations

import os
import random

import pytest

from gustline import daily_summary, jobs
from gustline.plans import upsert
from gustline.plans.target import Target
from gustline.sources.store import Table
from gustline.sources.tables import BATCH_BYTES_SETTING, read_table, stream_table
from gustline.streaming import arrivals, sessions, summaries
from gustline.streaming.ingest import append_raw, register_deliveries
from gustline.streaming.summaries import maintain_daily_summary
from tests.comparing import assert_same_rows, run_reference_sql
from tests.odd_tables import TURBINES, build_edge_case_tables
from tests.tables import (
    add_file,
    make_timestamp,
    collect_column,
    csv_lines,
    write_landing_csv,
    make_reading,
    record,
)

SOURCES = {
    "cleansed_readings": "raw_readings",
    "cast_quarantine": "raw_readings",
    "invalid_row_alerts": "raw_readings",
    "stream_daily_summary_upsert": "raw_readings",
    "stream_arrival_anomalies": "typed_readings",
    "stream_latest_reading": "typed_readings",
    "stream_reporting_sessions": "typed_readings",
    "stream_sliding_group_power": "typed_readings",
    "stream_dedupe_readings": "typed_readings",
}


@pytest.fixture
def feed_and_run(spark, tmp_path):
    """Append rows to a job's source table and rerun the job with the same output directory."""
    data_dir = tmp_path / "data"
    add_file(data_dir, "turbines", TURBINES)
    for table in ("csv_files", "raw_readings", "typed_readings"):
        add_file(data_dir, table, [])

    def run_job(name: str, rows: list[tuple] | None = None):
        if rows is not None:
            add_file(data_dir, SOURCES[name], rows)
        return getattr(jobs, name)(spark, str(data_dir), str(tmp_path / "output"))

    return run_job


def deliveries(name: str) -> list[list[tuple]]:
    """Split edge-case rows into three batches: by ingest time if the job needs it, else randomly."""
    rows = build_edge_case_tables()[SOURCES[name]]
    batches = [[], [], []]
    rng = random.Random(1)
    for row in rows:
        ingest_batch = (row[5] > make_timestamp(29)) + (row[5] > make_timestamp(33))
        batches[
            ingest_batch if name == "stream_arrival_anomalies" else rng.randrange(3)
        ].append(row)
    return batches


@pytest.mark.parametrize(
    "name", ["stream_reporting_sessions", "stream_sliding_group_power"]
)
def test_backlog_is_processed_in_multiple_micro_batches(
    feed_and_run, tmp_path, configure, name
):
    configure(BATCH_BYTES_SETTING, 1)
    for rows in deliveries(name):
        add_file(tmp_path / "data", SOURCES[name], rows)
    assert_same_rows(feed_and_run(name), run_reference_sql(tmp_path / "data", name))
    assert len(list((tmp_path / "output").glob("**/_progress/commits/[0-9]"))) == 4


@pytest.mark.parametrize(
    ("name", "module", "step", "argument"),
    [
        ("stream_reporting_sessions", sessions, "_linked", 0),
        ("stream_sliding_group_power", summaries, "_panes", 0),
        ("stream_arrival_anomalies", arrivals, "arrival_alerts", 1),
    ],
)
def test_clock_reset_does_not_reprocess_other_turbines(
    feed_and_run, monkeypatch, name, module, step, argument
):
    reset_id, other_id, *_ = {
        group: n for n, group, *_ in TURBINES if group is not None
    }.values()
    feed_and_run(
        name,
        [
            make_reading(make_timestamp(day), turbine=n)
            for day in (0, 1)
            for n in (reset_id, other_id)
        ],
    )
    processed_ids = set()
    original_step = getattr(module, step)

    def spy_step(*args):
        processed_ids.update(collect_column(args[argument], "turbine_id"))
        return original_step(*args)

    monkeypatch.setattr(module, step, spy_step)
    timestamps = make_timestamp(-8826), make_timestamp(0.5)
    feed_and_run(
        name,
        [
            make_reading(ts, turbine=reset_id, ingested=make_timestamp(9))
            for ts in timestamps
        ],
    )
    assert processed_ids == {reset_id}


def test_out_of_order_backlog_is_evaluated_by_ingest_day(
    feed_and_run, tmp_path, configure, monkeypatch
):
    name = "stream_arrival_anomalies"
    original_write = Table.write
    configure(BATCH_BYTES_SETTING, 1)
    for ingest_day, powers in [
        (3, [9, 1]),
        (1, [1, 1, 1, 1, 1, 7]),
        (2, [1] * 6 + [8]),
    ]:
        timestamps = (
            make_timestamp(hours=ingest_day, minutes=minute) for minute in range(60)
        )
        rows = [
            make_reading(ts, power, ingested=make_timestamp(ingest_day))
            for ts, power in zip(timestamps, powers)
        ]
        add_file(tmp_path / "data", SOURCES[name], rows)

    def fail_on_second_alerts_batch(table, df, batch):
        assert (table.name, batch) != ("alerts", 1), "made-up failure"
        original_write(table, df, batch)

    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="made-up failure"
    ):
        patch.setattr(Table, "write", fail_on_second_alerts_batch)
        feed_and_run(name)
    alerts_df = feed_and_run(name)
    assert_same_rows(alerts_df, run_reference_sql(tmp_path / "data", name))
    assert (
        alerts_df.count()
        == len(list((tmp_path / "output").glob("*/alerts/batch=*")))
        == 3
    )


def test_sessionization_does_not_scan_full_history_after_clock_reset(
    feed_and_run, monkeypatch
):
    name = "stream_reporting_sessions"
    original_read = Table.read
    days_read = set()
    session_rows = [
        make_reading(make_timestamp(10, hours=hour), turbine=2)
        for hour in range(72)
        if hour != 5
    ]
    feed_and_run(
        name, [make_reading(make_timestamp(day)) for day in range(20)] + session_rows
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "read",
            lambda table, days=None: days_read.update(days or ())
            or original_read(table, days),
        )
        sessions_df = feed_and_run(
            name,
            [
                make_reading(make_timestamp(-8826)),
                make_reading(make_timestamp(10, hours=5), turbine=2),
            ],
        )
    assert (min(days_read - {"2000-01-01"}), max(days_read)) == (
        "2024-03-10",
        "2024-03-14",
    )
    assert collect_column(sessions_df.filter("turbine_id = 2"), "row_count") == [72]


def test_resent_reading_is_deduplicated_without_rewriting_files(feed_and_run):
    name = "stream_dedupe_readings"
    initial_files = feed_and_run(
        name, [make_reading(make_timestamp(), 5.0, file="first.csv")]
    ).inputFiles()
    duplicate = make_reading(make_timestamp(), 1.0, ingested=make_timestamp(400))
    result_df = feed_and_run(
        name, [duplicate, make_reading(make_timestamp(microseconds=1), 2.0)]
    )
    assert collect_column(result_df, "power_output", "timestamp") == [5, 2]
    assert set(initial_files) < set(result_df.inputFiles())


def test_late_row_merges_two_sessions_without_rewriting_others(feed_and_run):
    name = "stream_reporting_sessions"
    timestamps = [
        make_timestamp(-9),
        make_timestamp(1, minutes=-100),
        make_timestamp(1, minutes=100),
        make_timestamp(9),
    ]
    before_df = feed_and_run(name, [make_reading(ts) for ts in timestamps])
    assert collect_column(before_df, "row_count") == [1, 1, 1, 1]

    after_df = feed_and_run(name, [make_reading(make_timestamp(1))])
    assert collect_column(after_df, "row_count", "started_at") == [1, 3, 1]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 2


def test_late_row_updates_previous_day_windows(feed_and_run):
    name = "stream_sliding_group_power"
    feed_and_run(name, [make_reading(make_timestamp(1, hours=-1), 1.0)])
    windows_df = feed_and_run(name, [make_reading(make_timestamp(1, hours=1), 3.0)])
    assert collect_column(windows_df, "avg_power_output", "window_start") == [
        1,
        2,
        2,
        3,
    ]


def test_alert_is_retracted_when_file_invalid_row_rate_drops(feed_and_run):
    name = "invalid_row_alerts"
    assert collect_column(
        feed_and_run(name, [record(speed="bad"), record()]), "total_rows"
    ) == [2]
    assert collect_column(feed_and_run(name), "total_rows") == [2]
    assert feed_and_run(name, [record()] * 18).count() == 0


@pytest.mark.parametrize(("most", "expected"), [(1, [2, 2, 3]), (0, [1, 2, 2, 3])])
def test_upsert_recomputes_affected_turbine_days_or_falls_back_to_full_days(
    feed_and_run, monkeypatch, most, expected
):
    name = "stream_daily_summary_upsert"
    monkeypatch.setattr(upsert, "MAX_TOUCHED", most)
    feed_and_run(name, [record(turbine="1"), record(turbine="2")])
    aggregated_ids = []

    def spy_daily_summary(readings_df, *args):
        aggregated_ids.extend(collect_column(readings_df, "turbine_id"))
        return daily_summary(readings_df, *args)

    monkeypatch.setattr(upsert, "daily_summary", spy_daily_summary)
    next_day_record = record(time="2024-03-02 00:00:00", turbine="3")
    summary_df = feed_and_run(name, [record(turbine="2", power="1"), next_day_record])
    assert sorted(aggregated_ids) == expected
    assert collect_column(summary_df, "avg_power_output", "turbine_id") == [2.4, 1, 2.4]


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.cleansed_readings(spark, str(tmp_path))


def test_long_running_query_processes_new_files(spark, tmp_path, folder):
    add_file(tmp_path, "raw_readings", [record(power="3")])
    raw_stream = stream_table(spark, str(tmp_path), "raw_readings")
    query, summary = maintain_daily_summary(
        raw_stream, folder / "live", every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_column(summary.read(), "max_power_output") == [3]
        add_file(tmp_path, "raw_readings", [record(power="1")])
        query.processAllAvailable()
        assert collect_column(summary.read(), "max_power_output") == [1]
    finally:
        query.stop()


def test_ingest_limits_batch_size_and_includes_files_with_old_mtime(tmp_path, folder):
    def ingest() -> None:
        register_deliveries(folder / "landing", target, max_files=2)
        append_raw(folder / "landing", target)

    target = Target(folder)
    for i in range(3):
        write_landing_csv(tmp_path / "landing", f"{i}.csv", csv_lines([i]))
    ingest()
    write_landing_csv(tmp_path / "landing", "old.csv", csv_lines([3]))
    os.utime(tmp_path / "landing" / "old.csv", (make_timestamp(-900).timestamp(),) * 2)
    ingest()

    assert target.raw.batches() == [0, 1, 2]
    assert sorted(collect_column(target.raw.read(), "power_output")) == [
        "0",
        "1",
        "2",
        "3",
    ]
