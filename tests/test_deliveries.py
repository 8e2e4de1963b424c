"""Tests for file discovery: reused file names, bounded checkpoint state and per-site schemas."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pytest
from gustline.plans.daily_run import build_delivery_report, split, withdraw_and_refresh
from gustline.plans.sites import profile_columns, run_sites
from gustline.plans.target import Target
from gustline.sources import arrivals, folders
from gustline.sources.arrivals import Deliveries, read_folder_progress, record_arrivals
from gustline.sources.listing import walk
from gustline.sources.store import Table
from gustline.streaming import flows
from gustline.streaming.ingest import append_raw, register_deliveries
from tests.runs import get_file_mtimes
from tests.tables import (
    HEADER,
    make_timestamp,
    collect_column,
    csv_lines,
    write_landing_csv,
)

NAME = "group_1.csv"


def collect_delivery_report(target: Target) -> list[tuple]:
    return sorted(
        map(tuple, build_delivery_report(target).drop("_source_file").collect())
    )


def daily_powers(target: Target) -> list[float]:
    return collect_column(target.daily_summary.read(), "avg_power_output", "date")


def test_deliveries_with_same_file_name_are_each_processed_once(spark, run, landing):
    for lines, header in [(csv_lines([1]), HEADER)] * 2 + [
        (["1,2"], "x,y"),
        ([], HEADER),
    ]:
        write_landing_csv(landing, NAME, lines, header)
        run(outputs=[])
    write_landing_csv(landing, NAME, [*csv_lines([2], day=2), "made-up garbage"])
    mtimes_before = get_file_mtimes(run(outputs=["summary"]))
    tables = run(outputs=["summary"])

    assert get_file_mtimes(tables) == mtimes_before
    assert collect_delivery_report(tables) == [
        (1, "ingested", 1, 1),
        (2, "ingested", 1, 1),
        (3, "refused", 0, 0),
        (4, "empty", 0, 0),
        (5, "ingested", 2, 1),
    ]
    assert daily_powers(tables) == [1, 2]

    rebuilt = run(outputs=["summary"], full_refresh=True)
    assert collect_delivery_report(rebuilt) == collect_delivery_report(
        tables
    ) and daily_powers(rebuilt) == [1, 2]
    last_delivery = spark.createDataFrame(
        [(NAME, 5)], "_source_file string, _delivery int"
    )
    withdraw_and_refresh(rebuilt, last_delivery)
    assert daily_powers(rebuilt) == [1]


def test_delivery_overwritten_before_read_raises_alert(run, landing, folder):
    write_landing_csv(landing, NAME, csv_lines([1]))
    register_deliveries(folder / landing.name, Target(folder / "tables"))
    write_landing_csv(landing, NAME, csv_lines([2]))
    tables = run(outputs=["alerts"])

    assert collect_delivery_report(tables) == [(1, "lost", 0, 0), (2, "ingested", 1, 1)]
    assert tables.alerts.read().collect() == [(NAME, 1, "lost", 0, 0)]


def test_file_modified_during_read_fails_then_loads_as_new_delivery(
    run, landing, monkeypatch
):
    original_check = Deliveries.judge

    def overwrite_then_check(*args):
        write_landing_csv(landing, NAME, csv_lines([2]))
        return original_check(*args)

    write_landing_csv(landing, NAME, csv_lines([1]))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="changed while it was"
    ):
        patch.setattr(Deliveries, "judge", overwrite_then_check)
        run(outputs=[])
    assert run(outputs=[]).raw.read().select("power_output", "_delivery").collect() == [
        ("2", 2)
    ]


def test_progress_is_tracked_per_folder_and_late_files_are_recorded_once(
    tmp_path, folder, monkeypatch
):
    landing = tmp_path / "landing"
    ledger = Table(folder / "ledger")
    compared_counts = []
    original_unseen = arrivals._unseen

    def spy_unseen(listed_files, known_files):
        compared_counts.append((listed_files.count(), known_files.count()))
        return original_unseen(listed_files, known_files)

    monkeypatch.setattr(arrivals, "_unseen", spy_unseen)
    for day in range(1, 6):
        for group in range(20):
            write_landing_csv(landing, f"2024/03/{day:02}/group_{group}.csv", [])
        record_arrivals(folder / "landing", ledger)
    assert compared_counts == [(20, 0)] * 5
    assert list(read_folder_progress(ledger)) == [
        f"2024/03/{day:02}" for day in range(1, 6)
    ]

    for day in ("05", "01"):
        write_landing_csv(landing, f"2024/03/{day}/very late.csv", [])
        os.utime(
            landing / f"2024/03/{day}/very late.csv",
            (make_timestamp(-900).timestamp(),) * 2,
        )
        for _ in range(2):
            record_arrivals(folder / "landing", ledger)
    assert compared_counts[5:] == [(21, 20), (21, 101)]
    assert (
        ledger.read().count()
        == ledger.read().select("_source_file").distinct().count()
        == 102
    )


def test_next_run_completes_partially_recorded_folder(tmp_path, folder, monkeypatch):
    ledger = Table(folder / "ledger")
    original_write = Table.write
    for i in range(5):
        write_landing_csv(tmp_path / "landing", f"{i}.csv", [])

    def fail_after_first_batch(table, df, batch, **kwargs):
        assert batch == 0, "made-up failure"
        original_write(table, df, batch, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="made-up"):
        patch.setattr(Table, "write", fail_after_first_batch)
        record_arrivals(folder / "landing", ledger, max_files=2)
    record_arrivals(folder / "landing", ledger, max_files=2)
    assert collect_column(ledger.read(), "_delivery") == [1] * 5


def test_stream_checkpoint_tracks_only_batches_in_its_span(
    tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(flows, "BATCHES_PER_SPAN", 2)
    target = Target(folder)
    for days in ([0], [1, 2, 3], [4]):
        for day in days:
            write_landing_csv(
                tmp_path / "landing", f"day {day}/a.csv", csv_lines([day])
            )
        register_deliveries(folder / "landing", target, max_files=1)
        append_raw(folder / "landing", target)
        split(target.raw, target, outputs=[])

    assert sorted(collect_column(target.cleansed.read(), "power_output")) == [
        0,
        1,
        2,
        3,
        4,
    ]
    for table in (target.raw, target.cleansed):
        span_dirs = sorted(Path(str(table.progress)).glob("span=*"))
        logs = [
            "".join(log.read_text() for log in span_dir.glob("sources/0/[0-9]*"))
            for span_dir in span_dirs
        ]
        assert [len(set(re.findall(r"batch=\d+", log))) for log in logs] == [2, 2, 1]


@pytest.mark.parametrize("printed_as_known", [True, False])
def test_listing_handles_special_characters_and_skips_hidden_and_temp_files(
    tmp_path, folder, monkeypatch, printed_as_known
):
    if not printed_as_known:
        monkeypatch.setattr(folders, "_STATUS", re.compile("(another)( )(format)"))
    names = ["a [1]{x,y}*?.csv", "b; length=7;\n.csv", "sub=1/é.csv"]
    for name in [*names, ".draft", "_marker", "_hidden/a.csv", "c.csv._COPYING_"]:
        write_landing_csv(tmp_path / "landing", name, csv_lines([1]))
    stats = [(tmp_path / "landing" / name).stat() for name in names]
    expected = [
        (name, stat.st_size, stat.st_mtime_ns // 10**6)
        for name, stat in zip(names, stats)
    ]
    assert [file for _, files in walk(folder / "landing") for file in files] == expected

    register_deliveries(folder / "landing", target := Target(folder))
    append_raw(folder / "landing", target)
    assert sorted(collect_column(target.raw.read(), "_source_file")) == names


def test_each_site_pins_schema_from_its_first_delivery(spark, tmp_path, landing):
    def run_all_sites() -> list[Target]:
        outputs = ["cast_quarantine", "summary", "alerts"]
        return run_sites(spark, str(landing), str(tmp_path / "tables"), outputs=outputs)

    wide_header = "a.b `c`,POWER_OUTPUT,_delivery,,power_output," + HEADER.removesuffix(
        ",power_output"
    )
    line_template = "x,{},y,,9,2024-03-01 00:00:00,1,8.5,120"
    write_landing_csv(
        landing,
        "north/z first.csv",
        [line_template.format(2), line_template.format("bad")],
        wide_header,
    )
    os.utime(landing / "north/z first.csv", (make_timestamp().timestamp(),) * 2)
    write_landing_csv(landing, "north/a second.csv", csv_lines([5], day=2))
    write_landing_csv(landing, "south/blank.csv", [], "")
    north, south = run_all_sites()
    assert (north.pinned_header(), south.pinned_header()) == (
        wide_header.split(","),
        None,
    )

    write_landing_csv(landing, "south/a.csv", csv_lines([3]))
    mtimes_before = get_file_mtimes(north)
    north, south = run_all_sites()
    assert get_file_mtimes(north) == mtimes_before
    assert (daily_powers(north), daily_powers(south)) == ([2], [3])
    assert collect_delivery_report(south) == [(1, "empty", 0, 0), (1, "ingested", 1, 1)]
    assert sorted(collect_column(north.alerts.read(), "reason")) == [
        "failed_cast",
        "refused",
    ]
    assert north.raw.read().columns[:5] == [
        *wide_header.split(",")[:2],
        *(f"_column_{n}" for n in "345"),
    ]
    assert north.cleansed.read().columns == south.cleansed.read().columns
    assert collect_column(north.cast_quarantine.read(), "power_output") == ["bad"]
    assert collect_column(profile_columns(north), "filled_rows", "column_no") == [
        2,
        2,
        2,
        0,
        *[2] * 5,
    ]


def test_reread_resets_pinned_header(run, landing):
    write_landing_csv(
        landing,
        "a.csv",
        [f"{line},7" for line in csv_lines([1])],
        f"{HEADER},nacelle_temp",
    )
    assert collect_delivery_report(run(outputs=[])) == [(1, "refused", 0, 0)]
    rebuilt = run(outputs=[], full_refresh=True, reread=True, own_columns=True)
    assert (
        collect_delivery_report(rebuilt)
        == collect_delivery_report(run(outputs=[]))
        == [(1, "ingested", 1, 1)]
    )


def test_withdrawn_delivery_stays_excluded_after_reread(spark, run, landing):
    for power in (1, 2):
        write_landing_csv(landing, NAME, csv_lines([power], day=power))
        tables = run(outputs=[])
    withdraw_and_refresh(
        tables, spark.createDataFrame([(NAME, 2)], "_source_file string, _delivery int")
    )
    rebuilt = run(outputs=[], full_refresh=True, reread=True)
    assert collect_delivery_report(rebuilt) == [
        (1, "lost", 0, 0),
        (2, "ingested", 1, 1),
    ]
    assert rebuilt.validated.read().count() == 0
