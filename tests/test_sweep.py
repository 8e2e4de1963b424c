"""Tests that inactive landing folders are listed in rotation and late files are ingested once."""

from __future__ import annotations

from collections import Counter

import pytest

from gustline.sources import listing
from gustline.sources.arrivals import record_arrivals
from gustline.sources.store import Table
from tests.tables import collect_column, csv_lines, write_landing_csv

SWEEP = 5
DAYS = [f"2024/{month:02}/{day:02}" for month in (3, 4) for day in range(1, 31)]


@pytest.fixture
def ledger(folder) -> Table:
    return Table(folder / "ledger")


@pytest.fixture
def look(folder, landing, ledger, monkeypatch):
    """Run file discovery once and return the day folders that were listed."""
    listed_folders = []
    original_visible_entries = listing.visible_entries
    monkeypatch.setattr(
        listing,
        "visible_entries",
        lambda *args: listed_folders.append(args[1]) or original_visible_entries(*args),
    )

    def discover_files(**options) -> set[str]:
        listed_folders.clear()
        record_arrivals(folder / landing.name, ledger, **{"sweep": SWEEP} | options)
        return set(listed_folders) & set(DAYS)

    for day in DAYS:
        write_landing_csv(landing, f"{day}/a.csv", [])
    assert [discover_files() for _ in range(1 + SWEEP)] == [set(DAYS)] * (1 + SWEEP)
    return discover_files


def test_sweep_distributes_inactive_folders_across_runs(look):
    folders_per_run = [look() for _ in range(SWEEP)]
    assert Counter(
        day for listed_folders in folders_per_run for day in listed_folders
    ) == Counter(DAYS)
    assert max(map(len, folders_per_run)) < 2 * len(DAYS) / SWEEP
    assert look(sweep=1) == set(DAYS)


def test_late_and_overwritten_files_are_recorded_once_within_a_sweep(
    look, landing, ledger
):
    for day in DAYS[::7]:
        write_landing_csv(landing, f"{day}/late.csv", [])
    write_landing_csv(landing, f"{DAYS[1]}/a.csv", csv_lines([1]))
    write_landing_csv(landing, f"{DAYS[2]}/deeper/late.csv", [])
    for _ in range(SWEEP):
        look()
    landing_files = [str(path.relative_to(landing)) for path in landing.rglob("*.csv")]
    expected = sorted([*landing_files, f"{DAYS[1]}/a.csv"])
    assert sorted(collect_column(ledger.read(), "_source_file")) == expected

    # A modified folder becomes active again.
    assert look() >= {*DAYS[::7], DAYS[1]}
    for _ in range(2 * SWEEP):
        look()
    assert ledger.read().count() == len(expected)


def test_new_folder_under_inactive_parent_is_discovered_immediately(
    look, landing, ledger
):
    write_landing_csv(landing, "2024/04/notes.csv", [])
    for _ in range(2 * SWEEP):
        look()
    for i in range(SWEEP):
        write_landing_csv(landing, f"2024/04/extra {i}/a.csv", [])
        look()
        assert ledger.read().count() == len(DAYS) + 2 + i


def test_failed_run_does_not_advance_sweep(look, landing, ledger, monkeypatch):
    original_write = Table.write

    def fail_after_one_batch(table, df, batch, **options):
        assert batch == 1, "made-up failure"
        original_write(table, df, batch, **options)

    for day in DAYS:
        write_landing_csv(landing, f"{day}/late.csv", [])
    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="made-up"):
        patch.setattr(Table, "write", fail_after_one_batch)
        look(max_files=3)
    for _ in range(SWEEP):
        look()
    assert collect_column(ledger.read(), "_delivery") == [1] * 2 * len(DAYS)


def test_full_refresh_lists_inactive_folders(run, landing):
    def run_and_collect_powers(**options) -> list[str]:
        return sorted(
            collect_column(
                run(outputs=[], sweep=2, **options).raw.read(), "power_output"
            )
        )

    # These two folder names are assigned to different runs of the sweep.
    for name in "ad":
        write_landing_csv(landing, f"{name}/first.csv", csv_lines([1]))
    assert [run_and_collect_powers() for _ in range(3)] == [["1", "1"]] * 3
    for name in "ad":
        write_landing_csv(landing, f"{name}/late.csv", csv_lines([2]))
    assert run_and_collect_powers(full_refresh=True) == ["1", "1", "2", "2"]
    for _ in range(3):
        run_and_collect_powers()
    for name in "ad":
        write_landing_csv(landing, f"{name}/later.csv", csv_lines([3]))
    assert [run_and_collect_powers().count("3") for _ in range(2)] == [1, 2]


def test_rejects_sweep_of_zero_runs(folder, ledger):
    with pytest.raises(ValueError, match="at least one run"):
        record_arrivals(folder, ledger, sweep=0)
