"""Tests that ingesting many small files avoids per-file Spark tasks and filesystem calls."""

from __future__ import annotations

import pytest

from gustline.plans.target import Target
from gustline.sources import landing as csv
from gustline.sources.folders import SharedPath
from gustline.streaming.ingest import append_raw, register_deliveries
from tests.tables import csv_lines, write_landing_csv

NUM_FILES = 40


@pytest.fixture
def reads(monkeypatch) -> list[tuple[list[str], str]]:
    """Record the paths and the file listing parallelism of each `read_files` call."""
    calls, original_read_files = [], csv.read_files

    def spy_read_files(landing, paths):
        parallelism = landing.spark.conf.get(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        )
        calls.append((list(paths), parallelism))
        return original_read_files(landing, paths)

    monkeypatch.setattr(csv, "read_files", spy_read_files)
    return calls


def write_landing_files(landing, prefix: str = "monday/", hours: int = 1) -> None:
    for i in range(NUM_FILES):
        write_landing_csv(landing, f"{prefix}{i}.csv", csv_lines([1] * hours))


def test_new_folder_is_read_by_folder_path_and_late_file_by_file_path(
    spark, folder, landing, reads
):
    target = Target(folder / "tables")
    source = SharedPath(spark, landing)

    def ingest() -> int:
        register_deliveries(source, target)
        append_raw(source, target)
        return target.raw.read().count()

    write_landing_files(landing)
    assert ingest() == NUM_FILES
    write_landing_csv(landing, "monday/late.csv", csv_lines([1]))
    assert ingest() == NUM_FILES + 1
    assert reads == [(["monday"], "4"), (["monday/late.csv"], "4")]


def test_overwritten_files_are_read_by_folder_path(run, landing, reads):
    for hours in (1, 2):
        write_landing_files(landing, "", hours)
        tables = run(outputs=())
    assert tables.raw.read().count() == 3 * NUM_FILES
    assert [paths for paths, _ in reads] == [[""], [""]]


def test_folder_read_raises_alert_for_empty_file(run, landing, reads):
    write_landing_files(landing)
    (landing / "monday/nothing.csv").touch()
    alerts = run(outputs=["alerts"]).alerts.read().collect()
    assert {row["_source_file"]: row.reason for row in alerts} == {
        "monday/nothing.csv": "empty"
    }
    assert [paths for paths, _ in reads] == [["monday"]] * 2


def test_folder_read_recovers_rejected_files(run, landing, reads):
    write_landing_files(landing)
    (landing / "monday/drifted.csv").write_text(
        "turbine_id,timestamp,wind_speed,wind_direction,power_output\n7,2024-03-01,5,90,1\n"
    )
    assert run(outputs=(), recovery=True).cleansed.read().count() == NUM_FILES + 1
    assert [paths for paths, _ in reads] == [["monday"]] * 2


def test_file_arriving_during_folder_read_is_deferred_to_next_run(
    run, landing, monkeypatch
):
    write_landing_files(landing)
    original_read_files = csv.read_files

    def add_file_then_read(source, paths):
        assert paths == ["monday"]
        write_landing_csv(landing, "monday/meanwhile.csv", csv_lines([1]))
        return original_read_files(source, paths)

    with monkeypatch.context() as patch:
        patch.setattr(csv, "read_files", add_file_then_read)
        assert run(outputs=["audit_trail"]).audit_trail.read().count() == 2 * NUM_FILES
    tables = run(outputs=["audit_trail"])
    assert tables.audit_trail.read().count() == 2 * (NUM_FILES + 1)
    assert tables.raw.read().count() == NUM_FILES + 1


def test_folder_with_one_unchanged_file_is_read_by_folder_path(run, landing, reads):
    write_landing_csv(landing, "untouched.csv", csv_lines([1], day=2))
    for hours in (1, 2):
        write_landing_files(landing, "", hours)
        tables = run(outputs=["audit_trail"])
    assert [paths for paths, _ in reads] == [[""]] * 4
    assert tables.raw.read().count() == 3 * NUM_FILES + 1
    assert tables.deliveries.read().count() == 2 * NUM_FILES + 1
    assert (
        tables.audit_trail.read().filter("_source_file = 'untouched.csv'").count() == 2
    )


def test_folder_read_marks_overwritten_delivery_as_lost(spark, folder, landing, reads):
    target = Target(folder / "tables")
    source = SharedPath(spark, landing)
    write_landing_files(landing)
    register_deliveries(source, target)
    write_landing_csv(landing, "monday/0.csv", csv_lines([1, 2]))
    append_raw(source, target)
    assert [paths for paths, _ in reads] == [["monday"]]
    assert target.raw.read().count() == NUM_FILES - 1
    lost_deliveries = target.deliveries.read().filter("status = 'lost'").collect()
    assert [(row["_source_file"], row.records) for row in lost_deliveries] == [
        ("monday/0.csv", 0)
    ]
