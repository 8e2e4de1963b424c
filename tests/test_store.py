"""Tests for table storage and the shared working directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from gustline import TURBINES
from gustline.functions.clock import utc_date
from gustline.plans.run_log import RunLog
from gustline.quality.runs import compute_flow_counts
from gustline.sources import folders
from gustline.sources.archive import restore_files
from gustline.sources.folders import (
    CHECKPOINT_SETTING,
    SharedPath,
    materialize,
    resolve_work_folder,
)
from gustline.sources.store import RefreshedTable, Table
from tests.tables import collect_column, make_df, hourly


def days(spark, **powers_by_day):
    rows = [
        row
        for day, values in powers_by_day.items()
        for row in hourly(values, int(day[1:]))
    ]
    return make_df(spark, "typed_readings", rows)


def powers(df) -> list[float]:
    return sorted(collect_column(df, "power_output"))


def test_batch_writes_are_idempotent(spark, folder):
    table = Table(folder / "t", utc_date("timestamp"))
    table.write(days(spark, d0=[1], d1=[2]), 0)
    table.write(days(spark, d0=[9]), 0)
    table.write(days(spark, d1=[3]), 1)

    assert powers(table.read()) == [1, 2, 3]
    assert powers(table.read(["2024-03-02"])) == [2, 3]
    assert powers(table.read(as_of=0)) == [1, 2]
    assert powers(table.read_since(0)) == [3]
    assert table.days_since(0) == {"2024-03-02"}


def test_failed_write_leaves_no_partial_data(spark, folder):
    table = Table(folder / "t")
    valid_df = days(spark, d0=range(20)).repartition(4)
    with pytest.raises(Exception, match="lost"):
        table.write(
            valid_df.filter(F.assert_true(F.col("power_output") != 7, "lost").isNull()),
            0,
        )
    assert table.read().count() == 0

    table.write(valid_df, 0)
    assert table.read().count() == 20


@pytest.mark.parametrize("by_day", [False, True])
def test_task_retries_do_not_duplicate_or_double_count_rows(spark, folder, by_day):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = days(spark, d0=range(-5, 15), d1=range(20))
    table = Table(folder / "t", utc_date("timestamp") if by_day else None)
    log = RunLog(folder / "log", "dev")
    log.commit(
        table, 0, df.mapInArrow(fail_on_first_attempt, df.schema), TURBINES.bounds
    )

    assert powers(table.read()) == sorted([*range(15), *range(20)])
    assert compute_flow_counts(log.read()).select(
        "input_rows", "output_rows"
    ).collect() == [(40, 35)]


def test_refresh_overwrites_only_changed_partitions_and_can_empty_one(spark, folder):
    source = Table(folder / "source", utc_date("timestamp"))
    target = RefreshedTable(folder / "lone", utc_date("timestamp"))

    def refresh_single_reading_days() -> None:
        change = target.pending(source)
        is_only_reading = F.count("*").over(Window.partitionBy(source.day)) == 1
        target.write(
            change.rows.withColumn("alone", is_only_reading).filter("alone"),
            change.batch,
            change.days,
        )

    source.write(days(spark, d0=[1], d1=[2]), 0)
    refresh_single_reading_days()
    unchanged_files = target.read(["2024-03-01"]).inputFiles()
    source.write(days(spark, d1=[3]), 1)
    source.write(days(spark, d2=[4]), 2)
    refresh_single_reading_days()

    assert powers(target.read()) == [1, 4]
    assert powers(target.read(as_of=0)) == [1, 2]
    assert target.read(["2024-03-01"]).inputFiles() == unchanged_files
    assert target.pending(source) is None
    assert target.superseded() == [f"{target.folder}/batch=0/day=2024-03-02"]


def test_reading_one_partition_lists_files_once(spark, folder, monkeypatch):
    table = Table(folder / "a, b", utc_date("timestamp"))
    for batch in range(4):
        table.write(days(spark, d0=[batch], d1=[9]), batch)
    patterns = []
    original_matching = SharedPath.matching
    monkeypatch.setattr(
        SharedPath,
        "matching",
        lambda path, glob: patterns.append(glob) or original_matching(path, glob),
    )
    assert powers(table.read(["2024-03-01"])) == [0, 1, 2, 3]
    assert patterns == ["batch=*/day=2024-03-01"]


def test_append_skips_replayed_source_offset_after_many_batches(spark, folder):
    table = Table(folder / "t")
    log = RunLog(folder / "log", "dev")
    df = spark.range(1)
    for source, offset in [
        ("rare", 3),
        *(("usual", n) for n in range(10)),
        ("rare", 3),
    ]:
        log.append(table, source, offset, df)
    assert table.read().count() == 11


def test_restore_files_rejects_local_path_on_cluster(spark, folder, monkeypatch):
    monkeypatch.setattr(folders, "_is_local", lambda spark: False)
    archive_df = make_df(spark, "csv_files", [])
    with pytest.raises(ValueError, match="own disk"):
        restore_files(archive_df, folder / "landing")
    restore_files(archive_df, resolve_work_folder(spark) / "landing")


def test_write_rejects_schema_mismatch(spark, folder):
    table = Table(folder / "t")
    table.write(days(spark, d0=[1]), 0)
    with pytest.raises(ValueError, match="holds"):
        table.write(days(spark, d0=[1]).drop("wind_speed"), 1)


def test_pin_keeps_first_written_value(folder):
    assert [(folder / "a" / "b").pin(text) for text in ("é", "other")] == ["é", "é"]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="spark://somewhere", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        resolve_work_folder(SimpleNamespace(conf={}, sparkContext=context))
