"""Tests for landing files: splitting large files, path handling and header pinning."""

from __future__ import annotations

import pytest

from gustline import jobs
from gustline.quality.files import check_headers
from gustline.sources.archive import restore_files
from gustline.sources.landing import read_lines
from gustline.sources.tables import read_table
from tests.comparing import assert_same_rows, run_reference_sql
from tests.tables import (
    HEADER,
    make_timestamp,
    collect_column,
    csv_lines,
    make_df,
    write_tables,
)


@pytest.mark.parametrize(
    "name", ["csv_batch_scan", "csv_batch_profile", "drifted_file_recovery"]
)
def test_carriage_return_at_eof_is_treated_as_data(spark, tmp_path, name):
    files = [
        ("cut.csv", make_timestamp(), f"\ufeff{HEADER}\r\na,b,c,d,\r\n\r\na,b,c,d,\r"),
        ("ended.csv", make_timestamp(), f"{HEADER}\r\na,b,c,d,\r\n"),
        ("blank_end.csv", make_timestamp(), f"{HEADER}\r\na,b,c,d,\r\n \r"),
        ("header_twice.csv", make_timestamp(), f"{HEADER}\r\n{HEADER}\r"),
        ("header_alone.csv", make_timestamp(), "a,b,\r"),
        ("drifted.csv", make_timestamp(), "power_output,note\r\n1,\r\n2,\r"),
    ]
    data_dir = write_tables(tmp_path, csv_files=files)
    assert_same_rows(
        getattr(jobs, name)(spark, data_dir), run_reference_sql(data_dir, name)
    )


def test_large_file_is_read_in_blocks(spark, tmp_path, folder, configure):
    (tmp_path / "big.csv").write_text("\n".join(csv_lines(range(24))))
    configure("spark.sql.files.maxPartitionBytes", 100)
    assert read_lines(folder).select("_block").distinct().count() > 5


def test_restore_writes_only_inside_landing_folder(spark, odd_dir, tmp_path, folder):
    archive = read_table(spark, odd_dir, "csv_files")
    for _ in range(2):
        restore_files(archive, folder / "landing")

    assert [path.name for path in tmp_path.iterdir()] == ["landing"]
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == archive.count()
    content = archive.filter("file_path = '2024-03-01/group_2.csv'").first().content
    assert (
        tmp_path / "landing/2024-03-01/group_2.csv"
    ).read_bytes() == content.encode()


def test_first_header_stays_pinned(spark, folder):
    def get_header_statuses(*files) -> list[str]:
        header_checks = check_headers(
            make_df(spark, "csv_files", files), folder / "pin.json"
        )
        return collect_column(header_checks, "status", "file_path")

    assert get_header_statuses(("a", make_timestamp(), "\n")) == ["empty"]
    assert get_header_statuses(
        ("b", make_timestamp(2), "x,y\n"), ("c", make_timestamp(3), "y,x")
    ) == ["ok", "reordered"]
    assert get_header_statuses(
        ("d", make_timestamp(1), "x,y,y"), ("e", make_timestamp(9), '"x",y')
    ) == ["changed", "ok"]
