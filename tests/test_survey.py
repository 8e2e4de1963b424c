"""Tests that the landing file validation scan also numbers lines, regardless of input splits."""

from __future__ import annotations

import pytest

from gustline.sources import landing as csv
from tests.tables import HEADER, collect_column, csv_lines

LINES = [
    "",
    " " * 150,
    HEADER,
    *csv_lines([1] * 6),
    "",
    *csv_lines([-1] * 6, first_hour=6),
]


@pytest.fixture
def cut_file(landing, configure, monkeypatch) -> None:
    """Write a multi-split file with a blank first split and disable the extra line-number scan."""
    configure("spark.sql.files.maxPartitionBytes", 100)
    monkeypatch.delattr(csv, "with_line_numbers")
    landing.mkdir()
    (landing / "cut.csv").write_bytes("\r\n".join(LINES).encode())


def test_alerts_do_not_rescan_for_line_numbers(run, cut_file):
    (alert,) = run(outputs=["alerts"]).alerts.read().collect()
    assert (alert.reason, alert.total_rows, alert.affected_rows) == (
        "out_of_bounds",
        12,
        6,
    )


def test_recovery_does_not_rescan_for_line_numbers(run, landing, cut_file):
    (landing / "drifted.csv").write_text(
        "\n".join([HEADER.upper(), *csv_lines([1] * 9, day=2)])
    )
    assert run(outputs=(), recovery=True).cleansed.read().count() == 12 + 9


def test_audit_trail_numbers_lines_across_splits(run, cut_file):
    audit_df = run(outputs=["audit_trail"]).audit_trail.read()
    assert collect_column(audit_df, "line_no", "line_no") == list(
        range(1, len(LINES) + 1)
    )
    assert collect_column(audit_df, "line_text", "line_no") == LINES
    assert collect_column(audit_df, "outcome", "line_no")[:4] == [
        "blank",
        "blank",
        "header",
        "cleansed",
    ]
