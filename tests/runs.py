"""Helpers for inspecting the output of daily runs."""

from __future__ import annotations

import json
from pathlib import Path

from gustline.plans.target import Target
from tests.comparing import assert_same_rows

DERIVED_TABLES = ["validated", "rule_quarantine", "anomalies", "daily_summary"]
TABLES = [
    "raw",
    "audit_trail",
    "alerts",
    "cleansed",
    "cast_quarantine",
    *DERIVED_TABLES,
]
# Five normal power values and one outlier more than two standard deviations from the mean.
SPIKE = [1, 1, 1, 1, 1, 7]


def assert_same_tables(
    left: Target, right: Target, table_names: list[str] = TABLES
) -> None:
    for name in table_names:
        assert_same_rows(
            *(getattr(t, name).read().drop("_ingested_at") for t in (left, right))
        )


def with_turbine_id(turbine_id: int, lines: list[str]) -> list[str]:
    return [line.replace(",1,", f",{turbine_id},", 1) for line in lines]


def get_file_mtimes(target: Target) -> dict[Path, int]:
    home_dir = Path(str(target.home))
    paths = [
        *Path(str(target.folder)).glob("*/batch=*/**/*"),
        *home_dir.glob("published/**/*"),
    ]
    return {path: path.stat().st_mtime_ns for path in paths}


def get_last_run_details(target: Target) -> dict[str, dict]:
    """Return the details logged for each table written by the target's current run."""
    run_filter = f"run_id = {target.log.run_id} AND event_type = 'flow_progress'"
    events = target.log.read().filter(run_filter).collect()
    return {event.flow_name: json.loads(event.details) for event in events}
