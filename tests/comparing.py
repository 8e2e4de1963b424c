"""Helpers for comparing a job's result with its reference SQL definition."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gustline.definitions import get_sql_definition
from gustline.sources.tables import SCHEMAS

TOLERANCE = 1e-9


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str | Path, job: str) -> pa.Table:
    return run_sql(data_dir, get_sql_definition(job))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = TOLERANCE,
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats match within `tolerance`."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            values = [
                column.fill_null(0).to_numpy() for column in (actual_col, expected_col)
            ]
            matches = np.isclose(
                *values, rtol=tolerance, atol=tolerance, equal_nan=True
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        matches = (
            matches & pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        )
        if not matches.all():
            first_mismatch = [int(np.argmin(matches))]
            raise AssertionError(
                f"{(~matches).sum()} rows differ in {name}, first: "
                f"{actual.take(first_mismatch).to_pylist()} instead of {expected.take(first_mismatch).to_pylist()}"
            )


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors cannot change the row order."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    utc_timestamp = pa.timestamp("us", "UTC")
    types = [
        utc_timestamp if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
