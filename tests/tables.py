"""Helpers for building small, synthetic input tables from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gustline.sources.tables import SCHEMAS

HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"
NAN, INF = float("nan"), float("inf")

_TYPES = {
    "timestamp": pa.timestamp("us", "UTC"),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}


def make_timestamp(day: float = 0, **offset: float) -> datetime:
    """Return a timestamp at the given offset from 1 March 2024, 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(days=day, **offset)


def make_reading(
    time, power=2.4, turbine=1, speed=8.5, direction=120, ingested=None, file="a.csv"
):
    """Build a `typed_readings` row."""
    return (
        time,
        turbine,
        speed,
        direction,
        power,
        ingested or make_timestamp(1, hours=10),
        file,
    )


def hourly(powers: Iterable[float], day: int = 0, **fields) -> list[tuple]:
    return [
        make_reading(make_timestamp(day, hours=hour), power, **fields)
        for hour, power in enumerate(powers)
    ]


def record(
    time="2024-03-01 00:00:00", turbine="1", speed="8.5", direction="120", power="2.4"
):
    """Build a `raw_readings` row."""
    return (
        time,
        turbine,
        speed,
        direction,
        power,
        make_timestamp(1, hours=10),
        "a.csv",
    )


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    types = {**_TYPES, "timestamp": pa.timestamp("us")} if name == "events" else _TYPES
    schema = pa.schema((column, types[sql_type]) for column, sql_type in columns)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def add_file(data_dir: Path, name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a table directory as a new Parquet part file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a temporary file, then rename it so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(name, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(path)


def write_landing_csv(
    landing_dir: Path, name: str, lines: Iterable[str], header: str = HEADER
) -> None:
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")


def csv_lines(powers: Iterable[float], day: int = 1, first_hour: int = 0) -> list[str]:
    """Build hourly CSV records for turbine 1 on the given day of March 2024."""
    return [
        f"2024-03-{day:02} {hour:02}:00:00,1,8.5,120,{power}"
        for hour, power in enumerate(powers, first_hour)
    ]


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in collect_rows(df, *order_by)]
