"""Ingest CSV files from the landing zone into the raw table as string columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from gustline.feed import DELIVERY_COLUMNS, Rule
from gustline.plans.target import Target
from gustline.sources import landing as csv
from gustline.sources.archive import to_archive_path, restore_landing
from gustline.sources.arrivals import (
    MAX_FILES_PER_BATCH,
    Deliveries,
    read_first_header,
    record_arrivals,
)
from gustline.sources.folders import SharedPath, resolve_work_folder
from gustline.sources.store import Table
from gustline.streaming.flows import process_new_batches, start_flow

HEADER_RULE = Rule("pinned_header", "status = 'ok'", "header")
ORIGIN = "arrivals"
VERDICT_SCHEMA = (
    "_source_file string, _delivery bigint, header array<string>, status string, "
    "missing_columns string, extra_columns string, records bigint"
)
_LINEAGE_SCHEMA = "_ingested_at timestamp, _source_file string, _delivery bigint"


def register_deliveries(
    landing: SharedPath,
    target: Target,
    own_columns: bool = False,
    max_files: int = MAX_FILES_PER_BATCH,
    sweep: int = 1,
) -> bool:
    """Register new deliveries in `landing` and return whether the target's columns are known.

    The first run pins the columns to the feed's fields or, with `own_columns`, to the header of
    the earliest delivery. In that case they are unknown until a file with a header has landed.
    """
    record_arrivals(landing, target.arrivals, max_files, sweep)
    if target.pinned_header() is None:
        header = (
            read_first_header(landing, target.arrivals)
            if own_columns
            else target.feed.names
        )
        if header is None:
            return False
        target.pin_header(header)
    return True


def append_raw(landing: SharedPath, target: Target) -> None:
    """Append records from the registered deliveries to the raw table, with lineage columns.

    A file whose header differs from the pinned header is rejected rather than loaded into the
    wrong columns. The `deliveries` table records the status of every delivery, including empty
    and missing files, and the run log counts those that were not loaded.
    """
    pinned_header = target.pinned_header()
    log = target.log
    columns, lineage_schema, status_schema = sanitize_column_names(pinned_header), *map(
        StructType.fromDDL, (_LINEAGE_SCHEMA, VERDICT_SCHEMA)
    )
    target.deliveries.create(status_schema)
    target.raw.create(
        StructType([*(StructField(n, StringType()) for n in columns), *lineage_schema])
    )

    def process_batch(files: Deliveries, position: int) -> None:
        validated_df = files.judge(pinned_header).persist()
        try:
            lines = csv.join_file_stats(
                files.content, validated_df.filter(HEADER_RULE.holds), *DELIVERY_COLUMNS
            )
            lines = csv.drop_blank_lines(lines).filter("_position != _header_position")
            timestamped_lines = lines.withColumn("_ingested_at", F.current_timestamp())
            records = csv.split_records(
                timestamped_lines, columns, *lineage_schema.names
            )
            # Write records first, so a crash cannot leave a status for rows that were never loaded.
            log.append(
                target.raw, ORIGIN, position, records, confirm=files.confirm_unchanged
            )
            status_df = validated_df.select(*status_schema.names)
            rules = [HEADER_RULE]
            log.append(
                target.deliveries,
                ORIGIN,
                position,
                status_df,
                rules=rules,
                enforce=False,
            )
        finally:
            validated_df.unpersist()

    stream_deliveries(landing, target, target.raw, process_batch)


def stream_deliveries(
    landing: SharedPath,
    target: Target,
    table: Table,
    process_batch: Callable[[Deliveries, int], None],
) -> None:
    """Stream the deliveries pending for `table` to `process_batch`, one ledger batch at a time."""

    def process_ledger_batch(ledger_df: DataFrame, position: int) -> None:
        if (files := Deliveries(ledger_df, landing)).count:
            process_batch(files, position)

    def start_query(stream: DataFrame, span: int) -> StreamingQuery:
        return start_flow(stream, table, target.log, process_ledger_batch, span=span)

    process_new_batches(target.arrivals, table, start_query, most_bytes=1)


def sanitize_column_names(header: Sequence[str]) -> list[str]:
    """Return the column names to store for a CSV header.

    A name that is empty, duplicated or could clash with a lineage column becomes
    `_column_<number>`.
    """
    columns, seen_names = [], {""}
    for ordinal, name in enumerate(header, 1):
        is_valid = name.casefold() not in seen_names and not name.startswith("_")
        columns.append(name if is_valid else f"_column_{ordinal}")
        seen_names.add(name.casefold())
    return columns


def raw_landing_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore and ingest the archived files, and return the raw records with their source files."""
    raw = (
        _ingest_archive(spark, data_dir, output)
        .raw.read()
        .drop("_ingested_at", "_delivery")
    )
    return raw.withColumn("_source_file", to_archive_path("_source_file"))


def refused_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore and ingest the archived files, and return the empty or rejected ones with reasons."""
    deliveries = _ingest_archive(spark, data_dir, output).deliveries.read()
    return deliveries.filter("status != 'ok'").select(
        to_archive_path("_source_file").alias("file_path"),
        "status",
        "missing_columns",
        "extra_columns",
    )


def _ingest_archive(spark: SparkSession, data_dir: str, output: str | None) -> Target:
    root = resolve_work_folder(spark, output)
    target = Target(root)
    landing = restore_landing(root, data_dir)
    register_deliveries(landing, target)
    append_raw(landing, target)
    return target
