"""Orchestrate the daily pipeline, from landed CSV files to the summary tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.feed import DELIVERY_COLUMNS, TURBINES, Feed
from gustline.operators.casting import select_fields_by_name
from gustline.plans import views
from gustline.plans.catalog import register
from gustline.plans.change_feed import append_changes, has_change_feeds
from gustline.plans.publishing import REPORTS, Publication, published_tables
from gustline.plans.recovery import recover
from gustline.plans.target import Target
from gustline.plans.withdrawal import reopen_withdrawn_days, withdraw
from gustline.quality.runs import compute_flow_counts, summarize_stream_batches
from gustline.sources.archive import to_archive_path, restore_landing
from gustline.sources.folders import SharedPath, resolve_work_folder
from gustline.sources.store import Table
from gustline.sources.tables import stream_table
from gustline.streaming.audit import append_alerts, append_audit_trail
from gustline.streaming.cleansing import append_cast_quarantine, append_cleansed
from gustline.streaming.flows import process_new_batches
from gustline.streaming.ingest import append_raw, register_deliveries

# Optional outputs, which a later run can backfill. The audit trail and alerts need a landing folder.
READING_OUTPUTS = ("cast_quarantine", "rule_quarantine", "anomalies", "summary")
OUTPUTS = (*READING_OUTPUTS, "audit_trail", "alerts", "published")
PERIODS = {"day": "daily_summary", "hour": "hourly_summary"}


def run_daily(
    spark: SparkSession,
    source: str | DataFrame | Table,
    root: str,
    target: str = "dev",
    feed: Feed = TURBINES,
    full_refresh: bool = False,
    outputs: Collection[str] = OUTPUTS,
    period: str = "day",
    recovery: bool = False,
    database: str | None = None,
    own_columns: bool = False,
    buckets: int | None = None,
    reread: bool = False,
    changes: bool = False,
    sweep: int = 1,
) -> Target:
    """Ingest new data from `source`, incrementally update the tables of `target`, and stop.

    `source` is a landing folder of CSV files, or a stream or table of records that are already
    stored elsewhere. Each table tracks its own progress, so the next run resumes an interrupted
    one from any point, and a run without new input is a no-op. `full_refresh` reprocesses all
    records into new tables, which is how rule changes take effect. Records are re-ingested from
    the landing folder only with `reread`, and only from the files that are still there.

    `period` selects the daily or hourly summary; the first run after a switch backfills it, and
    both are maintained from then on. Summaries and anomalies are published as plain Parquet. Once
    published, a table is updated by every run, regardless of `outputs`. With `database`, this run
    and later ones register the tables in that catalog database. With `changes`, this run and later
    ones also write a row-level change feed for those tables.

    `recovery` also includes records from rejected files and records that can be repaired. With
    `own_columns`, the raw schema comes from the first delivery instead of the feed, whose fields
    are then resolved by name; no table is created until a file with a header has landed. Each day
    is split into `buckets` buckets, by default sized for the largest day of the first run.

    A landing folder that is unchanged for `sweep` runs is listed only once every `sweep` runs, so
    a file that lands there later may wait until that run. A full refresh lists all folders.
    """
    if unknown := set(outputs) - set(OUTPUTS):
        raise ValueError(f"unknown outputs: {sorted(unknown)}")
    if period not in PERIODS:
        raise ValueError(f"the period is one of {sorted(PERIODS)}")
    is_stored_source = isinstance(source, DataFrame | Table)
    if recovery and is_stored_source:
        raise ValueError("recovery needs the landed files")
    if reread and not full_refresh:
        raise ValueError("only a full refresh can read the landed files again")
    outputs = {*outputs, "audit_trail", "cast_quarantine"} if recovery else {*outputs}
    outputs |= {"published"} if database or changes else set()
    tables = Target(SharedPath(spark, root), target, feed, full_refresh, reread)
    tables.pin_feed()
    sweep = 1 if full_refresh else sweep
    with _log_run(tables):
        if is_stored_source:
            split(source, tables, outputs)
        elif register_deliveries(
            SharedPath(spark, source), tables, own_columns, sweep=sweep
        ):
            _ingest_deliveries(SharedPath(spark, source), tables, outputs)
        else:
            return tables
        if recovery:
            recover(tables)
        refresh(tables, outputs, period, buckets, database, changes)
    return tables


def withdraw_and_refresh(tables: Target, files_df: DataFrame) -> None:
    """Withdraw the given deliveries and remove their rows from all derived and published tables."""
    tables = Target.stored(tables.root, tables.name)
    withdraw(tables, files_df)
    if tables.is_current():
        existing_tables = tables.tables()
        periods = [
            period for period, name in PERIODS.items() if name in existing_tables
        ]
        with _log_run(tables):
            refresh(
                tables,
                [*existing_tables, "summary"] if periods else existing_tables,
                *periods[:1],
            )


@contextmanager
def _log_run(tables: Target) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        tables.log.close("FAILED", str(error))
        raise
    tables.log.close("COMPLETED")


def _ingest_deliveries(
    landing: SharedPath, tables: Target, outputs: Collection[str]
) -> None:
    def ingest() -> None:
        append_raw(landing, tables)
        split(tables.raw, tables, outputs)

    def audit() -> None:
        if {"audit_trail", "alerts"} & set(outputs):
            append_audit_trail(landing, tables)
        if "alerts" in outputs:
            append_alerts(tables)

    run_concurrently(landing.spark, ingest, audit)


def split(
    raw: DataFrame | Table, tables: Target, outputs: Collection[str] = OUTPUTS
) -> None:
    """Route new records from a stream or table to the cleansed table or the cast quarantine."""

    def load_table(table: Table, append_fn: Callable[..., StreamingQuery]) -> None:
        def select_and_append(df: DataFrame, span: int) -> StreamingQuery:
            return append_fn(select_fields_by_name(df, tables.feed), tables, span=span)

        if isinstance(raw, Table):
            process_new_batches(raw, table, select_and_append)
        else:
            append_fn(raw, tables).awaitTermination()

    steps = [partial(load_table, tables.cleansed, append_cleansed)]
    if "cast_quarantine" in outputs:
        steps.append(
            partial(load_table, tables.cast_quarantine, append_cast_quarantine)
        )
    run_concurrently(tables.folder.spark, *steps)


def refresh(
    tables: Target,
    outputs: Collection[str] = OUTPUTS,
    period: str = "day",
    buckets: int | None = None,
    database: str | None = None,
    changes: bool = False,
) -> None:
    """Recompute the turbine-days with new or withdrawn readings and publish the results."""
    spark = tables.folder.spark
    published = published_tables(tables)
    reports = published | ({"anomalies"} & set(outputs))
    if "summary" in outputs:
        reports |= {
            PERIODS[period],
            *(n for n in PERIODS.values() if getattr(tables, n).batches()),
        }

    def validate_and_report() -> None:
        views.refresh_validated(tables)
        run_concurrently(
            spark, *(partial(views.REFRESH_FUNCTIONS[name], tables) for name in reports)
        )

    reopen_withdrawn_days(tables)
    tables.choose_buckets(tables.cleansed, buckets)
    steps = [validate_and_report]
    if "rule_quarantine" in outputs:
        steps.append(partial(views.refresh_rule_quarantine, tables))
    run_concurrently(spark, *steps)
    tables.mark_complete()
    publish(tables, reports if "published" in outputs else published)
    register(tables, database)
    if changes or has_change_feeds(tables):
        run_concurrently(
            spark,
            *(partial(append_changes, tables, n) for n in published_tables(tables)),
        )


def publish(tables: Target, names: Collection[str] = REPORTS) -> None:
    """Publish pending updates to the named tables. All are written before any is released."""
    if not tables.is_current():
        raise ValueError(f"{tables.folder} is not the generation that readers use")
    pending = [
        pub for name in sorted(names) if (pub := Publication(tables, name)).is_due
    ]
    run_concurrently(
        tables.folder.spark, *(publication.write for publication in pending)
    )
    for publication in pending:
        publication.release()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in a thread pool and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def build_delivery_report(
    tables: Target, tables_to_count: Collection[Table] = ()
) -> DataFrame:
    """Return each delivery's `status` and its row count in each of `tables_to_count`.

    The raw and cleansed tables are counted by default. The status is `ingested`, `refused`,
    `empty` (no records) or `lost`.
    """
    stored_status = F.col("status")
    status = (
        F.when(stored_status == "lost", stored_status)
        .when(F.col("records") == 0, "empty")
        .when(stored_status == "ok", "ingested")
        .otherwise("refused")
    )
    report_df = tables.deliveries.read().select(
        *DELIVERY_COLUMNS, status.alias("status")
    )
    for table in tables_to_count or (tables.raw, tables.cleansed):
        counts_df = (
            table.read()
            .groupBy(*DELIVERY_COLUMNS)
            .agg(F.count("*").alias(f"{table.name}_rows"))
        )
        report_df = report_df.join(counts_df, list(DELIVERY_COLUMNS), "left")
    return report_df.fillna(0)


def daily_run_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived files, run the daily pipeline, and return the stored daily summary."""
    return _run_on_archive(
        spark, data_dir, output, outputs=READING_OUTPUTS
    ).daily_summary.read()


def recovery_run_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the archive's daily summary, including schema-drifted files and repairable records."""
    tables = _run_on_archive(
        spark, data_dir, output, outputs=["summary"], recovery=True
    )
    return tables.daily_summary.read()


def arrival_audit_trail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the outcome of every line of the archived files, including rejected and empty ones."""
    audit_df = _run_on_archive(
        spark, data_dir, output, outputs=["audit_trail"]
    ).audit_trail.read()
    path = to_archive_path("_source_file").alias("file_path")
    return audit_df.select(path, "line_no", "line_text", "outcome")


def daily_run_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return archived files that are empty, rejected, or have the same error in over 5% of rows."""
    alerts_df = _run_on_archive(
        spark, data_dir, output, outputs=["alerts"]
    ).alerts.read()
    path = to_archive_path("_source_file").alias("file_path")
    return alerts_df.select(path, "reason", "total_rows", "affected_rows")


def _run_on_archive(
    spark: SparkSession, data_dir: str, output: str | None, **options
) -> Target:
    root = resolve_work_folder(spark, output)
    return run_daily(spark, str(restore_landing(root, data_dir)), str(root), **options)


def daily_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on `raw_readings` and return each table's logged input and output counts."""
    raw_df = stream_table(spark, data_dir, "raw_readings")
    events_df = run_daily(spark, raw_df, str(resolve_work_folder(spark))).log.read()
    return compute_flow_counts(events_df).select(
        "flow_name", "input_rows", "output_rows"
    )


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `split` on `raw_readings` and return row counts and timings per non-empty micro-batch."""
    tables = Target(resolve_work_folder(spark))
    with _log_run(tables):
        split(stream_table(spark, data_dir, "raw_readings"), tables)
    return (
        summarize_stream_batches(tables.log.read())
        .filter("input_rows > 0")
        .drop("target", "run_id")
    )
