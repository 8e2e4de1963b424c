"""Command-line interface for daily runs, file withdrawals, verification and named jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from gustline import jobs
from gustline.feed import DELIVERY_COLUMNS, TURBINES
from gustline.plans.daily_run import (
    PERIODS,
    build_delivery_report,
    run_daily,
    withdraw_and_refresh,
)
from gustline.plans.sites import run_sites
from gustline.plans.target import Target
from gustline.plans.verifying import repair_published, verify_published
from gustline.quality.overwrites import accept_corrections, compare_overwrites
from gustline.session import build_session, local_session
from gustline.sources.folders import SharedPath, materialize

_RUN_OPTIONS = "full_refresh reread period recovery buckets changes sweep target database own_columns".split()


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gustline").setLevel(logging.INFO)

    if args.command == "jobs":
        for name in jobs.__all__:
            print(f"{name:30}{inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")
    elif args.command in ("run", "run-sites"):
        run_kwargs = {
            name: getattr(args, name) for name in _RUN_OPTIONS if name in args
        }
        feed = replace(TURBINES, bounds_first=args.bounds_first)
        run = run_daily if args.command == "run" else run_sites
        run(_session(args), args.landing, args.root, feed=feed, **run_kwargs)
    elif args.command in ("withdraw", "deliveries", "overwrites", "verify"):
        spark = _session(args)
        target = Target.stored(SharedPath(spark, args.root), args.target)
        if args.command == "withdraw":
            file_rows = [(name, args.delivery) for name in args.files]
            files = spark.createDataFrame(
                file_rows, "_source_file string, _delivery bigint"
            )
            withdraw_and_refresh(target, files)
        elif args.command == "overwrites":
            _show_overwrites(target, args.rows, args.accept_corrections)
        elif args.command == "verify":
            _verify(target, args.mend)
        else:
            build_delivery_report(target).orderBy(
                *DELIVERY_COLUMNS, ascending=False
            ).show(args.rows, False)
    else:
        job = getattr(jobs, args.name)
        job_params = inspect.signature(job).parameters
        if args.output and "output" not in job_params:
            parser.error(
                f"{args.name} keeps no tables between runs; use --save for its result"
            )
        job_kwargs = {"output": args.output} if args.output else {}
        if args.buckets is not None:
            if not args.output or "buckets" not in job_params:
                parser.error(
                    "--buckets is for a job that keeps its days in an --output"
                )
            job_kwargs["buckets"] = args.buckets
        result = job(_session(args), args.data, **job_kwargs)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(truncate=40)


def _show_overwrites(target: Target, num_rows: int, accept: bool) -> None:
    overwrites = compare_overwrites(target).filter("kind != 'new_data'")
    overwrites.orderBy(*DELIVERY_COLUMNS, ascending=False).show(num_rows, False)
    if accept:
        print("Deliveries withdrawn:", accept_corrections(target).count())


def _verify(target: Target, repair: bool) -> None:
    mismatches = materialize(verify_published(target).filter("status != 'current'"))
    if mismatches.isEmpty():
        print("The published tables are current.")
        return
    mismatches.orderBy("table_name", "cell").show(50, False)
    if not repair:
        raise SystemExit(
            "The published tables differ from the stored ones; use --mend."
        )
    print("Mended:", ", ".join(repair_published(target)))


def _session(args: argparse.Namespace) -> SparkSession:
    active_session = SparkSession.getActiveSession()
    return active_session or (
        local_session(args.cores) if args.cores else build_session()
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gustline", description="Wind-turbine telemetry on Spark"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this many cores of this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run = subparsers.add_parser(
        "run", help="take in new CSV files and bring all tables up to date"
    )
    run.add_argument(
        "--database", help="enter the tables in this database of Spark's catalog"
    )
    run.add_argument(
        "--own-columns", action="store_true", help="pin the first file's columns"
    )
    sites = subparsers.add_parser(
        "run-sites", help="do a run for each folder of the landing folder"
    )
    for add_argument in (run.add_argument, sites.add_argument):
        add_argument(
            "--landing", required=True, help="folder in which the CSV files arrive"
        )
        add_argument(
            "--full-refresh", action="store_true", help="build all derived tables anew"
        )
        add_argument(
            "--reread",
            action="store_true",
            help="in a full refresh, read the landed files again",
        )
        add_argument(
            "--bounds-first", action="store_true", help="enforce bounds before scoring"
        )
        add_argument("--period", choices=PERIODS, default="day", help="of the summary")
        add_argument(
            "--recovery", action="store_true", help="count drifted and repaired records"
        )
        add_argument(
            "--buckets", type=int, help="parts of a day that are rewritten on their own"
        )
        add_argument(
            "--changes",
            action="store_true",
            help="from now on, list each run's changed rows",
        )
        add_argument(
            "--sweep",
            type=int,
            default=1,
            help="list quiet landing folders once in so many runs",
        )

    withdraw = subparsers.add_parser(
        "withdraw", help="take files out of the published tables"
    )
    withdraw.add_argument("files", nargs="+", help="paths below the landing folder")
    withdraw.add_argument(
        "--delivery", type=int, help="only this one of a path's files, from 1"
    )
    deliveries = subparsers.add_parser(
        "deliveries", help="show what became of the files that landed"
    )
    overwrites = subparsers.add_parser(
        "overwrites", help="show files that restate the one they replaced"
    )
    overwrites.add_argument(
        "--accept-corrections", action="store_true", help="withdraw what they mend"
    )
    for subparser in (deliveries, overwrites):
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many, the last paths first"
        )
    verify = subparsers.add_parser(
        "verify", help="check the published tables against the stored"
    )
    verify.add_argument(
        "--mend", action="store_true", help="publish what differs again"
    )
    for subparser in (run, sites, withdraw, deliveries, overwrites, verify):
        subparser.add_argument(
            "--root", required=True, help="folder with the tables of all targets"
        )
    for subparser in (run, withdraw, deliveries, overwrites, verify):
        subparser.add_argument(
            "--target", default="dev", help="which copy of them (default: dev)"
        )

    job = subparsers.add_parser("job", help="run one job on a folder of input tables")
    job.add_argument(
        "name", choices=jobs.__all__, metavar="name", help="see the command `jobs`"
    )
    job.add_argument("--data", required=True, help="folder of <table>.parquet")
    job.add_argument(
        "--output", help="folder in which the job keeps its tables between runs"
    )
    job.add_argument(
        "--buckets", type=int, help="parts of a day that are rewritten on their own"
    )
    job.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )

    subparsers.add_parser("jobs", help="list the jobs")
    return parser
