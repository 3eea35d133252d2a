"""Command-line interface for schedulers. Exits with code 1 if any table fails."""

import argparse
import json
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from changeloom.jobs.apply import USE_CHECKPOINT, LoadOptions
from changeloom.jobs.checkpoints import CHECKPOINT_TTL
from changeloom.jobs.load import load_tables, sync_and_load
from changeloom.jobs.results import RunReport
from changeloom.jobs.sync import sync_tables
from changeloom.plans.business import NOW_SETTING, STATE_DIR_SETTING
from changeloom.plans.catalog import all_plans
from changeloom.session import build_session
from changeloom.sources.lakehouse import Lakehouse, utc_now
from changeloom.streaming.runner import TEN_MINUTES
from changeloom.streaming.service import MultiTableStream
from changeloom.tables import DEFAULT_SCHEMA, split_names


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in all_plans().items():
            print(f"{name}: {plan.__doc__.splitlines()[0]}")
        return 0
    return args.run(spark or build_session(), args)


def _sync(spark: SparkSession, args: argparse.Namespace) -> int:
    lake, tables = _open(spark, args)
    return _print_reports(sync_tables(lake, tables, args.schema, args.mode))


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    lake, tables = _open(spark, args)
    return _print_reports(load_tables(lake, tables, _options(args)))


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> int:
    lake, tables = _open(spark, args)
    exit_code = _print_reports(*sync_and_load(lake, tables, args.mode, _options(args)))
    lake.run_log.pack()
    return exit_code


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    lake, tables = _open(spark, args)
    exit_codes = {0}
    job = MultiTableStream(
        lake,
        tables,
        _options(args),
        on_batch=lambda report: exit_codes.add(_print_reports(report)),
    )
    job.start(
        job.landing_stream(tables), None if args.once else args.interval
    ).awaitTermination()
    return max(exit_codes)


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.state:
        spark.conf.set(STATE_DIR_SETTING, args.state)
    spark.conf.set(NOW_SETTING, (args.now or utc_now()).isoformat())
    result_df = all_plans()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)
    return 0


def _open(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Lakehouse, Sequence[str]]:
    lake = Lakehouse(
        spark, args.data, args.state, (lambda: args.now) if args.now else utc_now
    )
    return lake, args.tables or lake.configured_tables(args.groups)


def _options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        schema=args.schema,
        bypass_key=args.bypass_key,
        checkpoint_lifetime=timedelta(hours=args.checkpoint_hours) or None,
        strict_types=args.strict_types,
        ignore_stale=args.ignore_stale,
        max_workers=args.workers,
    )


def _print_reports(*reports: RunReport) -> int:
    """Print one JSON line per table and return the exit code."""
    for report in reports:
        for result in report:
            print(json.dumps(result.as_dict()), flush=True)
    return int(any(report.failed_tables for report in reports))


def _build_parser() -> argparse.ArgumentParser:
    data_args = argparse.ArgumentParser(add_help=False)
    data_args.add_argument(
        "--data", required=True, help="folder of landing logs; only read"
    )
    data_args.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="UTC time to run as of (default: the clock)",
    )

    job_args = argparse.ArgumentParser(add_help=False, parents=[data_args])
    job_args.add_argument(
        "--state",
        required=True,
        help="folder for targets, control rows and the run log",
    )
    job_args.add_argument(
        "--schema", default=DEFAULT_SCHEMA, help="target schema (default: %(default)s)"
    )
    table_selection = job_args.add_mutually_exclusive_group()
    table_selection.add_argument(
        "--groups", help="comma-separated table groups (default: all)"
    )
    table_selection.add_argument(
        "--tables", type=split_names, help="comma-separated tables"
    )

    sync_args = argparse.ArgumentParser(add_help=False)
    sync_args.add_argument(
        "--mode",
        default="",
        help="DEFAULT (last five days), FULL or TEST (latest load date)",
    )

    merge_args = argparse.ArgumentParser(add_help=False)
    merge_args.add_argument(
        "--strict-types",
        action="store_true",
        help="fail a table on a value that does not fit",
    )
    merge_args.add_argument(
        "--workers",
        type=int,
        default=LoadOptions.max_workers,
        help="tables to load at once",
    )
    merge_args.add_argument(
        "--checkpoint-hours",
        type=float,
        default=CHECKPOINT_TTL / timedelta(hours=1),
        help="reload everything after this long without a success; 0 for never (default: %(default)s)",
    )

    resume_args = argparse.ArgumentParser(add_help=False)
    resume_args.add_argument(
        "--bypass-key",
        type=int,
        default=USE_CHECKPOINT,
        help="start above this landing key",
    )
    resume_args.add_argument(
        "--ignore-stale",
        action="store_true",
        help="drop changes older than consumed ones",
    )

    parser = argparse.ArgumentParser(
        prog="changeloom", description="Load change logs into typed tables."
    )
    add = parser.add_subparsers(dest="command", required=True).add_parser
    add(
        "sync", parents=[job_args, sync_args], help="register new columns"
    ).set_defaults(run=_sync)
    add(
        "load",
        parents=[job_args, merge_args, resume_args],
        help="apply pending changes",
    ).set_defaults(run=_load)
    add(
        "daily",
        parents=[job_args, sync_args, merge_args, resume_args],
        help="sync, load, pack the log",
    ).set_defaults(run=_run_daily)

    stream_parser = add(
        "stream", parents=[job_args, merge_args], help="apply changes as they land"
    )
    stream_parser.add_argument(
        "--interval",
        default=TEN_MINUTES,
        help="time between batches (default: %(default)s)",
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop when caught up"
    )
    stream_parser.set_defaults(
        run=_run_stream, bypass_key=USE_CHECKPOINT, ignore_stale=False
    )

    plan_parser = add(
        "plan", parents=[data_args], help="run a ready-made job or report"
    )
    plan_parser.add_argument("name", choices=all_plans(), metavar="NAME")
    plan_parser.add_argument(
        "--state", help="state folder to work in (default: a new one)"
    )
    plan_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    plan_parser.add_argument("--rows", type=int, default=20, help="rows to show")
    plan_parser.set_defaults(run=_run_plan)
    add("plans", help="list the ready-made jobs and reports")
    return parser
