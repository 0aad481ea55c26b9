"""Run one job over a data folder and write its result as Parquet, or a scheduled job or stream on tables and topics of your own.

    python -m tickwise JOB DATA_FOLDER OUTPUT [--master local[8]] [--checkpoint-dir DIR]
    python -m tickwise daily-job METRICS_TABLE SUMMARY_TABLE [--run-date 2025-06-15]
    python -m tickwise health-check [--metrics-table NAME] [--summary-table NAME] [--as-of 2025-06-15T12:00:00]
    python -m tickwise stream {windows,metrics-table,rolling} --servers HOST:PORT --checkpoint DIR [--table PATH]

JOB is any job name of ``tickwise.plans`` (for example ``window_metrics_1m``,
``daily_summary_job`` or ``window_metrics_stream``); ``python -m tickwise
--list`` prints them. Jobs that write tables or drain streams keep their
working output under the checkpoint folder (``spark.checkpoint.dir`` or
``--checkpoint-dir``), which must be shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from tickwise.operators.daily import EmptyExtract
from tickwise.operators.health import HealthCheckFailed
from tickwise.plans import (health_jobs, market_jobs, metrics_jobs, stream_jobs, summary_jobs, tick_jobs,
                            topic_jobs)
from tickwise.session import build_session
from tickwise.sources.tables import read_metrics_table
from tickwise.streaming import apps

JOB_MODULES = (tick_jobs, metrics_jobs, summary_jobs, health_jobs, topic_jobs, stream_jobs,
               market_jobs)


def jobs() -> dict[str, Callable]:
    """Every public job: functions of (spark, folder) defined in the plan modules."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def _session(name: str, args: argparse.Namespace):
    spark = build_session(f"tickwise-{name}", args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    return spark


def _utc(text: str) -> dt.datetime:
    """A time as given, or in UTC if it names no zone."""
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def daily_job(args: argparse.Namespace) -> int:
    """Summarise the day before the run date into a summary table; an empty day fails."""
    spark = _session("daily-job", args)
    try:
        summary_jobs.run_daily_job(spark, read_metrics_table(spark, args.metrics), args.summary, args.run_date)
    except EmptyExtract as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def health_check(args: argparse.Namespace) -> int:
    """Check the stored tables of the catalog and print the report; a failed check fails."""
    spark = _session("health-check", args)
    metrics = spark.table(args.metrics_table) if spark.catalog.tableExists(args.metrics_table) else None
    try:
        report, code = health_jobs.run_health_check(spark, metrics, args.as_of, args.summary_table, args.metrics_table), 0
    except HealthCheckFailed as failure:
        report, code = failure.report, 1
    for row in report.collect():
        print(*row, sep="\t")
    return code


def stream(args: argparse.Namespace) -> int:
    """Run a streaming application on Kafka topics until it is stopped."""
    spark = _session(f"stream-{args.app}", args)
    if args.app == "windows":
        query = apps.start_window_app(spark, args.servers, args.checkpoint)
    else:
        start = apps.start_metrics_table_app if args.app == "metrics-table" else apps.start_rolling_app
        query = start(spark, args.servers, args.table, args.checkpoint)
    query.awaitTermination()
    return 0


def commands() -> argparse.ArgumentParser:
    """Parser of the jobs that take tables, times and topics from the caller."""
    parser = argparse.ArgumentParser(prog="tickwise")
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--master")
    shared.add_argument("--checkpoint-dir")
    found = parser.add_subparsers(required=True)
    daily = found.add_parser("daily-job", parents=[shared], help=daily_job.__doc__)
    daily.add_argument("metrics")
    daily.add_argument("summary")
    daily.add_argument("--run-date", type=dt.date.fromisoformat, help="default: today in UTC")
    daily.set_defaults(run=daily_job)
    health = found.add_parser("health-check", parents=[shared], help=health_check.__doc__)
    health.add_argument("--metrics-table", default=health_jobs.METRICS_TABLE_NAME)
    health.add_argument("--summary-table", default=health_jobs.SUMMARY_TABLE_NAME)
    health.add_argument("--as-of", type=_utc, help="default: now")
    health.set_defaults(run=health_check)
    streams = found.add_parser("stream", parents=[shared], help=stream.__doc__)
    streams.add_argument("app", choices=["windows", "metrics-table", "rolling"])
    streams.add_argument("--servers", required=True)
    streams.add_argument("--checkpoint", required=True)
    streams.add_argument("--table", help="where the metrics table or the rolling table lies")
    streams.set_defaults(run=stream)
    return parser


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result."""
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in ("daily-job", "health-check", "stream"):
        parser = commands()
        args = parser.parse_args(argv)
        if getattr(args, "app", "windows") != "windows" and not args.table:
            parser.error("this stream writes a table: give --table")
        return args.run(args)
    parser = argparse.ArgumentParser(prog="tickwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.folder and args.output) or args.job not in available:
        parser.error("give a known JOB, a DATA_FOLDER and an OUTPUT (see --list)")
    spark = _session(args.job, args)
    available[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    if args.job == "health_check_job" and spark.read.parquet(args.output).filter("status = 'fail'").count():
        print("a health check failed; see the report", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
