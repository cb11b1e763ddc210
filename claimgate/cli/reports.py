"""Read-only reporting commands."""

from __future__ import annotations

import inspect
import json
from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from claimgate.cli.options import (
    LIVE_TABLES,
    OUTPUT_OPTIONS,
    Command,
    output_result,
    moment,
)
from claimgate.plans import discover_jobs
from claimgate.plans.dead_letters.reports import peek
from claimgate.plans.progress.throughput import summarize_progress
from claimgate.plans.table import health
from claimgate.sources import schemas
from claimgate.sources.addresses import open_dead_letters, open_table
from claimgate.sources.progress_log import read_progress_lines
from claimgate.storage import Location


def report(spark: SparkSession, args: Namespace) -> None:
    """Print or export the health report for the claims table."""
    table = open_table(spark, args.table)
    claims_df = table.read()
    commits_df = (
        spark.read.schema(schemas.COMMITS).parquet(args.commits)
        if args.commits
        else table.commits()
    )
    if args.output:
        return output_result(health.report_health(claims_df, commits_df), args)
    sections = {
        "Rows and distinct events": health.count_rows(claims_df),
        "Events and amounts per status": health.sum_by_status(claims_df),
        "Seconds from event to table": health.estimate_latency(claims_df),
        "Commits": health.count_commits(spark, commits_df),
    }
    for title, section_df in sections.items():
        print(title)
        section_df.show(args.rows, truncate=False)


def throughput(spark: SparkSession, args: Namespace) -> None:
    """Summarize throughput from streaming progress logs."""
    output_result(
        summarize_progress(read_progress_lines(spark, args.logs), args.strict), args
    )


def peek_at_letters(spark: SparkSession, args: Namespace) -> None:
    """Print the first records in the dead-letter queue."""
    dlq_df = peek(open_dead_letters(spark, args.dead_letters).read(), args.count)
    dlq_df.show(args.count, truncate=False, vertical=True)


def show_live_table(spark: SparkSession, args: Namespace) -> None:
    """Print or export the current state of a live table."""
    output_result(
        LIVE_TABLES[args.live_table](Location(spark, args.folder)).read(), args
    )


def _get_job_defaults(job: Callable) -> dict[str, object]:
    """Return the defaults of the job parameters that can be set from the command line."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: value
        for name, value in defaults.items()
        if isinstance(value, int | float | str | datetime | tuple)
    }


def _parse_setting(default: object, text: str) -> object:
    if isinstance(default, datetime):
        return moment(text)
    return text if isinstance(default, str) else json.loads(text)


def list_jobs(spark: SparkSession, args: Namespace) -> None:
    """List the jobs and reports that can run on a data extract, with their settings."""
    for name, job in sorted(discover_jobs().items()):
        settings = "".join(
            f" [{key}={value}]"
            for key, value in _get_job_defaults(job).items()
            if key != "clock"
        )
        print(f"{name:<30}{job.__doc__.splitlines()[0]}{settings}")


def run_job(spark: SparkSession, args: Namespace) -> None:
    """Run a job or report on a data extract without modifying the extract."""
    job = discover_jobs().get(args.job)
    if job is None:
        raise SystemExit(f"there is no job called {args.job}")
    defaults = _get_job_defaults(job)
    settings = {"clock": args.clock or datetime.now(UTC)} if "clock" in defaults else {}
    for name, text in args.set:
        if name not in defaults:
            raise SystemExit(f"{args.job} has no setting called {name}")
        settings[name] = _parse_setting(defaults[name], text)
    output_result(job(spark, args.data, **settings), args)


COMMANDS = (
    Command("report", report, ("--table", "--commits", *OUTPUT_OPTIONS)),
    Command("throughput", throughput, ("--logs", "--strict", *OUTPUT_OPTIONS)),
    Command("peek", peek_at_letters, ("--dead-letters", "--count")),
    Command("show", show_live_table, ("live_table", "--folder", *OUTPUT_OPTIONS)),
    Command("jobs", list_jobs),
    Command("run", run_job, ("job", "--data", "--clock", "--set", *OUTPUT_OPTIONS)),
)
