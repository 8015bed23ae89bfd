"""Command-line interface. See ``python -m feedwarden --help``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args

from pyspark.sql import SparkSession

from feedwarden.plans.daily import get_failed_feeds, run_daily
from feedwarden.plans.refresh import run_refresh
from feedwarden.queries import get_all_queries
from feedwarden.session import build_session
from feedwarden.sources.warehouse import Warehouse
from feedwarden.streaming import jobs
from feedwarden.streaming.source import read_page_stream

STREAMS = {
    "repo_events": jobs.RepoEvents,
    "repo_activity": jobs.RepoActivity,
    "cve_details": jobs.CveDetails,
    "package_history": jobs.PackageHistory,
    "critical_alerts": jobs.CriticalAlerts,
}

_OPTION_PARSERS = {
    datetime: datetime.fromisoformat,
    bool: json.loads,
    Sequence[str]: lambda text: text.split(","),
}
_AS_OF_HELP = "the time that counts as now, in ISO-8601; UTC unless it has an offset"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedwarden", description="Supply-chain security analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    for name, job, summary in (
        ("daily", run_daily, "daily job"),
        ("refresh", run_refresh, "short refresh"),
    ):
        job_parser = subparsers.add_parser(name, help=f"run the {summary}")
        job_parser.add_argument(
            "--input",
            required=True,
            help="folder with api_responses and any bronze tables",
        )
        job_parser.add_argument(
            "--output", required=True, help="folder of the tables to keep"
        )
        job_parser.add_argument(
            "--as-of", required=True, type=datetime.fromisoformat, help=_AS_OF_HELP
        )
        job_parser.set_defaults(job=job)

    query_parser = subparsers.add_parser(
        "query", help="run one query and show or save its result"
    )
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--input", required=True, help="folder of raw tables, or the output of a job"
    )
    query_parser.add_argument(
        "--output",
        dest="output_dir",
        help="folder for the tables that the query stores",
    )
    query_parser.add_argument("--as-of", help=_AS_OF_HELP)
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another of its arguments",
    )
    query_parser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing it",
    )

    stream_parser = subparsers.add_parser("stream", help="run a streaming job")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--input",
        required=True,
        help="folder with one subfolder of arriving files per bronze table",
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder for the job's table and progress"
    )
    stream_parser.add_argument(
        "--every", help="keep running with a batch this often, such as '1 minute'"
    )
    return parser


def _parse_option_value(kind: type, text: str) -> object:
    kind = get_args(kind)[0] if isinstance(kind, UnionType) else kind
    return _OPTION_PARSERS.get(kind, kind)(text)


def _parse_query_options(query: Callable, given: dict[str, str]) -> dict[str, object]:
    """Parse each option using the query's type annotations. List values are comma-separated."""
    parameters = inspect.signature(query).parameters
    if unknown := given.keys() - parameters.keys():
        raise ValueError(f"{query.__name__} takes no {', '.join(sorted(unknown))}")
    return {
        name: _parse_option_value(parameters[name].annotation, text)
        for name, text in given.items()
    }


def _run_query(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> None:
    query = get_all_queries()[arguments.name]
    raw_options = {
        name: text
        for name in ("output_dir", "as_of")
        if (text := getattr(arguments, name))
    }
    raw_options |= {
        name: text
        for name, _, text in (setting.partition("=") for setting in arguments.set)
    }
    try:
        options = _parse_query_options(query, raw_options)
    except ValueError as error:
        parser.error(str(error))
    result_df = query(build_session(), arguments.input, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=60)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = STREAMS[arguments.name](spark, arguments.output)
    streams = [
        read_page_stream(spark, f"{arguments.input}/{table}", table)
        for table in job.tables
    ]
    job.start(*streams, every=arguments.every).awaitTermination()


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a batch job. Failed feeds do not abort it, but cause a non-zero exit code so schedulers can detect them."""
    arguments.job(spark, arguments.input, arguments.output, arguments.as_of).show(
        truncate=False
    )
    if failures := get_failed_feeds(
        Warehouse(spark, arguments.output), arguments.command, arguments.as_of
    ):
        sys.exit(
            "\n".join(
                f"The {feed} feed failed: {error}" for feed, error in failures.items()
            )
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0].replace('``', '')}")
    elif arguments.command == "query":
        _run_query(parser, arguments)
    elif arguments.command == "stream":
        _run_stream(build_session(), arguments)
    else:
        _run_job(build_session(), arguments)
