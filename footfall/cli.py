"""Run the clickstream application, manage its outputs, or run a built-in job."""

from __future__ import annotations

import argparse
import atexit
import inspect
import logging
import os
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from footfall.plans.catalog import Job, get_all_jobs
from footfall.session import build_session
from footfall.sources.topics import FolderTopic, LogFolder, Source
from footfall.streaming.app import POLL_INTERVAL, ActivityApp, AppConfig
from footfall.streaming.progress import progress_logged


def main(arguments: Sequence[str] | None = None) -> None:
    _execute(_build_parser(), arguments)


def run_job_cli(
    jobs: Mapping[str, Job], description: str, arguments: Sequence[str] | None = None
) -> None:
    """Run a CLI whose only subcommands are `jobs`."""
    parser = _add_config_option(argparse.ArgumentParser(description=description))
    _add_job_subparsers(parser, jobs)
    _execute(parser, arguments)


def _execute(parser: argparse.ArgumentParser, arguments: Sequence[str] | None) -> None:
    options = vars(parser.parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    command = options.pop("command")
    spark = build_session(conf=dict(options.pop("conf")))
    # Stop Spark before the interpreter exits, since progress callbacks may still be in flight.
    atexit.register(spark.stop)
    command(spark, **options)


def _create_app(
    spark: SparkSession, home: str, source: Source | None = None
) -> ActivityApp:
    return ActivityApp(spark, AppConfig.from_environment(os.environ, home, source))


def _run(
    spark: SparkSession, home: str, source: Source | None, every: timedelta | None
) -> None:
    """Stream events into the serving tables, the data lake and the enriched topic."""
    with progress_logged(spark):
        _create_app(spark, home, source).run(every)


def _status(spark: SparkSession, home: str) -> None:
    """Show the size and time range of each output and preview the serving tables."""
    app = _create_app(spark, home)
    app.summary().show(truncate=False)
    app.preview().show(100, truncate=60)


def _backfill(spark: SparkSession, home: str, since: date) -> None:
    """Backfill the serving tables from the data lake. Stop the application first."""
    _create_app(spark, home).backfill(since)


def _list_expired(spark: SparkSession, home: str) -> None:
    """List directories left over from previous runs that are safe to delete."""
    for path in _create_app(spark, home).expired():
        print(path)


def _run_job(
    spark: SparkSession, job: Job, output: str | None, **arguments: object
) -> None:
    """Run a built-in job on a directory of exported tables."""
    result_df = job(spark, **arguments)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = _add_config_option(
        argparse.ArgumentParser("footfall", description=__doc__)
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in (
        ("run", _run),
        ("status", _status),
        ("backfill", _backfill),
        ("expired", _list_expired),
    ):
        command_parser = subparsers.add_parser(name, help=command.__doc__)
        command_parser.add_argument(
            "home",
            help="shared folder for checkpoints and for outputs without another target",
        )
        command_parser.set_defaults(command=command)

    run_parser = subparsers.choices["run"]
    run_parser.add_argument(
        "--source",
        type=FolderTopic,
        help="Parquet messages to read if no broker is configured",
    )
    run_parser.add_argument(
        "--logs",
        dest="source",
        type=LogFolder,
        help="the same for text files of JSON lines",
    )
    run_parser.add_argument(
        "--every",
        type=_parse_seconds,
        default=POLL_INTERVAL,
        help="seconds between batches",
    )
    run_parser.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="work off the backlog and end",
    )
    backfill_parser = subparsers.choices["backfill"]
    backfill_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="the first date to repair",
    )

    _add_job_subparsers(
        subparsers.add_parser("job", help=_run_job.__doc__), get_all_jobs()
    )
    return parser


def _add_config_option(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    return parser


def _add_job_subparsers(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Job]
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=job.__doc__), job
        )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Expose each of the job's keyword parameters as a CLI option, inferring its type from the default value."""
    parser.set_defaults(command=_run_job, job=job)
    parser.add_argument("data_dir", help="folder of exported tables")
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if (default := parameter.default) is not parameter.empty:
            parse = (
                _parse_timestamp
                if isinstance(default, datetime)
                else str if default is None else type(default)
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=parse,
                default=default,
                help="default: %(default)s",
            )


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
