"""Commands for querying stored tables: ``footfall run``, ``footfall sql`` and ``footfall show``."""

from __future__ import annotations

import inspect
import typing
from argparse import ArgumentParser, Namespace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.cli.arguments import DATA_HELP, Commands, add_subcommand
from footfall.cli.live_tables import LIVE_TABLES, LiveTable
from footfall.jobs import JOBS, Job
from footfall.sources.warehouse import Dataset

_FROM_TEXT = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def add_commands(subparsers: Commands) -> None:
    run_parser = subparsers.add_parser(
        "run", help="Run a report, check, analysis or backfill on a folder of tables."
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        parser = add_subcommand(
            job_subparsers, name, partial(run_named_job, job), described_by=job
        )
        parser.add_argument("data", help=DATA_HELP)
        _add_job_options(parser, job)
        _add_output_options(parser)

    parser = add_subcommand(subparsers, "sql", run_sql)
    parser.add_argument("data", help=DATA_HELP)
    parser.add_argument(
        "statement", help="Spark SQL, in which :NAME stands for a value"
    )
    parser.add_argument(
        "--value", nargs=2, action="append", default=[], metavar=("NAME", "TEXT")
    )
    _add_output_options(parser)

    show_parser = subparsers.add_parser(
        "show", help="Print or export the current rows of a live table."
    )
    table_subparsers = show_parser.add_subparsers(required=True, metavar="TABLE")
    for name, table in LIVE_TABLES.items():
        parser = add_subcommand(
            table_subparsers,
            name,
            partial(show_live_table, table),
            described_by=table.job,
        )
        parser.add_argument("target", help="the folder that the stream writes to")
        _add_output_options(parser)


def run_named_job(job: Job, spark: SparkSession, arguments: Namespace) -> None:
    job_kwargs = {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_optional_parameters(job)
    }
    _write_or_show(job(spark, arguments.data, **job_kwargs), arguments)


def run_sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a SQL query that references the dataset's tables by name."""
    _write_or_show(
        Dataset(spark, arguments.data).sql(
            arguments.statement, **dict(arguments.value)
        ),
        arguments,
    )


def show_live_table(
    table: LiveTable, spark: SparkSession, arguments: Namespace
) -> None:
    """Print or export a live table. Job options only affect writes, so they are set to None."""
    _write_or_show(
        table.job(spark, arguments.target, **dict.fromkeys(table.options)).read(),
        arguments,
    )


def _get_optional_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _add_job_options(parser: ArgumentParser, job: Job) -> None:
    """Add a CLI option with the same name and type for each optional job parameter."""
    for parameter in _get_optional_parameters(job):
        parameter_type, *_ = typing.get_args(parameter.annotation) or [
            parameter.annotation
        ]
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_FROM_TEXT[parameter_type],
            default=parameter.default,
            help=None if parameter.default is None else "default: %(default)s",
        )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for the whole result (default: print the first rows)",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "json", "csv"],
        help="of the output",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=100,
        help="how many rows to print (default: %(default)s)",
    )


def _write_or_show(result: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        result.write.save(arguments.output, format=arguments.format, header=True)
    else:
        result.show(arguments.rows, truncate=False)
