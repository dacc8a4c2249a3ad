"""Argument parsing helpers shared by the subcommands."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, Namespace, _SubParsersAction
from collections.abc import Callable

from pyspark.sql import SparkSession

from footfall.sources.database import CONNECTIONS_VARIABLE, URL_VARIABLE

Commands = _SubParsersAction
Handler = Callable[[SparkSession, Namespace], None]

DATA_HELP = "a warehouse, or a folder with one NAME.parquet per table"


def add_subcommand(
    subparsers: Commands, name: str, handler: Handler, described_by: object = None
) -> ArgumentParser:
    """Add a subcommand, using the docstring of ``described_by`` (default: ``handler``) as its help text."""
    description = inspect.getdoc(described_by or handler).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(handler=handler)
    return parser


def add_env_option(
    parser: ArgumentParser, name: str, help_text: str, required: bool = True
) -> None:
    """Add a ``--name`` option that defaults to the ``FOOTFALL_NAME`` environment variable."""
    env_var = f"FOOTFALL_{name.upper()}"
    default = os.environ.get(env_var)
    parser.add_argument(
        f"--{name}",
        default=default,
        required=required and not default,
        help=f"{help_text} [{env_var}]",
    )


def add_database_options(
    parser: ArgumentParser, url_formats: str = "sqlite:///FILE or postgresql://..."
) -> None:
    parser.add_argument("--url", help=f"{url_formats} [{URL_VARIABLE}]")
    parser.add_argument(
        "--connections",
        type=int,
        help=f"how many tasks use a table at once [{CONNECTIONS_VARIABLE}]",
    )
