"""Warehouse maintenance commands."""

from __future__ import annotations

import os
from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from footfall.cli.arguments import (
    DATA_HELP,
    Commands,
    add_subcommand,
    add_database_options,
)
from footfall.plans.exports.compaction import compact_warehouse
from footfall.plans.exports.database import import_star, mirror_star
from footfall.plans.exports.plain_tables import publish_star
from footfall.plans.loading.restating import anonymize_addresses
from footfall.plans.quality.constraints import validate_star
from footfall.plans.reports.dashboard import (
    DEFAULT_COUNTRY,
    DEFAULT_PRODUCT,
    ReportFilters,
)
from footfall.sources.database import URL_VARIABLE, Database
from footfall.sources.jdbc import JdbcSource
from footfall.sources.table import Table
from footfall.sources.warehouse import Dataset, Warehouse


def add_commands(subparsers: Commands) -> None:
    add_subcommand(subparsers, "validate", validate).add_argument(
        "data", help=DATA_HELP
    )

    parser = add_subcommand(subparsers, "compact", compact)
    parser.add_argument("warehouse")
    parser.add_argument(
        "--everything",
        action="store_true",
        help="also rewrite the facts compacted earlier",
    )

    parser = add_subcommand(subparsers, "to-database", to_database)
    parser.add_argument("warehouse")
    add_database_options(parser)

    parser = add_subcommand(subparsers, "from-database", from_database)
    parser.add_argument("warehouse")
    add_database_options(parser, "sqlite:///FILE, postgresql://... or jdbc:...")

    parser = add_subcommand(subparsers, "publish", publish)
    parser.add_argument("data", help=DATA_HELP)
    parser.add_argument("target", help="the folder that gets one subfolder per table")
    parser.add_argument(
        "--country", default=DEFAULT_COUNTRY, help="the country of the store report"
    )
    parser.add_argument(
        "--product", default=DEFAULT_PRODUCT, help="the product of the hourly report"
    )

    parser = add_subcommand(subparsers, "anonymize", anonymize)
    parser.add_argument("warehouse")
    parser.add_argument(
        "--loaded-before",
        type=datetime.fromisoformat,
        required=True,
        help="a time in UTC",
    )

    parser = add_subcommand(subparsers, "folders", folders)
    parser.add_argument(
        "table", help="the folder of a table, such as WAREHOUSE/fact_product_view"
    )
    parser.add_argument(
        "--unused",
        action="store_true",
        help="list instead what the table no longer needs",
    )


def validate(spark: SparkSession, arguments: Namespace) -> None:
    """Validate the star schema's unique, not-null and foreign-key constraints. Exit with status 1 on a violation."""
    validate_star(Dataset(spark, arguments.data))


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact the small files written by loads. Safe to run concurrently with a stream that has compaction disabled."""
    compact_warehouse(
        Warehouse.existing(spark, arguments.warehouse), arguments.everything
    )


def to_database(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally export new star schema rows to a SQL database."""
    mirror_star(
        Warehouse.existing(spark, arguments.warehouse),
        Database.from_url(arguments.url, arguments.connections),
    )


def from_database(spark: SparkSession, arguments: Namespace) -> None:
    """Import the star schema from a SQL database into a new warehouse, preserving its keys."""
    url = arguments.url or os.environ.get(URL_VARIABLE, "")
    source = (
        JdbcSource.from_url(url)
        if url.startswith("jdbc:")
        else Database.from_url(url, arguments.connections)
    )
    import_star(source, Warehouse(spark, arguments.warehouse))


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Export the star schema and its reports as plain Parquet tables for other tools, replacing any previous export."""
    publish_star(
        Dataset(spark, arguments.data),
        arguments.target,
        ReportFilters(arguments.country, arguments.product),
    )


def anonymize(spark: SparkSession, arguments: Namespace) -> None:
    """Remove visitor IP addresses from old facts without affecting reports. Loads must be paused."""
    anonymize_addresses(
        Warehouse.existing(spark, arguments.warehouse), arguments.loaded_before
    )


def folders(spark: SparkSession, arguments: Namespace) -> None:
    """List a table's Parquet directories so that other tools can read them."""
    table = Table(spark, arguments.table)
    if not table.exists():
        raise FileNotFoundError(f"no table at {table.path}")
    for path in (
        table.unused_paths()
        if arguments.unused
        else map(table.path_of, table.snapshot().folders)
    ):
        print(path)
