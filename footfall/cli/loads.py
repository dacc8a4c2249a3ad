"""Ingestion commands: ``footfall load`` and ``footfall stream``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.cli.arguments import (
    Commands,
    add_subcommand,
    add_database_options,
    add_env_option,
)
from footfall.cli.live_tables import LIVE_TABLES, LiveTable
from footfall.functions.agent_catalog import CATALOG
from footfall.functions.agents import AgentRule, read_rules
from footfall.plans.decoding.messages import decode_messages
from footfall.plans.exports.compaction import compact_if_crowded
from footfall.plans.exports.database import mirror_star
from footfall.plans.loading.facts import merge_staged_facts
from footfall.plans.loading.into_database import DatabaseLoader
from footfall.plans.loading.restating import relabel_devices
from footfall.plans.loading.star import StarLoader
from footfall.plans.quality.constraints import validate_star
from footfall.plans.reports.dashboard import (
    DEFAULT_COUNTRY,
    DEFAULT_PRODUCT,
    ReportFilters,
)
from footfall.plans.reports.live_dashboard import LiveDashboard
from footfall.schemas import (
    AGENT_RULES,
    EVENTS,
    MESSAGES,
    STAGED_FACTS,
    STAR_TABLES,
    TableSpec,
    to_ddl,
)
from footfall.sources.database import URL_VARIABLE, Database
from footfall.sources.feeds import FileFeed, KafkaFeed
from footfall.sources.warehouse import Warehouse
from footfall.streaming.running import BATCH_INTERVAL, QueryOptions, StreamJob
from footfall.streaming.star import StarStream


def add_commands(subparsers: Commands) -> None:
    parser = add_subcommand(subparsers, "load", load)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--messages", help="Parquet files of raw messages")
    source_group.add_argument("--events", help="Parquet files of decoded events")
    source_group.add_argument(
        "--staged-facts", help="Parquet files of fact rows that have their keys already"
    )
    add_env_option(parser, "target", "the warehouse to load into")
    parser.add_argument(
        "--validate",
        action="store_true",
        help="check the rules of the whole star afterwards",
    )
    _add_loader_options(parser)

    parser = add_subcommand(subparsers, "load-database", load_database)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--messages", help="Parquet files of raw messages")
    source_group.add_argument("--events", help="Parquet files of decoded events")
    add_env_option(parser, "target", "the folder for rows that are set aside")
    _add_loader_options(parser)
    add_database_options(parser)

    parser = add_subcommand(subparsers, "relabel", relabel)
    parser.add_argument("warehouse")
    parser.add_argument(
        "--events",
        help="Parquet files of decoded events (default: the warehouse's view_events)",
    )
    _add_loader_options(parser)

    stream_parser = subparsers.add_parser(
        "stream", help="Keep the star or a live table current from raw messages."
    )
    job_subparsers = stream_parser.add_subparsers(required=True, metavar="JOB")

    parser = add_subcommand(job_subparsers, "star", stream_star)
    _add_stream_options(parser)
    _add_loader_options(parser)
    parser.add_argument(
        "--dashboard", action="store_true", help="publish the reports in TARGET/reports"
    )
    parser.add_argument(
        "--country", default=DEFAULT_COUNTRY, help="the country of the store report"
    )
    parser.add_argument(
        "--product", default=DEFAULT_PRODUCT, help="the product of the hourly report"
    )
    parser.add_argument(
        "--mirror",
        action="store_true",
        help=f"send new rows to the database at {URL_VARIABLE}",
    )
    parser.add_argument(
        "--validate",
        action="store_true",
        help="check the rules of the whole star after every batch",
    )
    parser.add_argument(
        "--no-compaction",
        action="store_true",
        help="leave small files to a separate compact job",
    )

    parser = add_subcommand(job_subparsers, "database", stream_into_database)
    _add_stream_options(parser)
    _add_loader_options(parser)
    add_database_options(parser)

    for name, table in LIVE_TABLES.items():
        parser = add_subcommand(
            job_subparsers,
            name,
            partial(stream_live_table, table),
            described_by=table.job,
        )
        _add_stream_options(parser)
        if "star" in table.options:
            parser.add_argument(
                "--star", required=True, help="the warehouse in which to look things up"
            )


def load(spark: SparkSession, arguments: Namespace) -> None:
    """Load one batch into the star schema, creating any missing tables. The load is idempotent."""
    loader = _build_star_loader(spark, arguments)
    if arguments.messages:
        loader.load_messages(_read_table(spark, MESSAGES, arguments.messages))
    elif arguments.events:
        loader.load_events(_read_table(spark, EVENTS, arguments.events))
    else:
        merge_staged_facts(
            loader.warehouse, _read_table(spark, STAGED_FACTS, arguments.staged_facts)
        )
    if arguments.validate:
        validate_star(loader.warehouse.read())


def stream_star(spark: SparkSession, arguments: Namespace) -> None:
    """Stream raw messages into the star schema, optionally with a live dashboard and a SQL database mirror."""
    loader = _build_star_loader(spark, arguments)
    post_batch_hooks = []
    if arguments.validate:
        post_batch_hooks.append(lambda: validate_star(loader.warehouse.read()))
    if arguments.dashboard:
        post_batch_hooks.append(
            LiveDashboard(
                loader.warehouse, ReportFilters(arguments.country, arguments.product)
            ).refresh
        )
    if arguments.mirror:
        post_batch_hooks.append(
            partial(mirror_star, loader.warehouse, Database.from_url())
        )
    if not arguments.no_compaction:
        post_batch_hooks.append(partial(compact_if_crowded, loader.warehouse))
    _run_streaming_job(
        StarStream(loader, post_batch_hooks),
        _open_message_stream(spark, arguments),
        arguments,
    )


def load_database(spark: SparkSession, arguments: Namespace) -> None:
    """Load one batch directly into a SQL database's star schema, resolving all keys from that database."""
    loader = _build_database_loader(spark, arguments)
    if arguments.messages:
        loader.load_messages(_read_table(spark, MESSAGES, arguments.messages))
    else:
        loader.load_events(_read_table(spark, EVENTS, arguments.events))


def stream_into_database(spark: SparkSession, arguments: Namespace) -> None:
    """Stream raw messages directly into a SQL database's star schema, writing quarantined rows to the target."""
    _run_streaming_job(
        StarStream(_build_database_loader(spark, arguments)),
        _open_message_stream(spark, arguments),
        arguments,
    )


def relabel(spark: SparkSession, arguments: Namespace) -> None:
    """Reclassify the browser, OS and device type of loaded facts using the given rules. Loads must be paused."""
    warehouse = Warehouse.existing(spark, arguments.warehouse)
    events = (
        _read_table(spark, EVENTS, arguments.events)
        if arguments.events
        else warehouse.read()[EVENTS.name]
    )
    relabel_devices(warehouse, events, _load_agent_rules(spark, arguments))


def stream_live_table(
    table: LiveTable, spark: SparkSession, arguments: Namespace
) -> None:
    job = table.job(
        spark,
        arguments.target,
        **{name: getattr(arguments, name) for name in table.options},
    )
    messages = _open_message_stream(spark, arguments)
    _run_streaming_job(
        job, decode_messages(messages) if table.wants_events else messages, arguments
    )


def _add_loader_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules",
        help="a Parquet table of user-agent rules (default: the built-in catalog)",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    add_env_option(
        parser,
        "source",
        "a folder in which Parquet files arrive (default: Kafka)",
        required=False,
    )
    add_env_option(parser, "target", "the folder to write to")
    add_env_option(
        parser, "checkpoint", "the folder in which the stream records its progress"
    )
    parser.add_argument(
        "--servers", help="Kafka bootstrap servers [KAFKA_BOOTSTRAP_SERVERS]"
    )
    parser.add_argument("--topic", help="Kafka topic [KAFKA_TOPIC]")
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="any further option of Spark's Kafka source, such as kafka.ssl.truststore.location",
    )
    parser.add_argument(
        "--start-from",
        choices=["earliest", "latest"],
        help="where a first start begins (default: latest for Kafka, earliest for a folder)",
    )
    parser.add_argument(
        "--max-per-batch",
        type=int,
        metavar="N",
        help="at most N Kafka messages, or N files",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        default=BATCH_INTERVAL,
        help="the time between batches (default: %(default)s)",
    )
    trigger_group.add_argument(
        "--drain", action="store_true", help="process what has arrived and stop"
    )


def _read_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    return spark.read.schema(to_ddl(spec.columns)).parquet(path)


def _load_agent_rules(spark: SparkSession, arguments: Namespace) -> Iterable[AgentRule]:
    return (
        read_rules(_read_table(spark, AGENT_RULES, arguments.rules))
        if arguments.rules
        else CATALOG
    )


def _build_star_loader(spark: SparkSession, arguments: Namespace) -> StarLoader:
    return StarLoader(
        Warehouse(spark, arguments.target), _load_agent_rules(spark, arguments)
    )


def _build_database_loader(spark: SparkSession, arguments: Namespace) -> DatabaseLoader:
    database = Database.from_url(arguments.url, arguments.connections)
    for spec in STAR_TABLES:
        database.create_table(spec)
    return DatabaseLoader(
        Warehouse(spark, arguments.target),
        _load_agent_rules(spark, arguments),
        database=database,
    )


def _open_message_stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    start_from = arguments.start_from
    max_per_batch = arguments.max_per_batch
    if arguments.source:
        feed = FileFeed(arguments.source, start_from or "earliest", max_per_batch)
    else:
        kafka_options = dict(arguments.kafka_option)
        feed = KafkaFeed.from_environment(
            arguments.servers,
            arguments.topic,
            start_from or "latest",
            max_per_batch,
            kafka_options,
        )
    return feed.open(spark, arguments.checkpoint)


def _run_streaming_job(job: StreamJob, stream: DataFrame, arguments: Namespace) -> None:
    options = QueryOptions(
        arguments.checkpoint, every=None if arguments.drain else arguments.every
    )
    job.start(stream, options).awaitTermination()
