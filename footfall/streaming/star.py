"""The main streaming job, which loads raw messages into the star schema.

``footfall stream star`` runs it on a live topic or folder; the functions here run it on an archive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.plans.exports.database import (
    compare_with_database,
    mirror_star,
    named_or_new_database,
)
from footfall.plans.exports.flat import facts_with_labels
from footfall.plans.loading.star import StarLoader, loader_for_copy
from footfall.plans.reports.dashboard import (
    DEFAULT_COUNTRY,
    DEFAULT_PRODUCT,
    ReportFilters,
)
from footfall.plans.reports.live_dashboard import LiveDashboard
from footfall.schemas import MESSAGES
from footfall.session import with_settings
from footfall.sources.warehouse import Dataset
from footfall.streaming.replay import replay
from footfall.streaming.running import QueryOptions, start_query

# Spark targets one scan task per core but creates a few extra, which run while the other cores sit idle.
_SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"
_SCAN_TASKS_PER_CORE = 3


@dataclass(frozen=True)
class StarStream:
    """Loads each micro-batch of raw messages into the star schema, then runs the ``after_batch`` callbacks.

    Loads deduplicate against the star schema, so the query is stateless and needs no watermark: late
    events are never dropped, and a lost checkpoint causes reprocessing but no data loss. A batch is
    committed to the checkpoint only after its callbacks finish, so they must be idempotent.
    """

    loader: StarLoader
    after_batch: Sequence[Callable[[], object]] = ()

    def start(self, messages: DataFrame, options: QueryOptions) -> StreamingQuery:
        spark = messages.sparkSession
        min_partitions = spark.conf.get(
            _SCAN_TASKS_SETTING,
            str(_SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism),
        )
        with with_settings(spark, {_SCAN_TASKS_SETTING: min_partitions}):
            return start_query(self.loader.prepare(messages), self._load, options)

    def _load(self, prepared_df: DataFrame) -> None:
        self.loader.load_prepared(prepared_df)
        for callback in self.after_batch:
            callback()


def stream_star_load(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream the archived messages into a clone of the star schema and return all facts with dimension labels."""
    loader = loader_for_copy(spark, data, target)
    replay(Dataset(spark, data)[MESSAGES.name], StarStream(loader), batches)
    return facts_with_labels(loader.warehouse.read())


def stream_live_dashboard(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    country: str = DEFAULT_COUNTRY,
    product: str = DEFAULT_PRODUCT,
    batches: int | None = None,
) -> DataFrame:
    """Stream the archived messages into a clone of the star schema, refreshing the dashboard after each batch."""
    loader = loader_for_copy(spark, data, target)
    dashboard = LiveDashboard(loader.warehouse, ReportFilters(country, product))
    replay(
        Dataset(spark, data)[MESSAGES.name],
        StarStream(loader, [dashboard.refresh]),
        batches,
    )
    return dashboard.read()


def stream_star_to_database(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    url: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream the archived messages into a clone of the star schema, mirroring each batch to a SQL database.

    Returns, per table, the final database row count and the number of warehouse rows missing from the database.
    """
    loader = loader_for_copy(spark, data, target)
    database = named_or_new_database(spark, url)
    job = StarStream(loader, [partial(mirror_star, loader.warehouse, database)])
    replay(Dataset(spark, data)[MESSAGES.name], job, batches)
    return compare_with_database(loader.warehouse.read(), database)
