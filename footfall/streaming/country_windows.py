"""View counts per country over a one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import (
    from_epoch_seconds,
    is_valid_event_time,
    period_start,
)
from footfall.functions.urls import domain_country, url_domain
from footfall.operators.joins import LookupTable, join_lookups, prefilter_by_batch
from footfall.schemas import DIM_LOCATION, EVENTS
from footfall.scratch import materialize, new_folder_path
from footfall.sources.summaries import IncrementalAggregate
from footfall.sources.table import Table
from footfall.sources.warehouse import Dataset
from footfall.streaming.ledger import DeduplicationStore
from footfall.streaming.replay import replay
from footfall.streaming.running import QueryOptions, start_query

WINDOW_SECONDS = 3600
SLIDE_SECONDS = 900

_COLUMNS = ("id", "ip", "time_stamp", "current_url")
_KEY = ("window_start", "country_code")


class CountryWindows:
    """Counts distinct events per country in one-hour windows that slide every 15 minutes.

    The country is looked up by IP address in the location dimension at ``star``, falling back to the page
    URL's domain for unknown addresses. Spark disables adaptive query execution for stateful queries, so a
    stream-static join could not mitigate skew from hot IP addresses. Instead, the lookup runs per batch and
    a deduplication table replaces the state store. Each batch reads that table only for its own event dates.
    """

    def __init__(self, spark: SparkSession, target: str, star: str) -> None:
        self._spark = spark
        self._ledger = DeduplicationStore(
            Table(spark, f"{target}/counted_events"), [*_KEY, "id"]
        )
        self._windows = IncrementalAggregate(
            Table(spark, f"{target}/country_windows"), _KEY
        )
        self._star = star

    def start(self, events: DataFrame, options: QueryOptions) -> StreamingQuery:
        views = events.where(
            F.isnotnull("id") & is_valid_event_time("time_stamp")
        ).select(
            "id",
            F.col("ip").alias("ip_address"),
            period_start("time_stamp", SLIDE_SECONDS).alias("last_start"),
            url_domain("current_url").alias("domain"),
        )
        return start_query(views, self._add, options)

    def read(self) -> DataFrame:
        return self._windows.read().withColumn(
            "window_start", from_epoch_seconds("window_start")
        )

    def _add(self, views: DataFrame) -> None:
        window_starts = F.array(
            *(
                F.col("last_start") - offset
                for offset in range(0, WINDOW_SECONDS, SLIDE_SECONDS)
            )
        )
        enriched_df = self._with_country(materialize(views))
        windowed_df = enriched_df.select(
            F.explode(window_starts).alias("window_start"), "country_code", "id"
        )
        self._ledger.count(
            windowed_df,
            self._windows,
            lambda df: df.groupBy(*_KEY).agg(F.count("*").alias("views")),
        )

    def _with_country(self, views: DataFrame) -> DataFrame:
        locations = Dataset(self._spark, self._star)[DIM_LOCATION.name]
        locations = locations.selectExpr(
            "ip_address", "country_code AS stored_country", "true AS is_stored"
        )
        location_lookup = LookupTable(
            prefilter_by_batch(locations, views, ["ip_address"]), ["ip_address"]
        )
        joined_df = join_lookups(
            views.distinct(),
            location_lookup,
            spread_by=["id", "last_start"],
            profile=views,
        )
        country = F.when(F.col("is_stored"), F.col("stored_country")).otherwise(
            domain_country("domain")
        )
        return joined_df.select(
            "id", "last_start", country.alias("country_code")
        ).dropna()


def stream_sliding_country_views(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream the archived events into view counts per country over one-hour windows sliding every 15 minutes."""
    job = CountryWindows(
        spark, target or new_folder_path(spark, "country-windows"), star=data
    )
    replay(
        Dataset(spark, data)[EVENTS.name].select(*_COLUMNS, "msg_time"), job, batches
    )
    return job.read()
