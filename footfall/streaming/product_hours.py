"""Live view counts per product in hourly tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import (
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    is_valid_event_time,
    period_start,
)
from footfall.plans.decoding.messages import decode_messages
from footfall.schemas import MESSAGES
from footfall.scratch import new_folder_path
from footfall.sources.summaries import IncrementalAggregate
from footfall.sources.table import Table
from footfall.sources.warehouse import Dataset
from footfall.streaming.ledger import DeduplicationStore
from footfall.streaming.replay import replay
from footfall.streaming.running import QueryOptions, start_query

_KEY = ("hour_start", "product_id")


class HourlyProductViews:
    """Counts distinct events per product and event-time hour (UTC) from raw messages.

    Each batch is checked against a deduplication store, so duplicates are ignored and late events are always counted.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._ledger = DeduplicationStore(
            Table(spark, f"{target}/counted_events"), [*_KEY, "id"]
        )
        self._counts = IncrementalAggregate(
            Table(spark, f"{target}/product_hours"), _KEY
        )

    def start(self, messages: DataFrame, options: QueryOptions) -> StreamingQuery:
        events = (
            decode_messages(messages, ["product_id", "time_stamp"])
            .where(
                F.isnotnull("id")
                & F.isnotnull("product_id")
                & is_valid_event_time("time_stamp")
            )
            .select(
                period_start("time_stamp", SECONDS_PER_HOUR).alias("hour_start"),
                "product_id",
                "id",
            )
        )
        return start_query(events, self._add, options)

    def read(self) -> DataFrame:
        return self._counts.read().withColumn(
            "hour_start", from_epoch_seconds("hour_start")
        )

    def _add(self, events: DataFrame) -> None:
        self._ledger.count(
            events,
            self._counts,
            lambda df: df.groupBy(*_KEY).agg(F.count("*").alias("views")),
        )


def stream_hourly_product_views(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream the archived messages into live view counts per product and hour."""
    job = HourlyProductViews(
        spark, target or new_folder_path(spark, "hourly-product-views")
    )
    replay(Dataset(spark, data)[MESSAGES.name], job, batches)
    return job.read()
