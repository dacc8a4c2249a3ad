"""Helpers for starting and running streaming queries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.scratch import scratch_scope
from footfall.session import with_settings
from footfall.sources.feeds import Feed

logger = logging.getLogger(__name__)

BATCH_INTERVAL = "30 seconds"

# Disable artifact isolation by default so that a query reuses its session's generated code and Python workers.
_QUERY_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}


@dataclass(frozen=True)
class QueryOptions:
    """Checkpoint location and trigger interval for a streaming query.

    ``every=None`` selects the ``availableNow`` trigger, which processes all available data and stops.
    """

    checkpoint: str
    every: str | None = BATCH_INTERVAL


class StreamJob(Protocol):
    """A job that incrementally updates tables from a stream."""

    def start(self, stream: DataFrame, options: QueryOptions) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""


def start_query(
    stream: DataFrame, on_batch: Callable[[DataFrame], object], options: QueryOptions
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` for each micro-batch. The last batch is replayed after a failure.

    Scratch tables created by ``on_batch`` are deleted when the batch ends. The query copies the session
    config at startup, so any overrides are reverted as soon as it has started.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with scratch_scope(batch_df.sparkSession):
            on_batch(batch_df)
        logger.info(
            "%s: batch %d took %.1f s",
            options.checkpoint,
            batch_id,
            time.monotonic() - start_time,
        )

    spark = stream.sparkSession
    settings = {
        key: spark.conf.get(key, default) for key, default in _QUERY_SETTINGS.items()
    }
    trigger = (
        {"availableNow": True}
        if options.every is None
        else {"processingTime": options.every}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with with_settings(spark, settings):
        return writer.start(checkpointLocation=options.checkpoint)


def run_job(
    spark: SparkSession, job: StreamJob, feed: Feed, options: QueryOptions
) -> None:
    """Run the job on the feed and block until the query completes, is stopped or fails."""
    job.start(feed.open(spark, options.checkpoint), options).awaitTermination()
