"""Live ingestion health metrics for the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    from_epoch_seconds,
    is_valid_event_time,
    period_start,
)
from footfall.plans.decoding.messages import decode_messages
from footfall.schemas import MESSAGE_KEY, MESSAGES
from footfall.scratch import new_folder_path
from footfall.sources.summaries import IncrementalAggregate
from footfall.sources.table import Table
from footfall.sources.warehouse import Dataset
from footfall.streaming.ledger import DeduplicationStore
from footfall.streaming.replay import replay
from footfall.streaming.running import QueryOptions, start_query

LATE_AFTER_SECONDS = 3600

_KEY = ("msg_partition", "hour_start")


class IngestMonitor:
    """Tracks volume, rejected messages and late events per log partition and arrival hour.

    Messages are projected to a few metric columns before deduplication, so payloads are never shuffled or stored.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._ledger = DeduplicationStore(
            Table(spark, f"{target}/counted_messages"), ["hour_start", *MESSAGE_KEY]
        )
        self._metrics = IncrementalAggregate(
            Table(spark, f"{target}/ingest_metrics"), _KEY, maxima=["last_offset"]
        )

    def start(self, messages: DataFrame, options: QueryOptions) -> StreamingQuery:
        arrival_time = epoch_seconds("msg_time")
        is_late = is_valid_event_time("time_stamp") & (
            F.col("time_stamp") < arrival_time - LATE_AFTER_SECONDS
        )
        message_metrics = decode_messages(messages, ["time_stamp"]).select(
            period_start(arrival_time, SECONDS_PER_HOUR).alias("hour_start"),
            *MESSAGE_KEY,
            F.coalesce(F.length("value"), F.lit(0)).alias("size"),
            F.isnull("id").alias("is_rejected"),
            (F.isnotnull("id") & is_late).alias("is_late"),
        )
        return start_query(
            message_metrics,
            lambda df: self._ledger.count(df, self._metrics, _aggregate_metrics),
            options,
        )

    def read(self) -> DataFrame:
        return self._metrics.read().withColumn(
            "hour_start", from_epoch_seconds("hour_start")
        )


def _aggregate_metrics(measured: DataFrame) -> DataFrame:
    return measured.groupBy(*_KEY).agg(
        F.count("*").alias("messages"),
        F.sum("size").alias("payload_bytes"),
        F.count_if("is_rejected").alias("rejected"),
        F.count_if("is_late").alias("late"),
        F.max("msg_offset").alias("last_offset"),
    )


def stream_ingest_monitor(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream the archived messages into ingestion health metrics per log partition and hour."""
    job = IngestMonitor(spark, target or new_folder_path(spark, "ingest-monitor"))
    replay(Dataset(spark, data)[MESSAGES.name], job, batches)
    return job.read()
