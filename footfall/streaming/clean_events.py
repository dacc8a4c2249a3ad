"""Deduplicate the at-least-once event stream into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.dedupe import dedupe_by_event_id
from footfall.operators.merge import insert_if_absent
from footfall.schemas import EVENTS, FACT, MESSAGE_METADATA_FIELDS
from footfall.scratch import new_folder_path
from footfall.sources.table import Table
from footfall.sources.warehouse import Dataset
from footfall.streaming.replay import replay
from footfall.streaming.running import QueryOptions, start_query

_COLUMNS = (*MESSAGE_METADATA_FIELDS, "ip", "store_id", "product_id", "collection")


class DeduplicatedEvents:
    """Appends the first delivery of each event that is not in the fact table of the star schema at ``star``.

    Streaming ``dropDuplicates`` would keep an arbitrary duplicate within a batch rather than the first, and
    would not exclude IDs already in the fact table, so the output table serves as the deduplication state.
    """

    def __init__(self, spark: SparkSession, target: str, star: str) -> None:
        self._spark = spark
        self._output = Table(spark, target)
        self._star = star

    def start(self, events: DataFrame, options: QueryOptions) -> StreamingQuery:
        return start_query(events.select("id", *_COLUMNS), self._add, options)

    def _add(self, events: DataFrame) -> None:
        fact_ids = Dataset(self._spark, self._star)[FACT.name].selectExpr(
            "view_id AS id"
        )
        insert_if_absent(
            self._output,
            dedupe_by_event_id(events, *_COLUMNS),
            ["id"],
            also_stored=fact_ids,
        )
        self._output.fold(lambda df: df.orderBy("id"))

    def read(self) -> DataFrame:
        return self._output.read()


def stream_dedupe_events(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream the archived events into a deduplicated table, excluding those already in the fact table."""
    job = DeduplicatedEvents(
        spark, target or new_folder_path(spark, "clean-events"), star=data
    )
    replay(Dataset(spark, data)[EVENTS.name].select("id", *_COLUMNS), job, batches)
    return job.read()
