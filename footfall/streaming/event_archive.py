"""Archive of decoded events, for analyses that need fields the star schema does not store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.dedupe import dedupe_by_offset
from footfall.operators.merge import insert_if_absent
from footfall.operators.pruning import at_offsets_of
from footfall.plans.decoding.messages import decode_messages
from footfall.schemas import (
    EVENT_FIELDS,
    MESSAGE_KEY,
    MESSAGES,
    MESSAGE_METADATA_FIELDS,
)
from footfall.scratch import new_folder_path
from footfall.sources.table import Table
from footfall.sources.warehouse import Dataset
from footfall.streaming.replay import replay
from footfall.streaming.running import QueryOptions, start_query


class EventArchive:
    """Decodes and stores every raw message. Analyses read this table when it is at ``WAREHOUSE/view_events``.

    Messages are deduplicated by partition and offset, so replaying a batch is idempotent. The duplicate
    check reads only the stored rows within the batch's offset ranges.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._events = Table(spark, target)

    def start(self, messages: DataFrame, options: QueryOptions) -> StreamingQuery:
        return start_query(
            decode_messages(messages).selectExpr(
                *MESSAGE_METADATA_FIELDS, *EVENT_FIELDS
            ),
            self._add,
            options,
        )

    def read(self) -> DataFrame:
        return self._events.read()

    def _add(self, events: DataFrame) -> None:
        insert_if_absent(
            self._events, dedupe_by_offset(events), MESSAGE_KEY, near=at_offsets_of
        )
        self._events.fold(lambda df: df.orderBy(*MESSAGE_KEY))


def stream_event_archive(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream the archived messages into a table of decoded events with all their fields."""
    job = EventArchive(spark, target or new_folder_path(spark, "events"))
    replay(Dataset(spark, data)[MESSAGES.name], job, batches)
    return job.read()
