"""Decode raw JSON messages. Invalid payloads produce nulls and a rejection reason instead of raising."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.payload import (
    evaluate_once,
    parse_json_object,
    without_repeated_keys,
)
from footfall.operators.frames import repartition_small_scan
from footfall.schemas import EVENT_FIELDS, MESSAGES, MESSAGE_METADATA_FIELDS
from footfall.sources.warehouse import Dataset


def decode_messages(
    messages: DataFrame, fields: Iterable[str] = EVENT_FIELDS
) -> DataFrame:
    """Add ``id``, the requested event fields and ``reason`` to a batch or streaming DataFrame of messages.

    ``reason`` explains why a message has no id (``empty``, ``malformed`` or ``missing_id``) and is null
    if it has one.
    """
    selected_fields = {name: EVENT_FIELDS[name] for name in ("id", *fields)}
    decoded = messages.withColumn(
        "_event", evaluate_once(parse_json_object("value", selected_fields))
    ).selectExpr(
        *messages.columns,
        "_event.*",
        """CASE WHEN _event.id IS NOT NULL THEN NULL
                WHEN value IS NULL OR length(value) = 0 THEN 'empty'
                WHEN _event IS NULL THEN 'malformed'
                ELSE 'missing_id' END AS reason""",
    )
    if "option" not in selected_fields:
        return decoded
    return decoded.withColumn("option", F.transform("option", without_repeated_keys))


def parse_events(spark: SparkSession, data: str) -> DataFrame:
    """Parse each raw message into its log position metadata and the 16 typed event fields."""
    messages = repartition_small_scan(Dataset(spark, data)[MESSAGES.name])
    return decode_messages(messages).selectExpr(*MESSAGE_METADATA_FIELDS, *EVENT_FIELDS)
