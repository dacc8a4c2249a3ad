"""Deduplication for sources with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ranking import top_per_group
from footfall.schemas import ARRIVAL_ORDER, MESSAGE_KEY


def dedupe_by_arrival(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the first row to arrive for each non-null key, preserving null values.

    Each task keeps only its first row per key before the shuffle, so even a heavily duplicated key
    shuffles at most one row per task.
    """
    return top_per_group(
        df.where(F.isnotnull(key)), [key], ARRIVAL_ORDER, limit=1
    ).selectExpr(key, *columns)


def dedupe_by_event_id(events_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and ``columns`` from the first delivery of each event."""
    return dedupe_by_arrival(events_df, "id", columns)


def dedupe_by_offset(df: DataFrame) -> DataFrame:
    """Deduplicate rows that were read more than once from the same log partition and offset.

    Duplicates are identical, so grouping by all columns lets Spark use hash aggregation instead of sorting.
    Spark cannot do this for map columns, so those schemas fall back to the message key.
    """
    has_maps = any("map<" in dtype for _, dtype in df.dtypes)
    return df.dropDuplicates(list(MESSAGE_KEY)) if has_maps else df.distinct()
