"""Compact the small files produced by batch loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from footfall.schemas import DIMENSIONS, FACT, QUARANTINE
from footfall.sources.table import FOLD_AFTER, Snapshot, Table
from footfall.sources.warehouse import Warehouse

_NON_FACT_TABLES = (*DIMENSIONS, QUARANTINE)


class CompactionError(RuntimeError):
    """Raised when the compacted table differs from the original. The original remains in use."""


def require_same_rows(old: DataFrame, new: DataFrame) -> None:
    """Validate that two tables have the same row count and all-column checksum, without shuffling either."""
    expected = _table_checksum(old)
    actual = _table_checksum(new)
    if expected != actual:
        raise CompactionError(
            f"expected {expected} but the rewritten table has {actual}"
        )


def _table_checksum(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum.

    ``xxhash64`` skips nulls, so null flags are also hashed to detect values that move between columns.
    """
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return df.agg(
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(38, 0)")).alias("checksum"),
    ).first()


def compact_facts(fact_table: Table, snapshot: Snapshot | None = None) -> None:
    """Rewrite the folders in ``snapshot``, by default those not yet compacted, partitioned by event date.

    Range partitioning on date and id combines small dates into one task and splits large ones across tasks.
    The new layout is committed only after validation, and concurrently loaded facts are preserved.
    """

    def partition_by_event_date(df: DataFrame) -> DataFrame:
        dated = df.withColumn("event_date", F.to_date("event_ts"))
        return dated.repartitionByRange("event_date", "view_id").sortWithinPartitions(
            "event_date", "view_id"
        )

    snapshot = snapshot or fact_table.snapshot().only(
        lambda folder: folder.borrowed or "event_date" not in folder.partitions
    )
    fact_table.rewrite(
        snapshot,
        partition_by_event_date,
        partition_by=["event_date"],
        validate=require_same_rows,
    )


def summarize_facts_by_event_date(facts: DataFrame) -> DataFrame:
    """Return fact counts and ingestion time statistics per event date."""
    return facts.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count("*").alias("facts"),
        F.count_distinct("view_id").alias("view_ids"),
        F.count_distinct(F.to_date("ingested_at")).alias("load_days"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


def compact_warehouse(warehouse: Warehouse, full_rewrite: bool = False) -> None:
    """Compact new facts (all facts if ``full_rewrite``) and any other table with multiple or borrowed folders."""
    fact_table = warehouse.table(FACT)
    compact_facts(fact_table, fact_table.snapshot() if full_rewrite else None)
    for table in map(warehouse.table, _NON_FACT_TABLES):
        snapshot = table.snapshot()
        if len(snapshot.folders) > 1 or any(
            folder.borrowed for folder in snapshot.folders
        ):
            table.rewrite(snapshot, validate=require_same_rows)


def compact_if_crowded(warehouse: Warehouse, limit: int = FOLD_AFTER) -> None:
    """Compact only where the folder count exceeds ``limit``. Cheap enough to run after every batch."""
    fact_table = warehouse.table(FACT)
    compact_facts(fact_table, fact_table.snapshot().crowded(limit))
    for table in map(warehouse.table, _NON_FACT_TABLES):
        table.rewrite(table.snapshot().crowded(limit), validate=require_same_rows)
