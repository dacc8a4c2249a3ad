"""Audit the source feed for data that a load silently drops, deduplicates or never receives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.payload import dedupe_object_entries, infer_field_types
from footfall.operators.frames import repartition_small_scan
from footfall.operators.skew import find_hot_keys
from footfall.plans.decoding.messages import decode_messages
from footfall.schemas import (
    ARRIVAL_ORDER,
    EVENT_FIELDS,
    EVENTS,
    FACT,
    MESSAGE_KEY,
    MESSAGES,
    MESSAGE_METADATA_FIELDS,
)
from footfall.sources.warehouse import Dataset

# Compare offsets in blocks of this size so that a large log partition is split across tasks.
_OFFSETS_PER_BLOCK = 65_536

_JSON_TYPES = {
    "string": "string",
    "bigint": "number",
    "boolean": "boolean",
    EVENT_FIELDS["option"]: "array",
}
_FIELD_AGGREGATIONS = {"messages": "sum", "first_seen": "min", "last_seen": "max"}


def reconcile_messages(messages: DataFrame, facts: DataFrame) -> DataFrame:
    """Count re-read, rejected, already stored, redelivered and new rows per log partition."""
    per_message = (
        decode_messages(messages, fields=[])
        .groupBy("id", *MESSAGE_METADATA_FIELDS)
        .agg(F.count("*").alias("reads"))
    )
    per_id_and_partition = per_message.groupBy("id", "msg_partition").agg(
        F.sum("reads").alias("reads"),
        F.count("*").alias("messages"),
        F.min("msg_time").alias("msg_time"),
    )
    # Each ID now has at most one row per log partition, so neither the join nor the window has a hot key.
    stored_ids = facts.selectExpr("view_id AS id", "true AS stored")
    is_first_arrival = (
        F.row_number().over(Window.partitionBy("id").orderBy(*ARRIVAL_ORDER[:2])) == 1
    )
    classified = per_id_and_partition.join(stored_ids, "id", "left").withColumn(
        "firsts", is_first_arrival.cast("int")
    )
    return classified.groupBy("msg_partition").agg(
        F.expr("sum(reads) AS rows_read"),
        F.expr("sum(reads - messages) AS read_again"),
        F.expr("sum(if(id IS NULL, messages, 0)) AS rejected"),
        F.expr("sum(if(stored, messages, 0)) AS already_stored"),
        F.expr(
            "sum(if(id IS NOT NULL AND stored IS NULL, messages - firsts, 0)) AS redelivered"
        ),
        F.expr("sum(if(id IS NOT NULL AND stored IS NULL, firsts, 0)) AS new_facts"),
    )


def find_offset_gaps(
    messages: DataFrame, block_size: int = _OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return the missing offset ranges between messages in each log partition.

    Most adjacent offsets fall in the same block. A second, much smaller window over the first and
    last offset of each block finds the gaps between blocks.
    """
    offsets = (
        messages.groupBy(*MESSAGE_KEY)
        .agg(F.min("msg_time").alias("msg_time"))
        .selectExpr(
            "msg_partition",
            f"msg_offset DIV {block_size} AS block",
            "struct(msg_offset, msg_time) AS high",
        )
    )
    block_window = Window.partitionBy("msg_partition", "block").orderBy(
        "high.msg_offset"
    )
    offset_pairs = offsets.withColumns(
        {
            "low": F.lag("high").over(block_window),
            "ends_block": F.lead("block").over(block_window).isNull(),
        }
    )
    partition_window = Window.partitionBy("msg_partition").orderBy("high.msg_offset")
    boundary_pairs = offset_pairs.where("low IS NULL OR ends_block").withColumn(
        "low", F.when(F.isnull("low"), F.lag("high").over(partition_window))
    )
    return (
        offset_pairs.union(boundary_pairs)
        .where("high.msg_offset - 1 > low.msg_offset")
        .selectExpr(
            "msg_partition",
            "low.msg_offset + 1 AS first_missing",
            "high.msg_offset - 1 AS last_missing",
            "high.msg_offset - low.msg_offset - 1 AS missing",
            "low.msg_time AS time_before",
            "high.msg_time AS time_after",
        )
    )


def _select_duplicate_id_rows(events: DataFrame) -> DataFrame:
    """Return rows with duplicate IDs. Hot keys are known duplicates, so they bypass the window."""
    (hot_keys,) = find_hot_keys(events, ["id"])
    counted = events.where(~hot_keys.holds_row()).withColumn(
        "rows", F.count("*").over(Window.partitionBy("id"))
    )
    return (
        counted.where("rows > 1").drop("rows").union(events.where(hot_keys.holds_row()))
    )


def find_conflicting_deliveries(events: DataFrame) -> DataFrame:
    """Return event IDs delivered in multiple versions, along with the fields that differ."""
    fields = sorted(set(EVENT_FIELDS) - {"id", "option"})
    duplicates = _select_duplicate_id_rows(
        events.where("id IS NOT NULL").select("id", *fields, *MESSAGE_KEY)
    )
    versions = duplicates.groupBy("id", *fields).agg(
        F.count_distinct(*MESSAGE_KEY).alias("deliveries")
    )
    differing_field_exprs = [
        F.expr(
            f"if(min({name}) <> max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1, '{name}', NULL)"
        )
        for name in fields
    ]
    return (
        versions.groupBy("id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_field_exprs).alias("differing_fields"),
        )
        .where("versions > 1")
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Compare the top-level field names and JSON types of well-formed payloads with the event schema.

    Each payload is reduced to its schema (field names and types, without values) before any shuffle.
    Producers use few distinct schemas, so only those are exploded into fields.
    """
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in _FIELD_AGGREGATIONS.items()
    ]
    schemas = (
        messages.select(
            *MESSAGE_METADATA_FIELDS, infer_field_types("value").alias("shape")
        )
        .distinct()
        .selectExpr(
            "shape", "1 AS messages", "msg_time AS first_seen", "msg_time AS last_seen"
        )
        .groupBy("shape")
        .agg(*agg_exprs)
    )
    field_stats = (
        schemas.select(
            F.inline(dedupe_object_entries(F.col("shape"))).alias(
                "field_name", "json_kind"
            ),
            *_FIELD_AGGREGATIONS,
        )
        .groupBy("field_name", "json_kind")
        .agg(*agg_exprs)
    )
    expected_types_sql = ", ".join(
        f"'{name}', '{_JSON_TYPES[data_type]}'"
        for name, data_type in EVENT_FIELDS.items()
    )
    expected_type = F.expr(f"map({expected_types_sql})[field_name]")
    status = (
        F.when(expected_type.isNull(), "undeclared")
        .when(F.col("json_kind").isin(expected_type, "null"), "ok")
        .otherwise("wrong_kind")
    )
    return field_stats.select(
        "field_name", "json_kind", status.alias("status"), *_FIELD_AGGREGATIONS
    )


def reconcile_load(spark: SparkSession, data: str) -> DataFrame:
    """Report, per log partition, the row outcomes that loading the raw messages into the star schema would produce."""
    tables = Dataset(spark, data)
    return reconcile_messages(
        repartition_small_scan(tables[MESSAGES.name]), tables[FACT.name]
    )


def offset_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Report offset ranges missing from the raw messages, which indicate data loss across restarts."""
    return find_offset_gaps(Dataset(spark, data)[MESSAGES.name])


def redelivery_conflicts(spark: SparkSession, data: str) -> DataFrame:
    """Report event IDs with conflicting deliveries; a load silently keeps the first."""
    return find_conflicting_deliveries(Dataset(spark, data)[EVENTS.name])


def payload_schema_drift(spark: SparkSession, data: str) -> DataFrame:
    """Report the fields and types that producers send, to detect values that the event schema drops or nulls."""
    return profile_payload_fields(
        repartition_small_scan(Dataset(spark, data)[MESSAGES.name])
    )
