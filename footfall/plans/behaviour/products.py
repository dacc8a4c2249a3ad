"""Product option popularity, co-views and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.cooccurrence import top_cooccurring_items
from footfall.operators.dedupe import dedupe_by_event_id
from footfall.operators.joins import LookupTable, join_lookups
from footfall.operators.random_walk import page_rank
from footfall.plans.behaviour.visits import sessionize_events
from footfall.schemas import EVENTS
from footfall.scratch import materialize
from footfall.sources.warehouse import Dataset


def option_popularity(spark: SparkSession, data: str) -> DataFrame:
    """Compute the event count and share of each value of a product's options, such as metal or size.

    Free-text options can have a distinct value per event, so shares use a lookup join instead of a window.
    """
    events_df = dedupe_by_event_id(
        Dataset(spark, data)[EVENTS.name], "product_id", "option"
    )
    entries_sql = "array_distinct(flatten(transform(array_compact(option), choices -> map_entries(choices))))"
    options_df = events_df.where(
        "product_id IS NOT NULL AND size(option) > 0"
    ).selectExpr("product_id", f"inline({entries_sql}) AS (option_name, option_value)")
    option_key = ["product_id", "option_name"]
    counts_df = materialize(
        options_df.dropna()
        .groupBy(*option_key, "option_value")
        .agg(F.count("*").alias("events"))
    )
    totals_df = counts_df.groupBy(*option_key).agg(F.sum("events").alias("all_events"))
    return join_lookups(
        counts_df, LookupTable(totals_df, option_key), spread_by=["option_value"]
    ).selectExpr(*option_key, "option_value", "events", "events / all_events AS share")


def co_viewed_products(
    spark: SparkSession, data: str, limit: int = 5, min_devices: int = 2
) -> DataFrame:
    """Return each product's top co-viewed products by exact shared device count, including very active devices."""
    events_df = dedupe_by_event_id(
        Dataset(spark, data)[EVENTS.name], "device_id", "product_id"
    )
    basket_items_df = (
        events_df.selectExpr("device_id AS basket", "product_id AS item")
        .dropna()
        .distinct()
    )
    return top_cooccurring_items(basket_items_df, limit, min_devices).selectExpr(
        "item AS product_id",
        "partner AS other_product_id",
        "place",
        "shared AS shared_devices",
        "shared / either AS overlap",
    )


def count_product_transitions(events_df: DataFrame) -> DataFrame:
    """Count in-session transitions from a ``source`` product to a different ``target`` product as ``weight``."""
    session_product = F.when(
        F.isnotnull("product_id"), F.struct("visit_no", "product_id")
    )
    sessionized_df = (
        sessionize_events(events_df, "product_id").previous(before=session_product).rows
    )
    transitions_df = sessionized_df.where(
        "before.visit_no = visit_no AND before.product_id <> product_id"
    )
    return (
        transitions_df.selectExpr("before.product_id AS source", "product_id AS target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def product_centrality(
    spark: SparkSession, data: str, damping: float = 0.85
) -> DataFrame:
    """Score products by PageRank over the product transition graph."""
    scores_df = page_rank(
        count_product_transitions(Dataset(spark, data)[EVENTS.name]), damping
    )
    return scores_df.toDF("product_id", "moves_in", "moves_out", "score")
