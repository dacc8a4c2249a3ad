"""Deduplication of decoded events and enrichment with domains, timestamps and device labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.agent_catalog import CATALOG
from footfall.functions.agents import (
    DEFAULT_LABELS,
    AgentRule,
    extract_device_model,
    read_rules,
)
from footfall.functions.times import hourly_date_key, parse_local_timestamp
from footfall.functions.urls import domain_country, url_domain
from footfall.operators.dedupe import dedupe_by_event_id, dedupe_by_offset
from footfall.operators.frames import repartition_small_scan
from footfall.plans.decoding.agents import label_agents, with_agent_labels
from footfall.schemas import AGENT_RULES, EVENTS, MESSAGE_KEY, MESSAGE_METADATA_FIELDS
from footfall.sources.warehouse import Dataset

DERIVED_COLUMNS = (
    "browser",
    "os",
    "device_type",
    "domain",
    "referrer_domain",
    "event_ts",
    "event_hour",
    "date_key",
)


def with_derived_columns(events_df: DataFrame, rules: Iterable[AgentRule]) -> DataFrame:
    """Add the ``DERIVED_COLUMNS``."""
    return with_domains_and_times(
        with_agent_labels(events_df, rules, spread_by=MESSAGE_KEY)
    )


def with_domains_and_times(events_df: DataFrame) -> DataFrame:
    """Add the derived domain and time columns. This is a plain projection, so Spark prunes any that are unused."""
    return _with_local_time(events_df.withColumns(_domain_columns()))


def _domain_columns() -> dict[str, Column]:
    return {
        "domain": url_domain("current_url"),
        "referrer_domain": url_domain("referrer_url"),
    }


def _with_local_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_ts", parse_local_timestamp("local_time")).withColumns(
        {"event_hour": F.hour("event_ts"), "date_key": hourly_date_key("event_ts")}
    )


def _count_rows_by(events_df: DataFrame, group_col: Column | str) -> DataFrame:
    return events_df.groupBy(group_col).agg(F.count("*").alias("row_count"))


def _label_distinct_agents(
    events_df: DataFrame, rules: Iterable[AgentRule]
) -> DataFrame:
    return label_agents(_count_rows_by(events_df, "user_agent"), rules).select(
        "user_agent", *DEFAULT_LABELS, "row_count"
    )


def dedupe_events(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate events by id, keeping the first delivery and adding a delivery count.

    Deliveries are counted using only the id and message key, so the wide rows are shuffled only once.
    """
    columns = [
        *MESSAGE_METADATA_FIELDS,
        "time_stamp",
        "ip",
        "device_id",
        "store_id",
        "product_id",
        "collection",
        "current_url",
    ]
    events_df = Dataset(spark, data)[EVENTS.name].where("id IS NOT NULL")
    redelivered_df = (
        dedupe_by_offset(events_df.select("id", *MESSAGE_KEY))
        .groupBy("id")
        .count()
        .where("count > 1")
    )
    return (
        dedupe_by_event_id(events_df, *columns)
        .join(redelivered_df, "id", "left")
        .selectExpr("id", *columns, "coalesce(count, 1) AS deliveries")
    )


def extract_domain(spark: SparkSession, data: str) -> DataFrame:
    """Extract the page and referrer domains from every event row."""
    events_df = Dataset(spark, data)[EVENTS.name]
    return events_df.withColumns(_domain_columns()).select(
        *MESSAGE_KEY, "domain", "referrer_domain"
    )


def country_from_domain(spark: SparkSession, data: str) -> DataFrame:
    """Return each page domain with its country code and event row count."""
    domain_counts_df = _count_rows_by(
        Dataset(spark, data)[EVENTS.name], url_domain("current_url").alias("domain")
    )
    return domain_counts_df.where("domain IS NOT NULL").select(
        "domain", domain_country("domain").alias("country_code"), "row_count"
    )


def parse_local_time(spark: SparkSession, data: str) -> DataFrame:
    """Parse each distinct ``local_time`` string into a timestamp, hour and date key."""
    time_counts_df = _count_rows_by(Dataset(spark, data)[EVENTS.name], "local_time")
    return _with_local_time(time_counts_df).select(
        "local_time", "event_ts", "event_hour", "date_key", "row_count"
    )


def classify_user_agents(spark: SparkSession, data: str) -> DataFrame:
    """Classify each distinct user agent by browser, OS and device type using the rules table."""
    dataset = Dataset(spark, data)
    return _label_distinct_agents(
        dataset[EVENTS.name], read_rules(dataset[AGENT_RULES.name])
    )


def classify_agents_full_catalog(spark: SparkSession, data: str) -> DataFrame:
    """Classify each distinct user agent using the built-in catalog and extract its phone or tablet model."""
    labelled_df = _label_distinct_agents(Dataset(spark, data)[EVENTS.name], CATALOG)
    return labelled_df.withColumn("model", extract_device_model("user_agent"))


def enrich_events(spark: SparkSession, data: str) -> DataFrame:
    """Enrich every event row with the eight derived columns used to build the dimension and fact tables."""
    dataset = Dataset(spark, data)
    enriched_df = with_derived_columns(
        repartition_small_scan(dataset[EVENTS.name]),
        read_rules(dataset[AGENT_RULES.name]),
    )
    return enriched_df.select(*MESSAGE_KEY, "id", *DERIVED_COLUMNS)
