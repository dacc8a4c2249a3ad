"""Audits beyond the star schema's constraints: derived column consistency, dimension usage and rule coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.agents import (
    AgentRule,
    batch_rules,
    matches_pattern,
    read_rules,
)
from footfall.functions.times import hourly_date_key
from footfall.functions.urls import url_domain
from footfall.operators.frames import create_literal_rows, stack
from footfall.operators.joins import LookupTable, join_lookups
from footfall.plans.quality.constraints import as_key_value, count_facts_per_key
from footfall.schemas import (
    AGENT_RULES,
    DIM_LOCATION,
    DIM_REFERRER,
    DIMENSIONS,
    EVENTS,
    FACT,
)
from footfall.scratch import materialize
from footfall.sources.warehouse import Dataset


def check_derived_columns(spark: SparkSession, data: str) -> DataFrame:
    """Count the fact rows in which each derived column is inconsistent with its source value.

    A foreign key can exist in its dimension and still be wrong, for example if the star schema was loaded
    in another time zone or restored from backups taken on different days.
    """
    star = Dataset(spark, data)
    addresses = star[DIM_LOCATION.name].selectExpr(
        "location_key", "ip_address AS keyed_address"
    )
    lookups = [
        LookupTable(addresses, ["location_key"]),
        LookupTable(star[DIM_REFERRER.name], ["referrer_key"]),
    ]
    checks = {
        "date_key": F.col("date_key").eqNullSafe(hourly_date_key("event_ts")),
        "event_hour": F.col("event_hour").eqNullSafe(F.hour("event_ts")),
        "location_key": F.col("keyed_address").eqNullSafe(F.col("ip_address")),
        "referrer_key": F.col("referrer_domain").eqNullSafe(url_domain("referrer_url")),
    }
    return (
        join_lookups(star[FACT.name], *lookups, spread_by=["view_id"])
        .agg(
            F.count("*").alias("checked_rows"),
            *(F.count_if(~check).alias(name) for name, check in checks.items()),
        )
        .unpivot("checked_rows", list(checks), "column_name", "differing_rows")
        .selectExpr(
            "column_name",
            "checked_rows",
            "differing_rows",
            "differing_rows = 0 AS passed",
        )
    )


def dimension_usage(spark: SparkSession, data: str) -> DataFrame:
    """Report each dimension's row count, unreferenced row count and the share of facts on its most frequent key."""
    star = Dataset(spark, data)
    dimension_keys = stack(
        star[dimension.name].select(
            F.lit(dimension.name).alias("table_name"), *as_key_value(dimension)
        )
        for dimension in DIMENSIONS
    )
    key_usage = dimension_keys.join(
        count_facts_per_key(star[FACT.name]), ["key_column", "value"], "left"
    )
    return (
        stack(
            [
                key_usage,
                create_literal_rows(
                    spark,
                    ["table_name"],
                    [[dimension.name] for dimension in DIMENSIONS],
                ),
            ]
        )
        .groupBy("table_name")
        .agg(
            F.expr("count(value) AS row_count"),
            F.expr("count(value) - count(facts) AS unused_rows"),
            F.expr("coalesce(sum(facts), 0) AS facts"),
            F.expr("max(facts) / sum(facts) AS busiest_share"),
        )
    )


def agent_rule_usage(spark: SparkSession, data: str) -> DataFrame:
    """Count the event rows each user-agent rule matches, and those for which it is the first match in its facet.

    A rule with no matches is unused; one that matches but is never first is shadowed by earlier rules.
    Patterns are evaluated only against distinct user agents.
    """
    tables = Dataset(spark, data)
    rule_table = tables[AGENT_RULES.name]
    agent_counts = materialize(tables[EVENTS.name].groupBy("user_agent").count())

    def match_rules(rules: list[AgentRule]) -> DataFrame:
        matches = F.array(
            *(
                F.when(
                    matches_pattern(rule.regex, F.col("user_agent")), F.lit(rule.regex)
                )
                for rule in rules
            )
        )
        return agent_counts.withColumn(
            "regex", F.explode(F.array_compact(matches.cast("array<string>")))
        )

    agent_matches = (
        stack(
            [
                match_rules([]),
                *(
                    materialize(match_rules(batch))
                    for batch in batch_rules(read_rules(rule_table))
                ),
            ]
        )
        .distinct()
        .join(rule_table, "regex")
        .selectExpr(
            "rule_id",
            "count",
            "rule_id = min(rule_id) OVER (PARTITION BY user_agent, facet) AS decides",
        )
    )
    rule_counts = agent_matches.groupBy("rule_id").agg(
        F.expr("sum(count) AS matched_rows"),
        F.expr("sum(if(decides, count, 0)) AS decided_rows"),
    )
    return rule_table.join(rule_counts, "rule_id", "left").fillna(0)
