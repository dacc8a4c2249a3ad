"""Dashboard metrics and rankings precomputed for every day, country and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.frames import stack
from footfall.operators.ranking import rank_all, top_per_group
from footfall.plans.reports.counting import count_views, get_dated_facts
from footfall.plans.reports.dashboard import (
    STORES_BY_COUNTRY,
    TOP_COUNTRIES,
    TOP_PRODUCTS,
    TOP_REFERRERS,
)
from footfall.schemas import DIM_PRODUCT, FACT
from footfall.sources.warehouse import Dataset

_DAILY_LEADERBOARDS = {
    "product": TOP_PRODUCTS,
    "country": TOP_COUNTRIES,
    "referrer": TOP_REFERRERS,
}


def daily_leaderboards(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 10 products, top 10 countries and top 5 referrers for each event date."""
    star = Dataset(spark, data)
    facts = get_dated_facts(star)
    leaderboards = []
    for name, report in _DAILY_LEADERBOARDS.items():
        counts = count_views(star, ["event_date", *report.labels], facts).toDF(
            "event_date", "label", "views"
        )
        top_n = top_per_group(
            counts, ["event_date"], [F.desc("views"), "label"], report.limit
        )
        leaderboards.append(
            top_n.select(
                "event_date", F.lit(name).alias("board"), "place", "label", "views"
            )
        )
    return stack(leaderboards)


def top_stores_every_country(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 10 stores by views per country, with each store's share of that country's views."""
    counts = count_views(Dataset(spark, data), ["country_code", "store_id"])
    top_n = top_per_group(
        counts, ["country_code"], [F.desc("views"), "store_id"], STORES_BY_COUNTRY.limit
    )
    totals = counts.groupBy("country_code").agg(F.sum("views").alias("country_views"))
    return top_n.join(totals, "country_code").selectExpr(
        "country_code", "store_id", "place", "views", "views / country_views AS share"
    )


def hourly_views_every_product(spark: SparkSession, data: str) -> DataFrame:
    """Return 24 hour-of-day view counts and the peak hour for each product, including products with no views."""
    star = Dataset(spark, data)
    hourly_counts_sql = ", ".join(
        f"count_if(event_hour = {hour})" for hour in range(24)
    )
    measures = (
        F.expr("count(*) AS facts"),
        F.expr(f"array({hourly_counts_sql}) AS hours"),
    )
    hourly_counts = star[FACT.name].groupBy("product_key").agg(*measures)
    products = (
        star[DIM_PRODUCT.name]
        .join(hourly_counts, "product_key", "left")
        .selectExpr(
            "product_id",
            "coalesce(facts, 0) AS views",
            "coalesce(hours, array_repeat(0L, 24)) AS views_by_hour",
        )
    )
    return products.selectExpr(
        "*",
        "aggregate(views_by_hour, views, (rest, in_hour) -> rest - in_hour) AS views_without_hour",
        "int(array_position(views_by_hour, nullif(array_max(views_by_hour), 0)) - 1) AS peak_hour",
    )


def product_view_ranking(spark: SparkSession, data: str) -> DataFrame:
    """Rank all products by views, with a cumulative share that shows how concentrated the traffic is."""
    star = Dataset(spark, data)
    counts = star[FACT.name].groupBy("product_key").count()
    products = star[DIM_PRODUCT.name].join(counts, "product_key", "left")
    views = products.selectExpr("product_id", "coalesce(count, 0) AS views")
    ranking = rank_all(views, [F.desc("views"), "product_id"], weights=["views"])
    return ranking.rows(running="views").select(
        "product_id",
        "views",
        "place",
        F.col("running_total").alias("running_views"),
        F.try_divide("running_total", F.lit(ranking.total("views"))).alias(
            "running_share"
        ),
    )


def trending_products(
    spark: SparkSession, data: str, days: int = 7, limit: int = 10
) -> DataFrame:
    """Return, for each date, the products whose views most exceed their average over the preceding ``days`` days."""
    star = Dataset(spark, data)
    daily_counts = count_views(
        star, ["event_date", "product_id"], get_dated_facts(star)
    )
    lookback_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-days, -1)
    )
    trending = (
        daily_counts.withColumn(
            "prior_views", F.coalesce(F.sum("views").over(lookback_window), F.lit(0))
        )
        .withColumn("gain", F.col("views") * days - F.col("prior_views"))
        .where("gain > 0")
    )
    top_n = top_per_group(
        trending, ["event_date"], [F.desc("gain"), "product_id"], limit
    )
    return top_n.select(
        "event_date", "product_id", "place", "views", "prior_views", "gain"
    )
