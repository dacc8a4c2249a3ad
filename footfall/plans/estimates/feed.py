"""Heavy hitters and arrival delays in the event feed, computed in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import epoch_seconds, is_valid_event_time
from footfall.functions.urls import url_domain
from footfall.operators.dedupe import dedupe_by_event_id
from footfall.schemas import EVENTS
from footfall.sources.warehouse import Dataset

# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """For each string column, return the non-null values that occur in at least ``min_share`` of the rows.

    The first pass keeps ``2 / min_share`` Misra-Gries counters per column, which guarantees no false
    negatives. This bounded candidate set is broadcast, and a second pass counts only those values.
    """
    columns = df.columns
    candidates = (
        df.freqItems(columns, support=min_share / 2)
        .toDF(*columns)
        .unpivot([], columns, "field_name", "field_values")
        .select("field_name", F.explode("field_values").alias("field_value"))
    )
    return (
        df.unpivot([], columns, "field_name", "field_value")
        .join(F.broadcast(candidates), ["field_name", "field_value"], "left_semi")
        .groupBy("field_name", "field_value")
        .agg(F.count("*").alias("estimated_rows"))
        .where(F.col("estimated_rows") / df.agg(F.count("*")).scalar() >= min_share)
    )


def approx_heavy_hitters(
    spark: SparkSession, data: str, min_share: float = 0.01
) -> DataFrame:
    """Return the products, IP addresses and referrer domains that occur in at least ``min_share`` of event rows."""
    events = Dataset(spark, data)[EVENTS.name]
    tracked_values = events.select(
        "product_id", "ip", url_domain("referrer_url").alias("referrer_domain")
    )
    return frequent_values(tracked_values, min_share)


def approx_arrival_delay(spark: SparkSession, data: str) -> DataFrame:
    """Return approximate percentiles and the maximum of the send-to-arrival delay in seconds, per arrival date."""
    events = dedupe_by_event_id(
        Dataset(spark, data)[EVENTS.name], "msg_time", "time_stamp"
    )
    delay = epoch_seconds("msg_time") - F.col("time_stamp")
    return (
        events.where(is_valid_event_time("time_stamp"))
        .groupBy(F.to_date("msg_time").alias("arrival_date"))
        .agg(
            F.count("*").alias("events"),
            F.percentile_approx(delay, [0.5, 0.95, 0.99], _RANK_ACCURACY).alias("p"),
            F.max(delay).alias("max_delay"),
        )
        .selectExpr(
            "arrival_date",
            "events",
            "p[0] AS p50",
            "p[1] AS p95",
            "p[2] AS p99",
            "max_delay",
        )
    )
