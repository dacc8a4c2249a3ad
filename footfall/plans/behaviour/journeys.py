"""Last-touch checkout attribution and click path reconstruction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import SECONDS_PER_WEEK
from footfall.functions.urls import url_domain
from footfall.operators.forest import find_roots
from footfall.operators.sequences import SkewAwareWindow
from footfall.plans.behaviour.visits import (
    DEVICE_ORDER,
    has_device_and_valid_time,
    get_timed_events,
)
from footfall.schemas import EVENTS
from footfall.scratch import materialize
from footfall.sources.warehouse import Dataset


def checkout_attribution(
    spark: SparkSession, data: str, max_seconds: int = SECONDS_PER_WEEK
) -> DataFrame:
    """Attribute each checkout to its device's last external referrer within a ``max_seconds`` lookback window.

    The last touch is forward-filled per device, which avoids joining checkouts to touches.
    """
    raw_df = Dataset(spark, data)[EVENTS.name]
    with_source_df = raw_df.withColumns(
        {"page": url_domain("current_url"), "referrer": url_domain("referrer_url")}
    ).selectExpr(
        "*",
        "if(referrer <> '' AND NOT referrer <=> page, referrer, NULL) AS source",
        "collection = 'checkout' AS pays",
    )
    is_checkout_or_touch = F.expr("pays OR source IS NOT NULL")
    events_df = get_timed_events(with_source_df, "source", "pays").where(
        is_checkout_or_touch
    )

    touch = F.when(F.isnotnull("source"), F.struct("id", "source", "time_stamp"))
    device_window = SkewAwareWindow.of(
        events_df,
        ["device_id"],
        DEVICE_ORDER,
        profile=raw_df.where(has_device_and_valid_time()),
    )
    last_touch = F.coalesce(touch, F.col("earlier_touch"))
    return (
        device_window.previous(earlier_touch=touch)
        .rows.where("pays")
        .withColumn(
            "touch",
            F.when(
                F.col("time_stamp") - last_touch["time_stamp"] <= max_seconds,
                last_touch,
            ),
        )
        .selectExpr(
            "id AS checkout_id",
            "device_id",
            "touch.id AS touch_id",
            "touch.source AS source_domain",
            "time_stamp - touch.time_stamp AS seconds_to_checkout",
        )
    )


def with_parent_page(events_df: DataFrame) -> DataFrame:
    """Return timed events with ``parent_id``, the device's most recent prior event on the referrer URL.

    Each event is unpivoted into a page row and a referrer row, and the latter takes the last page row's id
    for that URL. An event's referrer row sorts before its page row, so a reload is not its own parent.
    """

    def unpivot_urls(df: DataFrame) -> DataFrame:
        stack_sql = "stack(2, current_url, true, referrer_url, false) AS (url, is_page)"
        return df.selectExpr("device_id", *DEVICE_ORDER, stack_sql).where(
            "NOT is_page OR url <> ''"
        )

    urls_df = unpivot_urls(get_timed_events(events_df, "current_url", "referrer_url"))
    profile_df = unpivot_urls(events_df.where(has_device_and_valid_time()))
    url_window = SkewAwareWindow.of(
        urls_df, ["device_id", "url"], [*DEVICE_ORDER, "is_page"], profile_df
    )
    linked_df = url_window.previous(
        parent_id=F.when(F.col("is_page"), F.col("id"))
    ).rows.where("NOT is_page")
    return linked_df.selectExpr(
        "device_id", *DEVICE_ORDER, "url AS referrer_url", "parent_id"
    )


def navigation_roots(spark: SparkSession, data: str) -> DataFrame:
    """Return each event with the root event of its click path and the root's referrer domain."""
    linked_df = with_parent_page(Dataset(spark, data)[EVENTS.name])
    entry_domain = F.when(F.isnull("parent_id"), url_domain("referrer_url"))
    nodes_df = materialize(
        linked_df.withColumn("label", entry_domain).drop("referrer_url")
    )
    return find_roots(nodes_df, ["device_id", *DEVICE_ORDER]).selectExpr(
        "id",
        "parent_id",
        "root_id",
        "int(depth) AS depth",
        "root_label AS entry_domain",
    )
