"""Sessionization and visit metrics. A visit is a device's session, ended by an inactivity timeout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.times import SECONDS_PER_DAY, is_valid_event_time
from footfall.operators.dedupe import dedupe_by_event_id
from footfall.operators.joins import LookupTable, join_lookups
from footfall.operators.sequences import SkewAwareWindow
from footfall.schemas import EVENTS
from footfall.scratch import materialize
from footfall.sources.warehouse import Dataset

SESSION_TIMEOUT_SECONDS = 1800

# Chronological sort order of a device's events, with the id as tiebreaker.
DEVICE_ORDER = ("time_stamp", "id")


def has_device_and_valid_time() -> Column:
    """Return a predicate for events with the device id and valid timestamp needed to order them per device."""
    return F.isnotnull("device_id") & is_valid_event_time("time_stamp")


def get_timed_events(events_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated events that have a device id and a valid timestamp, including ``extra_cols``."""
    return dedupe_by_event_id(events_df, "device_id", "time_stamp", *extra_cols).where(
        has_device_and_valid_time()
    )


def sessionize_events(
    events_df: DataFrame, *extra_cols: str, **lag_exprs: Column
) -> SkewAwareWindow:
    """Add a per-device session number, ``visit_no``, and the previous non-null value of each of ``lag_exprs``."""
    device_window = SkewAwareWindow.of(
        get_timed_events(events_df, *extra_cols),
        ["device_id"],
        DEVICE_ORDER,
        events_df.where(has_device_and_valid_time()),
    )
    new_session_flag = F.expr(
        f"if(time_stamp - previous_time <= {SESSION_TIMEOUT_SECONDS}, 0, 1)"
    )
    return device_window.previous(
        previous_time=F.col("time_stamp"), **lag_exprs
    ).running_sum(visit_no=new_session_flag)


def first_event_values(*columns: str) -> Column:
    """Aggregate to a struct of the earliest event's column values, including nulls."""
    return F.min_by(F.struct(*columns), F.struct(*DEVICE_ORDER))


def event_position_if(collection: str) -> Column:
    """Return the event's ``DEVICE_ORDER`` sort key if it belongs to ``collection``, otherwise null."""
    return F.when(F.col("collection") == collection, F.struct(*DEVICE_ORDER))


def visit_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Return each device's sessions with their landing and exit pages, using a 30-minute inactivity timeout."""
    device_window = sessionize_events(
        Dataset(spark, data)[EVENTS.name], "product_id", "store_id", "current_url"
    )
    return (
        device_window.rows.groupBy("device_id", "visit_no")
        .agg(
            F.min("time_stamp").alias("started_at"),
            F.max("time_stamp").alias("ended_at"),
            F.count("*").alias("events"),
            F.count_distinct("product_id").alias("products"),
            first_event_values("store_id", "current_url").alias("landing"),
            F.max_by("current_url", F.struct(*DEVICE_ORDER)).alias("exit_url"),
        )
        .selectExpr(
            "device_id",
            "int(visit_no) AS visit_no",
            "started_at",
            "ended_at",
            "events",
            "products",
            "landing.store_id",
            "landing.current_url AS landing_url",
            "exit_url",
        )
    )


def purchase_funnel(spark: SparkSession, data: str) -> DataFrame:
    """Count sessions at each funnel stage (product view, cart add, checkout) by store and recommendation flag.

    A session completes the funnel if the last cart add before any of its checkouts follows its first
    product view. This needs only min/max aggregates, so a session's events are never collected into a list.
    """
    group_cols = ["store_id", "show_recommendation"]
    device_window = sessionize_events(
        Dataset(spark, data)[EVENTS.name],
        *group_cols,
        "collection",
        last_cart=event_position_if("cart_add"),
    )
    sessions_df = device_window.rows.groupBy("device_id", "visit_no").agg(
        first_event_values(*group_cols).alias("landing"),
        F.min(event_position_if("product_view")).alias("first_view"),
        F.max(event_position_if("cart_add")).alias("last_cart"),
        F.expr("max(if(collection = 'checkout', last_cart, NULL)) AS last_cart_paid"),
    )
    return (
        sessions_df.select("landing.*", "first_view", "last_cart", "last_cart_paid")
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS visits"),
            F.expr("count(first_view) AS viewed"),
            F.expr("count_if(first_view < last_cart) AS carted"),
            F.expr("count_if(first_view < last_cart_paid) AS checked_out"),
        )
        .withColumn("conversion", F.try_divide("checked_out", "viewed"))
    )


def abandoned_carts(spark: SparkSession, data: str) -> DataFrame:
    """For each product, count the sessions that added it to the cart and those with no subsequent checkout."""
    session_key = ["device_id", "visit_no"]
    events_df = sessionize_events(
        Dataset(spark, data)[EVENTS.name], "collection", "product_id"
    ).rows
    cart_events_df = materialize(
        events_df.where(
            "collection = 'checkout' OR collection = 'cart_add' AND product_id IS NOT NULL"
        )
    )
    checkouts_df = cart_events_df.groupBy(*session_key).agg(
        F.max(event_position_if("checkout")).alias("last_checkout")
    )
    cart_adds_df = (
        cart_events_df.groupBy(*session_key, "product_id")
        .agg(F.max(event_position_if("cart_add")).alias("last_add"))
        .dropna()
    )
    return (
        join_lookups(
            cart_adds_df,
            LookupTable(checkouts_df, session_key),
            spread_by=["product_id"],
            profile=cart_events_df,
        )
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS carts"),
            F.expr("count(*) - count_if(last_add < last_checkout) AS abandoned"),
        )
        .withColumn("abandoned_share", F.col("abandoned") / F.col("carts"))
    )


def weekly_retention(spark: SparkSession, data: str) -> DataFrame:
    """Compute weekly retention for device cohorts defined by first active week. Weeks start on Monday, UTC."""
    event_date = F.date_from_unix_date(F.expr(f"int(time_stamp DIV {SECONDS_PER_DAY})"))
    activity_df = get_timed_events(Dataset(spark, data)[EVENTS.name]).select(
        "device_id", F.date_sub(event_date, F.weekday(event_date)).alias("week")
    )
    # Partitions of both windows hold one row per week, so their size is bounded by the number of weeks.
    return (
        activity_df.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("device_id")))
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS weeks_since"),
        )
        .agg(F.count("*").alias("devices"))
        .withColumn(
            "cohort_devices", F.max("devices").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("devices") / F.col("cohort_devices"))
    )
