"""Forecast one week of hourly views per country."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    timestamp_ntz_literal,
)
from footfall.plans.reports.counting import count_views
from footfall.schemas import FACT
from footfall.scratch import materialize
from footfall.sources.warehouse import Dataset

_HOURS_PER_WEEK = 7 * 24

# Views are bursty, so a reliable hour-of-day profile needs a large sample. At this many views,
# a country's own profile and the global profile have equal weight.
_PRIOR_VIEWS = 10_000


def forecast_hourly_views(
    spark: SparkSession,
    data: str,
    origin: datetime = datetime(2025, 3, 10),
    weeks: int = 3,
) -> DataFrame:
    """Return forecast and actual views per country for the 168 hours starting at ``origin``.

    The model is fitted on the preceding ``weeks`` weeks. It multiplies the country's mean daily views by a global
    weekday factor and an hour-of-day profile, which is shrunk toward the global profile for low-traffic countries.
    """
    origin_date = origin.date()
    star = Dataset(spark, data).star_between(
        origin_date - timedelta(weeks=weeks), origin_date + timedelta(weeks=1)
    )
    hour_offset = F.floor(
        (epoch_seconds("event_ts") - epoch_seconds(timestamp_ntz_literal(origin)))
        / SECONDS_PER_HOUR
    )
    facts = star[FACT.name].withColumn("hour", hour_offset)
    facts = facts.where(
        F.col("hour").between(-weeks * _HOURS_PER_WEEK, _HOURS_PER_WEEK - 1)
    )
    slot_views = materialize(
        count_views(star, ["country_code", "hour"], facts)
        .groupBy("country_code", F.expr(f"int(pmod(hour, {_HOURS_PER_WEEK})) AS slot"))
        .agg(
            F.expr("sum(if(hour < 0, views, 0)) AS past"),
            F.expr("sum(if(hour >= 0, views, 0)) AS actual_views"),
        )
    )
    weekday_factor, global_hour_share = _global_seasonality(slot_views)

    country_totals = (
        slot_views.groupBy("country_code")
        .agg(F.sum("past").alias("total"))
        .where("total > 0")
    )
    forecast_grid = country_totals.withColumn(
        "slot", F.expr(f"explode(sequence(0, {_HOURS_PER_WEEK - 1}))")
    )
    country_hour_views = F.sum("past").over(
        Window.partitionBy("country_code", F.col("slot") % 24)
    )
    smoothed_share = (country_hour_views + global_hour_share * _PRIOR_VIEWS) / (
        F.col("total") + _PRIOR_VIEWS
    )
    return (
        forecast_grid.join(slot_views, ["country_code", "slot"], "left")
        .fillna(0)
        .select(
            "country_code",
            (timestamp_ntz_literal(origin) + F.col("slot").cast("interval hour")).alias(
                "hour_start"
            ),
            "actual_views",
            (F.col("total") / (7 * weeks) * weekday_factor * smoothed_share).alias(
                "forecast_views"
            ),
        )
    )


def _global_seasonality(slot_views: DataFrame) -> tuple[Column, Column]:
    """Return each slot's global weekday factor (relative to an average day) and hourly share of daily views."""
    global_views = np.ones(_HOURS_PER_WEEK)
    for slot, views in slot_views.groupBy("slot").sum("past").collect():
        global_views[slot] += views
    shares = global_views.reshape(7, 24) / global_views.sum()
    weekday_factors = F.lit((7 * shares.sum(axis=1)).tolist())
    hour_shares = F.lit(shares.sum(axis=0).tolist())
    return weekday_factors[F.expr("int(slot DIV 24)")], hour_shares[F.col("slot") % 24]
