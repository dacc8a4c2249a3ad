"""Site history and traffic burst detection per IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.times import SECONDS_PER_HOUR, is_valid_event_time
from footfall.functions.urls import domain_country, url_domain
from footfall.operators.dedupe import dedupe_by_event_id
from footfall.operators.sequences import SkewAwareWindow
from footfall.schemas import ARRIVAL_ORDER, EVENTS, FACT
from footfall.scratch import new_folder_path
from footfall.sources.table import Table
from footfall.sources.warehouse import Dataset

_RATE_WINDOW_SECONDS = 60


def build_site_history(events_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of an IP's consecutive events on one domain, in arrival order."""
    domain_events_df = dedupe_by_event_id(
        events_df.withColumn("domain", url_domain("current_url")),
        "ip",
        "domain",
        *ARRIVAL_ORDER,
    )
    domain_events_df = domain_events_df.where("ip IS NOT NULL AND domain <> ''").drop(
        "id"
    )
    versioned_df = (
        SkewAwareWindow.of(
            domain_events_df,
            ["ip"],
            ARRIVAL_ORDER,
            profile=events_df.where("ip IS NOT NULL"),
        )
        .previous(last_domain=F.col("domain"))
        .running_sum(version=F.expr("if(domain = last_domain, 0, 1)"))
        .rows
    )
    # Emit each domain change twice: once to open the new version and once to close the previous one.
    exploded_df = versioned_df.withColumn(
        "closes", F.expr("explode(if(domain <> last_domain, array(0, 1), array(0)))")
    )
    return (
        exploded_df.groupBy("ip", F.expr("int(version - closes) AS version"))
        .agg(
            F.expr("min(domain) FILTER (WHERE closes = 0) AS domain"),
            F.expr("min(msg_time) AS valid_from"),
            F.expr("min(msg_time) FILTER (WHERE closes = 1) AS valid_to"),
            F.expr("count_if(closes = 0) AS events"),
        )
        .withColumn("country_code", domain_country("domain"))
        .selectExpr(
            "ip AS ip_address",
            "version",
            "domain",
            "country_code",
            "valid_from",
            "valid_to",
            "events",
        )
    )


def location_history(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Write each IP address's site history with validity intervals, which the location dimension does not retain."""
    history_table = Table(spark, target or new_folder_path(spark, "location-history"))
    history_table.replace(build_site_history(Dataset(spark, data)[EVENTS.name]))
    return history_table.read()


def burst_addresses(spark: SparkSession, data: str, min_rate: int = 20) -> DataFrame:
    """Find likely bots: IP addresses that sent at least ``min_rate`` events within any one minute.

    Facts are counted per second, then summed over a sliding window partitioned by IP and hour. The last
    minute of each hour is replicated into the next, so no window partition exceeds 3,659 rows.
    """
    facts_df = Dataset(spark, data)[FACT.name].where(
        F.isnotnull("ip_address") & is_valid_event_time("time_stamp")
    )
    event_hour_sql = f"time_stamp DIV {SECONDS_PER_HOUR}"
    overlap_hour_sql = (
        f"(time_stamp + {_RATE_WINDOW_SECONDS - 1}) DIV {SECONDS_PER_HOUR}"
    )
    window = (
        Window.partitionBy("ip_address", "hour")
        .orderBy("time_stamp")
        .rangeBetween(1 - _RATE_WINDOW_SECONDS, 0)
    )
    rates_df = (
        facts_df.groupBy("ip_address", "time_stamp")
        .agg(F.count("*").alias("views"))
        .withColumn(
            "hour", F.expr(f"explode(sequence({event_hour_sql}, {overlap_hour_sql}))")
        )
        .withColumn("rate", F.sum("views").over(window))
        .where(f"hour = {event_hour_sql}")
    )
    return (
        rates_df.groupBy("ip_address")
        .agg(
            F.max("rate").alias("peak_rate"),
            F.expr("max_by(time_stamp, struct(rate, -time_stamp)) AS peak_at"),
            F.sum(F.when(F.col("rate") >= min_rate, F.col("views"))).alias(
                "burst_views"
            ),
            F.sum("views").alias("views"),
        )
        .where(F.col("peak_rate") >= min_rate)
    )
