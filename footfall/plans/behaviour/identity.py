"""Cross-device identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.components import connected_components
from footfall.operators.dedupe import dedupe_by_event_id
from footfall.operators.joins import LookupTable, join_lookups
from footfall.schemas import EVENTS
from footfall.scratch import materialize
from footfall.sources.warehouse import Dataset


def visitor_identity_groups(spark: SparkSession, data: str) -> DataFrame:
    """Map each device to a visitor: a connected component of devices linked by shared email addresses.

    The minimum device id of each address is its anchor, and the other devices are linked only to it.
    The edge count is therefore linear, not quadratic, even for a placeholder address on a million devices.
    """
    events_df = dedupe_by_event_id(
        Dataset(spark, data)[EVENTS.name], "device_id", "email_address"
    )
    device_emails_df = materialize(
        events_df.where("device_id IS NOT NULL")
        .selectExpr("device_id", "nullif(lower(trim(email_address)), '') AS address")
        .distinct()
    )
    sign_ins_df = device_emails_df.where("address IS NOT NULL")
    anchors_df = sign_ins_df.groupBy("address").agg(F.min("device_id").alias("anchor"))
    edges_df = join_lookups(
        sign_ins_df, LookupTable(anchors_df, ["address"]), spread_by=["device_id"]
    )
    components_df = connected_components(
        edges_df.selectExpr("device_id AS a", "anchor AS b")
    ).toDF("device_id", "component")

    devices_df = materialize(
        device_emails_df.selectExpr("device_id", "0L AS anchored")
        .union(anchors_df.selectExpr("anchor", "1L"))
        .groupBy("device_id")
        .agg(F.sum("anchored").alias("anchored"))
        .join(components_df, "device_id", "left")
    )
    linked_df = devices_df.where("component IS NOT NULL")
    visitors_df = linked_df.groupBy("component").agg(
        F.min("device_id").alias("visitor_id"),
        F.count("*").alias("devices"),
        F.sum("anchored").alias("addresses"),
    )
    singletons_df = devices_df.where("component IS NULL").selectExpr(
        "device_id", "device_id AS visitor_id", "1L AS devices", "anchored AS addresses"
    )
    resolved_df = join_lookups(
        linked_df, LookupTable(visitors_df, ["component"]), spread_by=["device_id"]
    )
    return singletons_df.union(resolved_df.select(*singletons_df.columns))
