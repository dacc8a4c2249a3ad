"""DuckDB reference queries for key resolution and the fact merge."""

from footfall.functions.expressions_sql import dedupe_by_arrival_sql
from footfall.plans.decoding.events_sql import ENRICHED_EVENTS


def fact_rows_sql(events: str, prefix: str = "") -> str:
    """Build a subquery of fact rows from enriched events, looking up keys in dimensions prefixed with ``prefix``."""
    return f"""(
        SELECT id AS view_id, date_key, product_key, store_key, location_key, device_key, referrer_key, event_ts,
               event_hour, time_stamp, current_url, referrer_url, ip AS ip_address, collection, api_version
        FROM {dedupe_by_arrival_sql(events)}
        LEFT JOIN {prefix}dim_product USING (product_id)
        LEFT JOIN {prefix}dim_store USING (store_id)
        LEFT JOIN {prefix}dim_location ON ip_address = ip
        LEFT JOIN {prefix}dim_device USING (browser, os, device_type)
        LEFT JOIN {prefix}dim_referrer USING (referrer_domain))"""


RESOLVE_FACT_KEYS_SQL = f"""
SELECT view_id, date_key, product_key, store_key, location_key, device_key, referrer_key
FROM {fact_rows_sql(ENRICHED_EVENTS)}"""

# Exclude ingested_at because its value for new facts depends on when the job runs.
MERGED_FACTS_WITHOUT_LOAD_TIME_SQL = f"""
WITH valid AS (
    SELECT * FROM staged_facts
    WHERE (date_key IS NULL OR date_key IN (SELECT date_key FROM dim_date))
      AND (product_key IS NULL OR product_key IN (SELECT product_key FROM dim_product))
      AND (store_key IS NULL OR store_key IN (SELECT store_key FROM dim_store))
      AND (location_key IS NULL OR location_key IN (SELECT location_key FROM dim_location))
      AND (device_key IS NULL OR device_key IN (SELECT device_key FROM dim_device))
      AND (referrer_key IS NULL OR referrer_key IN (SELECT referrer_key FROM dim_referrer)))
SELECT * EXCLUDE (ingested_at), false AS is_new FROM fact_product_view
UNION ALL BY NAME
SELECT * EXCLUDE (msg_partition, msg_offset, msg_time), true AS is_new
FROM {dedupe_by_arrival_sql("valid", "view_id")} ANTI JOIN fact_product_view USING (view_id)"""
