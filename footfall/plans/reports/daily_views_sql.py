"""DuckDB reference query for the daily product views table."""

from footfall.functions.expressions_sql import parse_timestamp_sql
from footfall.plans.decoding.events_sql import DEDUPLICATED_EVENTS

UPSERT_DAILY_PRODUCT_VIEWS_SQL = f"""
WITH all_views AS (
    SELECT event_ts, product_id, false AS is_new FROM fact_product_view JOIN dim_product USING (product_key)
    UNION ALL
    SELECT {parse_timestamp_sql("local_time")}, product_id, true FROM {DEDUPLICATED_EVENTS}
    WHERE id NOT IN (SELECT view_id FROM fact_product_view))
SELECT event_ts::DATE AS event_date, product_id, count(*) AS views,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change
FROM all_views WHERE event_ts IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""
