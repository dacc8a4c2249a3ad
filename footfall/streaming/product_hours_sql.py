"""DuckDB reference query for the expected hourly view counts per product."""

from footfall.functions.expressions_sql import VALID_TIME_SQL
from footfall.plans.decoding.messages_sql import PARSE_EVENTS_SQL

STREAM_HOURLY_PRODUCT_VIEWS_SQL = f"""
SELECT make_timestamp(time_stamp // 3600 * 3600000000) AS hour_start, product_id, count(DISTINCT id) AS views
FROM ({PARSE_EVENTS_SQL}) WHERE id IS NOT NULL AND product_id IS NOT NULL AND {VALID_TIME_SQL} GROUP BY ALL"""
