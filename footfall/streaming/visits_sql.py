"""DuckDB reference query for the expected final state of the streaming visits table."""

from footfall.functions.expressions_sql import VALID_TIME_SQL

STREAM_VISIT_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT *, time_stamp - lag(time_stamp) OVER (PARTITION BY device_id ORDER BY time_stamp) AS pause
    FROM view_events WHERE id IS NOT NULL AND device_id IS NOT NULL AND {VALID_TIME_SQL}
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY device_id ORDER BY time_stamp) AS visit FROM pauses)
SELECT device_id, min(time_stamp) AS started_at, max(time_stamp) AS ended_at, count(DISTINCT id) AS events,
       count(*) FILTER (collection = 'cart_add') > 0 AS has_cart
FROM numbered GROUP BY device_id, visit"""
