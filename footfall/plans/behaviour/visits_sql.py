"""DuckDB reference queries for sessionization and visit metrics."""

from footfall.functions.expressions_sql import VALID_TIME_SQL
from footfall.plans.decoding.events_sql import DEDUPLICATED_EVENTS

TIMED_EVENTS_SQL = f"""(
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY time_stamp, id) AS step
    FROM {DEDUPLICATED_EVENTS} WHERE device_id IS NOT NULL AND {VALID_TIME_SQL})"""

SESSIONIZED_EVENTS_SQL = f"""(
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800) OVER (PARTITION BY device_id ORDER BY step) AS visit_no
    FROM (SELECT *, time_stamp - lag(time_stamp) OVER (PARTITION BY device_id ORDER BY step) AS pause
          FROM {TIMED_EVENTS_SQL}))"""

VISIT_SESSIONS_SQL = f"""
SELECT device_id, visit_no::INT AS visit_no, min(time_stamp) AS started_at, max(time_stamp) AS ended_at,
       count(*) AS events, count(DISTINCT product_id) AS products, first(store_id ORDER BY step) AS store_id,
       first(current_url ORDER BY step) AS landing_url, last(current_url ORDER BY step) AS exit_url
FROM {SESSIONIZED_EVENTS_SQL} GROUP BY device_id, visit_no"""

PURCHASE_FUNNEL_SQL = f"""
WITH visits AS (
    SELECT first(store_id ORDER BY step) AS store_id, first(show_recommendation ORDER BY step) AS show_recommendation,
           string_agg(CASE collection WHEN 'product_view' THEN 'V' WHEN 'cart_add' THEN 'C'
                                      WHEN 'checkout' THEN 'P' ELSE '-' END ORDER BY step) AS path
    FROM {SESSIONIZED_EVENTS_SQL} GROUP BY device_id, visit_no)
SELECT store_id, show_recommendation, count(*) AS visits, count(*) FILTER (path LIKE '%V%') AS viewed,
       count(*) FILTER (path LIKE '%V%C%') AS carted, count(*) FILTER (path LIKE '%V%C%P%') AS checked_out,
       checked_out / nullif(viewed, 0) AS conversion
FROM visits GROUP BY store_id, show_recommendation"""

WEEKLY_RETENTION_SQL = f"""
WITH weeks AS (
    SELECT device_id, date_trunc('week', make_timestamp(time_stamp * 1000000))::DATE AS week FROM {TIMED_EVENTS_SQL}
), cohorts AS (
    SELECT device_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_devices
    FROM weeks GROUP BY device_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT device_id) AS devices,
       cohort_devices, devices / cohort_devices AS retention
FROM weeks JOIN cohorts USING (device_id) GROUP BY cohort_week, week, cohort_devices"""

ABANDONED_CARTS_SQL = f"""
WITH adds AS (
    SELECT device_id, visit_no, product_id,
           bool_and(EXISTS (SELECT 1 FROM {SESSIONIZED_EVENTS_SQL} later
                            WHERE later.device_id = e.device_id AND later.visit_no = e.visit_no
                              AND later.step > e.step AND later.collection = 'checkout')) AS paid
    FROM {SESSIONIZED_EVENTS_SQL} e WHERE collection = 'cart_add' AND product_id IS NOT NULL
    GROUP BY device_id, visit_no, product_id)
SELECT product_id, count(*) AS carts, count(*) FILTER (NOT paid) AS abandoned, abandoned / carts AS abandoned_share
FROM adds GROUP BY product_id"""
