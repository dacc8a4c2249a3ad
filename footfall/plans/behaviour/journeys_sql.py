"""DuckDB reference queries for the attribution and click path jobs."""

from footfall.functions.expressions_sql import url_domain_sql
from footfall.plans.behaviour.visits_sql import TIMED_EVENTS_SQL

CHECKOUT_ATTRIBUTION_SQL = f"""
WITH timed AS {TIMED_EVENTS_SQL},
touches AS (
    SELECT *, {url_domain_sql("referrer_url")} AS source FROM timed
    WHERE source <> '' AND source IS DISTINCT FROM {url_domain_sql("current_url")})
SELECT c.id AS checkout_id, c.device_id, t.id AS touch_id, t.source AS source_domain,
       c.time_stamp - t.time_stamp AS seconds_to_checkout
FROM timed c
LEFT JOIN touches t ON t.device_id = c.device_id AND t.step <= c.step AND t.time_stamp >= c.time_stamp - 604800
WHERE c.collection = 'checkout'
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY t.step DESC) = 1"""

NAVIGATION_ROOTS_SQL = f"""
WITH RECURSIVE timed AS {TIMED_EVENTS_SQL},
links AS MATERIALIZED (
    SELECT e.id, e.referrer_url, arg_max(p.id, p.step) AS parent_id
    FROM timed e
    LEFT JOIN timed p ON p.device_id = e.device_id AND p.current_url = nullif(e.referrer_url, '') AND p.step < e.step
    GROUP BY ALL
), paths AS (
    SELECT id, parent_id, id AS root_id, 0 AS depth, {url_domain_sql("referrer_url")} AS entry_domain
    FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT l.id, l.parent_id, root_id, depth + 1, entry_domain FROM links l JOIN paths p ON l.parent_id = p.id)
SELECT * FROM paths"""
