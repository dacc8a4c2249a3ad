"""DuckDB reference queries for the IP address jobs."""

from footfall.functions.expressions_sql import (
    VALID_TIME_SQL,
    domain_country_sql,
    url_domain_sql,
)
from footfall.plans.decoding.events_sql import DEDUPLICATED_EVENTS

LOCATION_HISTORY_SQL = f"""
WITH sited AS (
    SELECT ip, msg_time, {url_domain_sql("current_url")} AS domain,
           row_number() OVER (PARTITION BY ip ORDER BY msg_time, msg_partition, msg_offset) AS step
    FROM {DEDUPLICATED_EVENTS} WHERE ip IS NOT NULL AND domain <> ''
), runs AS (
    SELECT ip, domain, min(step) AS first_step, min(msg_time) AS valid_from, count(*) AS events
    FROM (SELECT *, step - row_number() OVER (PARTITION BY ip, domain ORDER BY step) AS run FROM sited)
    GROUP BY ip, domain, run)
SELECT ip AS ip_address, (row_number() OVER w)::INT AS version, domain, {domain_country_sql("domain")} AS country_code,
       valid_from, lead(valid_from) OVER w AS valid_to, events
FROM runs WINDOW w AS (PARTITION BY ip ORDER BY first_step)"""

BURST_ADDRESSES_SQL = f"""
WITH rates AS (
    SELECT ip_address, time_stamp,
           count(*) OVER (PARTITION BY ip_address ORDER BY time_stamp RANGE 59 PRECEDING) AS rate
    FROM fact_product_view WHERE ip_address IS NOT NULL AND {VALID_TIME_SQL})
SELECT ip_address, max(rate) AS peak_rate, first(time_stamp ORDER BY rate DESC, time_stamp) AS peak_at,
       count(*) FILTER (rate >= 20) AS burst_views, count(*) AS views
FROM rates GROUP BY ip_address HAVING peak_rate >= 20"""
