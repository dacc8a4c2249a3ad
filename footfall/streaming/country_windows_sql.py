"""DuckDB reference query for the expected sliding-window view counts per country."""

from footfall.functions.expressions_sql import (
    VALID_TIME_SQL,
    domain_country_sql,
    url_domain_sql,
)

STREAM_SLIDING_COUNTRY_VIEWS_SQL = f"""
WITH located AS (
    SELECT id, time_stamp // 900 - unnest(range(4)) AS quarter,
           CASE WHEN ip_address IS NULL THEN {domain_country_sql("page")} ELSE country_code END AS country_code
    FROM (SELECT *, {url_domain_sql("current_url")} AS page FROM view_events WHERE id IS NOT NULL AND {VALID_TIME_SQL})
    LEFT JOIN dim_location ON ip_address = ip)
SELECT make_timestamp(quarter * 900000000) AS window_start, country_code, count(DISTINCT id) AS views
FROM located WHERE country_code IS NOT NULL GROUP BY ALL"""
