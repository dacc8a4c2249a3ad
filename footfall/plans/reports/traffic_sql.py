"""DuckDB reference queries for the traffic reports."""

from footfall.functions.expressions_sql import domain_country_sql, url_domain_sql

CALENDAR_ROLLUP_SQL = """
SELECT CASE grouping(year, month, day, hour)
           WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'month' WHEN 7 THEN 'year' ELSE 'total' END AS level,
       year, month, day, hour,
       count(*) AS views, count(DISTINCT location_key) AS visitors, count(DISTINCT product_key) AS products
FROM fact_product_view JOIN dim_date USING (date_key)
GROUP BY ROLLUP (year, month, day, hour) HAVING views > 0"""

TRAFFIC_CUBE_SQL = """
SELECT grouping(country_code, store_id, device_type)::INT AS rolled_up, country_code, store_id, device_type,
       count(*) AS views, count(DISTINCT f.ip_address) AS visitors
FROM fact_product_view f
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_store USING (store_key)
LEFT JOIN dim_device USING (device_key)
GROUP BY CUBE (country_code, store_id, device_type) HAVING views > 0"""

HOURLY_TRAFFIC_SPIKES_SQL = """
WITH counts AS (
    SELECT country_code, event_ts::DATE AS day, hour(event_ts) AS hour, count(*) AS n
    FROM fact_product_view JOIN dim_location USING (location_key)
    WHERE event_ts IS NOT NULL AND country_code IS NOT NULL GROUP BY ALL
), all_hours AS (SELECT *, unnest(range(24)) AS hour FROM (SELECT DISTINCT country_code, day FROM counts))
SELECT country_code, day + to_hours(hour) AS hour_start, coalesce(n, 0) AS views,
       median(views) OVER (PARTITION BY country_code, hour) AS usual_views
FROM all_hours LEFT JOIN counts USING (country_code, day, hour)
QUALIFY views >= 10 AND views > 3 * usual_views"""

TRAFFIC_SOURCE_MIX_SQL = f"""
WITH classed AS (
    SELECT store_id, referrer_domain,
           CASE WHEN referrer_domain IS NULL OR referrer_domain = '' THEN 'direct'
                WHEN referrer_domain = {url_domain_sql("current_url")} THEN 'internal' ELSE 'external' END AS source
    FROM fact_product_view JOIN dim_store USING (store_key) LEFT JOIN dim_referrer USING (referrer_key))
SELECT store_id, count(*) AS views, count(*) FILTER (source = 'direct') AS direct_views,
       count(*) FILTER (source = 'internal') AS internal_views, count(*) FILTER (source = 'external') AS external_views,
       (SELECT referrer_domain FROM classed WHERE store_id = c.store_id AND source = 'external'
        GROUP BY referrer_domain ORDER BY count(*) DESC, referrer_domain LIMIT 1) AS top_external
FROM classed c GROUP BY store_id"""

COUNTRY_MISATTRIBUTION_SQL = f"""
WITH countries AS (
    SELECT country_code AS stored_country, {domain_country_sql("page")} AS visited_country
    FROM (SELECT location_key, {url_domain_sql("current_url")} AS page FROM fact_product_view)
    LEFT JOIN dim_location USING (location_key))
SELECT *, count(*) AS views, stored_country IS NOT DISTINCT FROM visited_country AS agrees,
       count(*) / sum(count(*)) OVER (PARTITION BY stored_country) AS share
FROM countries GROUP BY stored_country, visited_country"""
