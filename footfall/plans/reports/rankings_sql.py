"""DuckDB reference queries for the rankings."""

DAILY_LEADERBOARDS_SQL = """
WITH labelled AS (
    SELECT event_ts, 'product' AS board, product_id AS label FROM fact_product_view JOIN dim_product USING (product_key)
    UNION ALL SELECT event_ts, 'country', country_code FROM fact_product_view JOIN dim_location USING (location_key)
    UNION ALL SELECT event_ts, 'referrer', referrer_domain FROM fact_product_view JOIN dim_referrer USING (referrer_key)
), counts AS (
    SELECT event_ts::DATE AS event_date, board, label, count(*) AS views
    FROM labelled WHERE event_ts IS NOT NULL AND label IS NOT NULL GROUP BY ALL)
SELECT event_date, board, row_number() OVER (PARTITION BY event_date, board ORDER BY views DESC, label)::INT AS place,
       label, views
FROM counts QUALIFY place <= CASE board WHEN 'referrer' THEN 5 ELSE 10 END"""

TOP_STORES_EVERY_COUNTRY_SQL = """
SELECT country_code, store_id,
       row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, store_id)::INT AS place,
       count(*) AS views, count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS share
FROM fact_product_view JOIN dim_location USING (location_key) JOIN dim_store USING (store_key)
WHERE country_code IS NOT NULL GROUP BY country_code, store_id QUALIFY place <= 10"""

HOURLY_VIEWS_EVERY_PRODUCT_SQL = """
WITH hourly AS (
    SELECT product_key, product_id, event_hour, count(view_id) AS n
    FROM (SELECT *, unnest(range(24)) AS event_hour FROM dim_product)
    LEFT JOIN fact_product_view USING (product_key, event_hour) GROUP BY ALL
), totals AS (SELECT product_key, count(*) AS facts FROM fact_product_view GROUP BY ALL)
SELECT product_id, coalesce(facts, 0) AS views, list(n ORDER BY event_hour) AS views_by_hour,
       (views - sum(n))::BIGINT AS views_without_hour,
       (first(event_hour ORDER BY n DESC, event_hour) FILTER (n > 0))::INT AS peak_hour
FROM hourly LEFT JOIN totals USING (product_key) GROUP BY product_id, facts"""

PRODUCT_VIEW_RANKING_SQL = """
SELECT product_id, views, row_number() OVER w AS place, (sum(views) OVER w)::BIGINT AS running_views,
       running_views / nullif(sum(views) OVER (), 0) AS running_share
FROM (SELECT product_id, count(view_id) AS views
      FROM dim_product LEFT JOIN fact_product_view USING (product_key) GROUP BY ALL)
WINDOW w AS (ORDER BY views DESC, product_id)"""

TRENDING_PRODUCTS_SQL = """
WITH daily AS (
    SELECT event_ts::DATE AS event_date, product_id, count(*) AS views
    FROM fact_product_view JOIN dim_product USING (product_key) WHERE event_ts IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(views), 0)::BIGINT FROM daily
               WHERE product_id = d.product_id AND d.event_date - event_date BETWEEN 1 AND 7) AS prior_views
    FROM daily d)
SELECT event_date, product_id,
       row_number() OVER (PARTITION BY event_date ORDER BY 7 * views - prior_views DESC, product_id)::INT AS place,
       views, prior_views, 7 * views - prior_views AS gain
FROM compared WHERE gain > 0 QUALIFY place <= 10"""
