"""DuckDB reference queries for the dashboard. ``{0}`` is a placeholder for the star schema's table name prefix."""

_TOTAL_EVENTS = "SELECT count(*) AS total FROM {0}fact_product_view"

_TOP_PRODUCTS = """
SELECT product_id, count(*) AS views FROM {0}fact_product_view JOIN {0}dim_product USING (product_key)
GROUP BY ALL ORDER BY views DESC, product_id LIMIT 10"""

_TOP_COUNTRIES = """
SELECT country_code, count(*) AS views FROM {0}fact_product_view JOIN {0}dim_location USING (location_key)
WHERE country_code IS NOT NULL GROUP BY ALL ORDER BY views DESC, country_code LIMIT 10"""

_TOP_REFERRERS = """
SELECT referrer_domain, count(*) AS views FROM {0}fact_product_view JOIN {0}dim_referrer USING (referrer_key)
GROUP BY ALL ORDER BY views DESC, referrer_domain LIMIT 5"""

_STORES_BY_COUNTRY = """
SELECT store_id, count(*) AS views
FROM {0}fact_product_view JOIN {0}dim_location USING (location_key) JOIN {0}dim_store USING (store_key)
WHERE country_code = 'DE' GROUP BY ALL ORDER BY views DESC, store_id LIMIT 10"""

_HOURLY_VIEWS = """
SELECT event_hour, count(*) AS views FROM {0}fact_product_view JOIN {0}dim_product USING (product_key)
WHERE product_id = '103324' GROUP BY ALL ORDER BY event_hour NULLS LAST"""

_BROWSER_OS = """
SELECT browser, os, count(*) AS views FROM {0}fact_product_view JOIN {0}dim_device USING (device_key)
GROUP BY ALL ORDER BY views DESC, browser, os LIMIT 10"""


def union_reports_sql(prefix: str) -> str:
    def rank_report_sql(
        name: str,
        query: str,
        label: str,
        sublabel: str = "NULL",
        order_by: str = "views DESC",
    ) -> str:
        return f"""SELECT '{name}', row_number() OVER (ORDER BY {order_by}, {label}, {sublabel})::INT,
                          {label}::VARCHAR, {sublabel}, views FROM ({query})"""

    queries = [
        f"""SELECT 'total_events' AS report, 1 AS place, NULL AS label, NULL AS sublabel, total AS views
            FROM ({_TOTAL_EVENTS})""",
        rank_report_sql("top_products", _TOP_PRODUCTS, "product_id"),
        rank_report_sql("top_countries", _TOP_COUNTRIES, "country_code"),
        rank_report_sql("top_referrers", _TOP_REFERRERS, "referrer_domain"),
        rank_report_sql("stores_by_country", _STORES_BY_COUNTRY, "store_id"),
        rank_report_sql(
            "hourly_views",
            _HOURLY_VIEWS,
            "event_hour",
            order_by="event_hour NULLS LAST",
        ),
        rank_report_sql("browser_os", _BROWSER_OS, "browser", "os"),
    ]
    return " UNION ALL ".join(queries).format(prefix)


REPORT_TOTAL_EVENTS_SQL = _TOTAL_EVENTS.format("")
REPORT_TOP_PRODUCTS_SQL = _TOP_PRODUCTS.format("")
REPORT_TOP_COUNTRIES_SQL = _TOP_COUNTRIES.format("")
REPORT_TOP_REFERRERS_SQL = _TOP_REFERRERS.format("")
REPORT_STORES_BY_COUNTRY_SQL = _STORES_BY_COUNTRY.format("")
REPORT_HOURLY_VIEWS_SQL = _HOURLY_VIEWS.format("")
REPORT_BROWSER_OS_SQL = _BROWSER_OS.format("")
DASHBOARD_REFRESH_SQL = union_reports_sql("")

DASHBOARD_FOR_LATEST_DAY_SQL = f"""
WITH wanted AS (SELECT max(ingested_at)::DATE - 1 AS yesterday FROM fact_product_view),
with_traffic AS (SELECT make_date(year, month, day) AS shown FROM dim_date, wanted WHERE shown <= yesterday),
facts_of_day AS (
    SELECT * FROM fact_product_view
    WHERE event_ts::DATE = coalesce((SELECT max(shown) FROM with_traffic), (SELECT yesterday FROM wanted)))
{union_reports_sql("").replace("fact_product_view", "facts_of_day")}"""
