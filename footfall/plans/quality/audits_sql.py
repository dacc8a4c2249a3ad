"""DuckDB reference queries for the audits."""

from footfall.functions.expressions_sql import date_key_sql, url_domain_sql

_STORED_AND_EXPECTED = {
    "date_key": ("date_key", date_key_sql("event_ts")),
    "event_hour": ("event_hour", "hour(event_ts)"),
    "location_key": ("l.ip_address", "f.ip_address"),
    "referrer_key": ("referrer_domain", url_domain_sql("referrer_url")),
}

CHECK_DERIVED_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS checked_rows,
               count(*) FILTER ({stored} IS DISTINCT FROM {expected}) AS differing_rows, differing_rows = 0 AS passed
        FROM fact_product_view f
        LEFT JOIN dim_location l USING (location_key) LEFT JOIN dim_referrer USING (referrer_key)"""
    for name, (stored, expected) in _STORED_AND_EXPECTED.items()
)

DIMENSION_USAGE_SQL = " UNION ALL ".join(
    f"""SELECT 'dim_{name}' AS table_name, count(*) AS row_count, count(*) FILTER (n = 0) AS unused_rows,
               coalesce(sum(n), 0)::BIGINT AS facts, max(n) / nullif(sum(n), 0) AS busiest_share
        FROM (SELECT count(view_id) AS n FROM dim_{name} LEFT JOIN fact_product_view USING ({name}_key)
              GROUP BY {name}_key)"""
    for name in ("date", "product", "store", "location", "device", "referrer")
)

AGENT_RULE_USAGE_SQL = """
WITH matches AS (
    SELECT rule_id, rule_id = min(rule_id) OVER (PARTITION BY user_agent, facet) AS decides
    FROM view_events JOIN agent_rules ON regexp_matches(user_agent, regex))
SELECT rule_id, facet, regex, label, count(decides) AS matched_rows, count(*) FILTER (decides) AS decided_rows
FROM agent_rules LEFT JOIN matches USING (rule_id) GROUP BY ALL"""
