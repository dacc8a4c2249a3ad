"""DuckDB reference queries for event deduplication and enrichment."""

from footfall.functions.expressions_sql import (
    domain_country_sql,
    date_key_sql,
    url_domain_sql,
    dedupe_by_arrival_sql,
    parse_timestamp_sql,
)


def _agent_label_sql(facet: str, default_label: str) -> str:
    return f"""CASE WHEN user_agent IS NULL THEN 'Unknown' ELSE coalesce(
        (SELECT arg_min(label, rule_id) FROM agent_rules WHERE facet = '{facet}' AND regexp_matches(user_agent, regex)),
        '{default_label}') END AS {facet}"""


def derived_columns_sql(events_relation: str) -> str:
    return f"""(
        SELECT *, hour(event_ts)::INT AS event_hour, {date_key_sql("event_ts")} AS date_key
        FROM (SELECT *, {_agent_label_sql("browser", "Other")}, {_agent_label_sql("os", "Other")}, {_agent_label_sql("device_type", "Desktop")},
                     {url_domain_sql("current_url")} AS domain, {url_domain_sql("referrer_url")} AS referrer_domain,
                     {parse_timestamp_sql("local_time")} AS event_ts
              FROM {events_relation}))"""


DEDUPLICATED_EVENTS = dedupe_by_arrival_sql("view_events")
ENRICHED_EVENTS = derived_columns_sql("view_events")

DEDUPE_EVENTS_SQL = f"""
SELECT id, msg_partition, msg_offset, msg_time, time_stamp, ip, device_id, store_id, product_id, collection,
       current_url, (SELECT count(DISTINCT (msg_partition, msg_offset)) FROM view_events WHERE id = e.id) AS deliveries
FROM {DEDUPLICATED_EVENTS} e"""

EXTRACT_DOMAIN_SQL = (
    f"SELECT msg_partition, msg_offset, domain, referrer_domain FROM {ENRICHED_EVENTS}"
)

COUNTRY_FROM_DOMAIN_SQL = f"""
SELECT domain, {domain_country_sql("domain")} AS country_code, count(*) AS row_count
FROM {ENRICHED_EVENTS} WHERE domain IS NOT NULL GROUP BY domain"""

PARSE_LOCAL_TIME_SQL = f"""
SELECT local_time, event_ts, event_hour, date_key, count(*) AS row_count FROM {ENRICHED_EVENTS} GROUP BY ALL"""

CLASSIFY_USER_AGENTS_SQL = f"""
SELECT user_agent, browser, os, device_type, count(*) AS row_count FROM {ENRICHED_EVENTS} GROUP BY ALL"""

ENRICH_EVENTS_SQL = f"""
SELECT msg_partition, msg_offset, id, browser, os, device_type, domain, referrer_domain, event_ts, event_hour, date_key
FROM {ENRICHED_EVENTS}"""
