"""DuckDB reference queries for end-to-end star schema loads."""

from footfall.plans.decoding.messages_sql import PARSE_EVENTS_SQL
from footfall.plans.loading.dimensions_sql import merged_dimension_ctes
from footfall.plans.loading.facts_sql import fact_rows_sql
from footfall.schemas import STAR_TABLES


def star_load_ctes(
    events: str = f"({PARSE_EVENTS_SQL})", stored_if: str = "true"
) -> str:
    """Build CTEs for the seven post-load ``merged_*`` tables and ``labelled_facts``."""
    return f"""{merged_dimension_ctes(events, stored_if)},
        merged_fact_product_view AS (
            SELECT * EXCLUDE (ingested_at), false AS is_new FROM fact_product_view WHERE {stored_if}
            UNION ALL BY NAME
            SELECT *, true AS is_new FROM {fact_rows_sql("accepted", "merged_")}
            WHERE view_id NOT IN (SELECT view_id FROM fact_product_view WHERE {stored_if})),
        labelled_facts AS (
            SELECT view_id, date_key, event_ts, event_hour, time_stamp, current_url, referrer_url, f.ip_address,
                   collection, api_version, product_id, store_id, domain, country_code, browser, os, device_type,
                   referrer_domain
            FROM merged_fact_product_view f
            LEFT JOIN merged_dim_product USING (product_key)
            LEFT JOIN merged_dim_store USING (store_key)
            LEFT JOIN merged_dim_location USING (location_key)
            LEFT JOIN merged_dim_device USING (device_key)
            LEFT JOIN merged_dim_referrer USING (referrer_key))"""


def _row_counts_sql(run_no: int, events: str) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT '{spec.name}' AS table_name, is_new FROM merged_{spec.name}"
        for spec in STAR_TABLES
    )
    return f"""(
        WITH {star_load_ctes(events)}
        SELECT {run_no} AS run_no, table_name, count(is_new) AS rows_after, count(*) FILTER (NOT is_new) AS at_start
        FROM (SELECT unnest({[spec.name for spec in STAR_TABLES]}) AS table_name) LEFT JOIN ({union_sql}) USING (table_name)
        GROUP BY table_name)"""


INITIAL_STAR_LOAD_SQL = (
    f"WITH {star_load_ctes(stored_if='false')} SELECT * FROM labelled_facts"
)

INCREMENTAL_STAR_LOAD_SQL = f"""
SELECT run_no, table_name,
       rows_after - lag(rows_after, 1, at_start) OVER (PARTITION BY table_name ORDER BY run_no) AS rows_added,
       rows_after
FROM ({_row_counts_sql(1, "(SELECT * FROM view_events WHERE msg_time < '2025-03-31')")} UNION ALL {_row_counts_sql(2, "view_events")})"""
