"""DuckDB reference queries for the dimension merges."""

from footfall.functions.expressions_sql import domain_country_sql, dedupe_by_arrival_sql
from footfall.plans.decoding.events_sql import derived_columns_sql


def _merged(
    table: str, key: str, natural_key: str, members_sql: str, stored_if: str
) -> str:
    return f"""
        stored_{table} AS (SELECT * FROM {table} WHERE {stored_if}),
        merged_{table} AS (
            SELECT *, false AS is_new FROM stored_{table}
            UNION ALL BY NAME
            SELECT *, true AS is_new,
                   (SELECT coalesce(max({key}), 0) FROM stored_{table})
                       + row_number() OVER (ORDER BY {natural_key}) AS {key}
            FROM ({members_sql}) ANTI JOIN stored_{table} USING ({natural_key}))"""


def merged_dimension_ctes(events: str, stored_if: str = "true") -> str:
    """Build the ``accepted`` events and ``merged_dim_*`` CTEs. ``stored_if="false"`` starts from empty tables."""

    def distinct_values_sql(columns: str) -> str:
        return f"SELECT DISTINCT {columns} FROM accepted WHERE coalesce({columns}) IS NOT NULL"

    device_columns = "browser, os, device_type"
    locations_sql = f"""SELECT ip AS ip_address, {domain_country_sql("domain")} AS country_code, domain
                    FROM {dedupe_by_arrival_sql("accepted", "ip")}"""
    return f"""
        accepted AS (SELECT * FROM {derived_columns_sql(events)} WHERE id IS NOT NULL),
        {_merged("dim_product", "product_key", "product_id", distinct_values_sql("product_id"), stored_if)},
        {_merged("dim_store", "store_key", "store_id", distinct_values_sql("store_id"), stored_if)},
        {_merged("dim_referrer", "referrer_key", "referrer_domain", distinct_values_sql("referrer_domain"), stored_if)},
        {_merged("dim_device", "device_key", device_columns, distinct_values_sql(device_columns), stored_if)},
        {_merged("dim_location", "location_key", "ip_address", locations_sql, stored_if)},
        merged_dim_date AS (
            SELECT date_key, year, month, day, hour, false AS is_new FROM dim_date WHERE {stored_if}
            UNION
            SELECT date_key, year(event_ts)::INT, month(event_ts)::INT, day(event_ts)::INT, event_hour, true
            FROM accepted
            WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date WHERE {stored_if}))"""


_MERGED_DIMENSION_CTES = f"WITH {merged_dimension_ctes('view_events')}"

MERGE_DIM_DATE_SQL = f"{_MERGED_DIMENSION_CTES} SELECT * FROM merged_dim_date"
MERGE_DIM_PRODUCT_SQL = f"{_MERGED_DIMENSION_CTES} SELECT product_id, product_key, is_new FROM merged_dim_product"
MERGE_DIM_STORE_SQL = (
    f"{_MERGED_DIMENSION_CTES} SELECT store_id, store_key, is_new FROM merged_dim_store"
)
MERGE_DIM_REFERRER_SQL = f"{_MERGED_DIMENSION_CTES} SELECT referrer_domain, referrer_key, is_new FROM merged_dim_referrer"
MERGE_DIM_DEVICE_SQL = f"{_MERGED_DIMENSION_CTES} SELECT browser, os, device_type, device_key, is_new FROM merged_dim_device"

MERGE_DIM_LOCATION_SQL = f"""{_MERGED_DIMENSION_CTES}
SELECT ip_address, location_key, country_code, country_name, domain, is_new FROM merged_dim_location"""

ASSIGN_SURROGATE_KEYS_SQL = f"""{_MERGED_DIMENSION_CTES}
SELECT 'dim_product' AS table_name, product_id AS natural_key, product_key AS surrogate_key
FROM merged_dim_product WHERE is_new
UNION ALL SELECT 'dim_location', ip_address, location_key FROM merged_dim_location WHERE is_new
UNION ALL SELECT 'dim_referrer', referrer_domain, referrer_key FROM merged_dim_referrer WHERE is_new"""
