"""DuckDB reference queries for the constraint checks."""

from footfall.schemas import STAGED_FACTS, STAR_TABLES

_UNIQUE_KEYS = {
    "fact_product_view": ["view_id"],
    "staged_facts": ["view_id"],
    "dim_date": ["date_key"],
    "dim_product": ["product_key", "product_id"],
    "dim_store": ["store_key", "store_id"],
    "dim_location": ["location_key", "ip_address"],
    "dim_device": ["device_key", "browser,os,device_type"],
    "dim_referrer": ["referrer_key", "referrer_domain"],
}
_REQUIRED_NON_PK_COLUMNS = {
    "ingested_at",
    "product_id",
    "store_id",
    "referrer_domain",
    "browser",
    "os",
    "device_type",
}

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS column_names, coalesce(sum(n), 0)::BIGINT AS checked_rows,
               count(*) FILTER (n > 1) AS repeated_values, checked_rows - count(*) AS surplus_rows,
               surplus_rows = 0 AS passed
        FROM (SELECT count(*) AS n FROM (SELECT {key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL GROUP BY {key})"""
    for table, keys in _UNIQUE_KEYS.items()
    for key in keys
)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) FILTER ("{column}" IS NULL) AS null_rows,
               {position == 0 or column in _REQUIRED_NON_PK_COLUMNS} AS required,
               NOT (required AND null_rows > 0) AS passed
        FROM {spec.name}"""
    for spec in (*STAR_TABLES, STAGED_FACTS)
    for position, column in enumerate(spec.columns)
)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}_key' AS key_column, count(*) - count(f.{name}_key) AS null_rows,
               count(d.{name}_key) AS matched_rows, count(f.{name}_key) - count(d.{name}_key) AS orphan_rows,
               count(DISTINCT f.{name}_key) - count(DISTINCT d.{name}_key) AS orphan_keys, orphan_rows = 0 AS passed
        FROM {table} f LEFT JOIN dim_{name} d ON f.{name}_key = d.{name}_key"""
    for table in ("fact_product_view", "staged_facts")
    for name in ("date", "product", "store", "location", "device", "referrer")
)
