"""DuckDB reference query for anonymizing old IP addresses."""

ANONYMIZE_OLD_ADDRESSES_SQL = """
WITH located AS (
    SELECT l.*, f.ip_address AS own_address, ingested_at < '2025-03-03' AS is_old
    FROM fact_product_view f JOIN dim_location l USING (location_key)),
stored_keys AS (SELECT location_key FROM dim_location UNION ALL SELECT location_key FROM fact_product_view)
SELECT ip_address, country_code, country_name, domain, location_key, count(*) AS facts,
       count(own_address) AS facts_with_address
FROM located WHERE NOT is_old GROUP BY ALL
UNION ALL
SELECT NULL, country_code, country_name, domain,
       (SELECT max(location_key) FROM stored_keys)
           + row_number() OVER (ORDER BY country_code NULLS FIRST, country_name NULLS FIRST, domain NULLS FIRST),
       count(*), 0
FROM located WHERE is_old GROUP BY country_code, country_name, domain"""
