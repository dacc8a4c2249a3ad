"""DuckDB reference query for the denormalized export."""

FLAT_VIEW_EXPORT_SQL = """
SELECT view_id, event_ts, collection, current_url, f.ip_address, year, month, day, hour, product_id, store_id,
       country_code, domain, browser, os, device_type, referrer_domain
FROM fact_product_view f
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_store USING (store_key)
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_device USING (device_key)
LEFT JOIN dim_referrer USING (referrer_key)"""
