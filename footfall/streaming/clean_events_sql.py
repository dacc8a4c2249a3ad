"""DuckDB reference query for the expected deduplicated events."""

from footfall.plans.decoding.events_sql import DEDUPLICATED_EVENTS

STREAM_DEDUPE_EVENTS_SQL = f"""
SELECT id, msg_partition, msg_offset, msg_time, ip, store_id, product_id, collection
FROM {DEDUPLICATED_EVENTS} WHERE id NOT IN (SELECT view_id FROM fact_product_view)"""
