"""DuckDB reference query for the expected view-to-cart matches."""

from footfall.functions.expressions_sql import VALID_TIME_SQL

STREAM_VIEW_TO_CART_SQL = f"""
WITH timed AS (SELECT * FROM view_events WHERE {VALID_TIME_SQL})
SELECT DISTINCT c.id AS cart_id, v.id AS view_id, device_id, product_id, c.time_stamp - v.time_stamp AS seconds_to_cart
FROM timed c JOIN timed v USING (device_id, product_id)
WHERE c.collection = 'cart_add' AND v.collection = 'product_view' AND c.id <> v.id
  AND seconds_to_cart BETWEEN 0 AND 1800"""
