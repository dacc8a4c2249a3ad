"""DuckDB reference queries for the product jobs."""

from footfall.plans.behaviour.visits_sql import SESSIONIZED_EVENTS_SQL
from footfall.plans.decoding.events_sql import DEDUPLICATED_EVENTS

OPTION_POPULARITY_SQL = f"""
WITH choices AS (
    SELECT id, product_id, unnest(map_keys(choice)) AS option_name, unnest(map_values(choice)) AS option_value
    FROM (SELECT id, product_id, unnest("option") AS choice FROM {DEDUPLICATED_EVENTS} WHERE product_id IS NOT NULL))
SELECT product_id, option_name, option_value, count(DISTINCT id) AS events,
       events / sum(events) OVER (PARTITION BY product_id, option_name) AS share
FROM choices WHERE option_value IS NOT NULL GROUP BY product_id, option_name, option_value"""

CO_VIEWED_PRODUCTS_SQL = f"""
WITH seen AS (
    SELECT device_id, product_id, count(*) OVER (PARTITION BY product_id) AS devices
    FROM {DEDUPLICATED_EVENTS} WHERE device_id IS NOT NULL AND product_id IS NOT NULL GROUP BY device_id, product_id)
SELECT a.product_id, b.product_id AS other_product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS place,
       count(*) AS shared_devices, count(*) / (a.devices + b.devices - count(*)) AS overlap
FROM seen a JOIN seen b ON a.device_id = b.device_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.devices, b.devices HAVING count(*) >= 2 QUALIFY place <= 5"""

PRODUCT_MOVES_SQL = f"""
SELECT source, target, count(*) AS weight
FROM (SELECT lag(product_id) OVER (PARTITION BY device_id, visit_no ORDER BY step) AS source, product_id AS target
      FROM {SESSIONIZED_EVENTS_SQL} WHERE product_id IS NOT NULL)
WHERE source <> target GROUP BY ALL"""
