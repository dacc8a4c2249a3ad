"""DuckDB reference queries for the feed audits."""

from footfall.plans.decoding.messages_sql import PARSE_EVENTS_SQL, PAYLOADS
from footfall.schemas import EVENT_FIELDS

_COMPARED_FIELDS = sorted(name for name in EVENT_FIELDS if name not in ("id", "option"))
_DIFFERING_FIELDS_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _COMPARED_FIELDS
)

RECONCILE_LOAD_SQL = f"""
WITH classed AS (
    SELECT msg_partition, CASE
        WHEN row_number() OVER (PARTITION BY msg_partition, msg_offset) > 1 THEN 'read_again'
        WHEN id IS NULL THEN 'rejected'
        WHEN id IN (SELECT view_id FROM fact_product_view) THEN 'already_stored'
        WHEN rank() OVER (PARTITION BY id ORDER BY msg_time, msg_partition, msg_offset) > 1 THEN 'redelivered'
        ELSE 'new_facts' END AS class
    FROM ({PARSE_EVENTS_SQL}))
SELECT msg_partition, count(*) AS rows_read,
       count(*) FILTER (class = 'read_again') AS read_again,
       count(*) FILTER (class = 'rejected') AS rejected,
       count(*) FILTER (class = 'already_stored') AS already_stored,
       count(*) FILTER (class = 'redelivered') AS redelivered,
       count(*) FILTER (class = 'new_facts') AS new_facts
FROM classed GROUP BY msg_partition"""

OFFSET_GAPS_SQL = """
SELECT msg_partition, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing, lag(msg_time) OVER w AS time_before, msg_time AS time_after
FROM (SELECT DISTINCT msg_partition, msg_offset, msg_time FROM view_messages)
WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing > 0"""

REDELIVERY_CONFLICTS_SQL = f"""
SELECT id, count(DISTINCT (msg_partition, msg_offset)) AS deliveries,
       count(DISTINCT ({", ".join(_COMPARED_FIELDS)})) AS versions, concat_ws(',', {_DIFFERING_FIELDS_SQL}) AS differing_fields
FROM view_events WHERE id IS NOT NULL GROUP BY id HAVING differing_fields <> ''"""

PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH fields AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_time, field_name,
           CASE coalesce(json_type(vals[list_position(names, field_name)]), 'NULL')
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
               WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_kind
    FROM (SELECT *, unnest(names) AS field_name FROM {PAYLOADS}))
SELECT field_name, json_kind,
       CASE WHEN field_name NOT IN {tuple(EVENT_FIELDS)} THEN 'undeclared'
            WHEN json_kind IN ('null', CASE field_name WHEN 'time_stamp' THEN 'number' WHEN 'option' THEN 'array'
                                       WHEN 'show_recommendation' THEN 'boolean' ELSE 'string' END) THEN 'ok'
            ELSE 'wrong_kind' END AS status,
       count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM fields GROUP BY field_name, json_kind"""
