"""DuckDB reference query for cross-device identity resolution."""

from footfall.plans.decoding.events_sql import DEDUPLICATED_EVENTS

VISITOR_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT device_id, nullif(lower(trim(email_address, ' ')), '') AS address
    FROM {DEDUPLICATED_EVENTS} WHERE device_id IS NOT NULL
), reachable AS (
    SELECT device_id, device_id AS other FROM uses
    UNION
    SELECT r.device_id, b.device_id
    FROM reachable r JOIN uses a ON a.device_id = r.other JOIN uses b ON b.address = a.address
), members AS (SELECT device_id, min(other) AS visitor_id FROM reachable GROUP BY ALL),
visitors AS (
    SELECT visitor_id, count(DISTINCT device_id) AS devices, count(DISTINCT address) AS addresses
    FROM members JOIN uses USING (device_id) GROUP BY ALL)
SELECT device_id, visitor_id, devices, addresses FROM members JOIN visitors USING (visitor_id)"""
