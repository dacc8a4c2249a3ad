"""DuckDB reference query for the expected ingestion health metrics."""

from footfall.functions.expressions_sql import VALID_TIME_SQL
from footfall.plans.decoding.messages_sql import PARSE_EVENTS_SQL

STREAM_INGEST_MONITOR_SQL = f"""
SELECT msg_partition, date_trunc('hour', msg_time) AS hour_start, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes, count(*) - count(id) AS rejected,
       count(id) FILTER ({VALID_TIME_SQL} AND floor(epoch(msg_time)) - time_stamp > 3600) AS late,
       max(msg_offset) AS last_offset
FROM (SELECT DISTINCT * FROM view_messages)
JOIN (SELECT DISTINCT msg_partition, msg_offset, id, time_stamp FROM ({PARSE_EVENTS_SQL}))
USING (msg_partition, msg_offset) GROUP BY ALL"""
