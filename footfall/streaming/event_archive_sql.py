"""DuckDB reference query for the expected contents of the event archive."""

from footfall.plans.decoding.messages_sql import PARSE_EVENTS_SQL

STREAM_EVENT_ARCHIVE_SQL = (
    f"SELECT DISTINCT ON (msg_partition, msg_offset) * FROM ({PARSE_EVENTS_SQL})"
)
