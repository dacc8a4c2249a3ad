"""DuckDB reference queries for message decoding."""

from footfall.schemas import EVENT_FIELDS


def _field_sql(name: str) -> str:
    value = f"vals[list_position(names, '{name}')]"
    typed_exprs = {
        "time_stamp": f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN try_cast({value} AS BIGINT) END",
        "show_recommendation": f"CASE WHEN json_type({value}) = 'BOOLEAN' THEN try_cast({value} AS BOOLEAN) END",
        "option": f"""CASE WHEN json_type({value}) = 'ARRAY'
                            AND list_has_all(['OBJECT', 'NULL'], json_type({value}, '$[*]'))
                           THEN from_json({value}, '["MAP(VARCHAR, VARCHAR)"]') END""",
    }
    return typed_exprs.get(name, f"json_extract_string({value}, '$')") + f' AS "{name}"'


# Reverse the keys and values so that a lookup returns the last occurrence of a duplicate key.
PAYLOADS = """(
    SELECT *, list_reverse(json_keys(body)) AS names, list_reverse(json_extract(body, '$.*')) AS vals
    FROM (SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^[[:space:]]*[{]') THEN text END AS body
          FROM (SELECT *, try(decode(value)) AS text FROM view_messages)))"""

PARSE_EVENTS_SQL = f"""
SELECT msg_partition, msg_offset, msg_time, {", ".join(map(_field_sql, EVENT_FIELDS))} FROM {PAYLOADS}"""

QUARANTINE_MESSAGES_SQL = f"""
SELECT DISTINCT msg_partition, msg_offset, msg_time, value,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed' ELSE 'missing_id' END AS reason
FROM (SELECT *, {_field_sql("id")} FROM {PAYLOADS}) WHERE id IS NULL"""
