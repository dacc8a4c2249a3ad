"""DuckDB SQL reference implementations of the column expressions.

Each ``*_sql`` module defines the expected output of the corresponding jobs, favouring simplicity
over scalability. The tests compare the two implementations; no job runs this SQL.
"""

VALID_TIME_SQL = "time_stamp BETWEEN 1 AND 4102444799"


def url_domain_sql(url: str) -> str:
    cleaned_url = rf"regexp_replace(regexp_replace({url}, '^[\x00-\x20]+', ''), '[\t\r\n]', '', 'g')"
    host = (
        f"regexp_extract({cleaned_url}, '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 2)"
    )
    return f"""CASE WHEN {url} = '' OR contains({host}, '[') <> contains({host}, ']') THEN NULL
                    ELSE replace({host}, 'www.', '') END"""


def domain_country_sql(domain: str) -> str:
    return f"CASE WHEN contains({domain}, '.') THEN upper(string_split({domain}, '.')[-1]) END"


def parse_timestamp_sql(text: str) -> str:
    pattern = r"\d{4}-\d\d?-\d\d?[ \t\n\v\f\r]+([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000')
                    THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"""


def date_key_sql(timestamp: str) -> str:
    return f"CASE WHEN year({timestamp}) < 2148 THEN strftime({timestamp}, '%Y%m%d%H')::BIGINT END"


def dedupe_by_arrival_sql(relation: str, key: str = "id") -> str:
    return f"""(SELECT * FROM {relation} WHERE {key} IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY msg_time, msg_partition, msg_offset) = 1)"""
