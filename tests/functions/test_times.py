from datetime import datetime
from itertools import product

from pyspark.sql import functions as F

from footfall.functions.times import (
    date_key_parts,
    epoch_seconds,
    from_epoch_seconds,
    hourly_date_key,
    parse_local_timestamp,
    to_utc_ntz,
)
from tests.support import evaluate


def read_with_python(text: str) -> datetime | None:
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_parse_local_timestamp_matches_strptime(spark):
    combinations = product(
        [
            "0000-",
            "0001-",
            "1582-",
            "1900-",
            "2024-",
            "2025-",
            "9999-",
            "25-",
            " 2025-",
        ],
        ["0-1", "2-29", "03-30", "10-10", "4-31", "13-1", "12-031"],
        [" ", "  ", "\t\n", "T", ""],
        [
            "2:30:0",
            "23:59:59",
            "24:00:00",
            "1:60:00",
            "1:00:60",
            "10:00",
            "1:1:1.5",
            "1:1:1Z",
            "1:1:1 ",
            "1:1:1\n",
        ],
    )
    texts = ["".join(parts) for parts in combinations]
    assert evaluate(spark, "string", texts, parse_local_timestamp("value")) == list(
        map(read_with_python, texts)
    )


def test_date_key_ignores_dst_and_is_null_after_2147(spark):
    texts = [
        "2025-03-30 02:30:00",
        "2147-12-31 23:59:59",
        "2148-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "",
        None,
    ]
    keys = evaluate(
        spark, "string", texts, hourly_date_key(parse_local_timestamp("value"))
    )
    assert keys == [2025033002, 2147123123, None, 1010100, None, None]


def test_date_key_splits_into_its_parts(spark):
    parts = F.array(*date_key_parts("value").values())
    assert evaluate(spark, "bigint", [2147123123, 1010100], parts) == [
        [2147, 12, 31, 23],
        [1, 1, 1, 0],
    ]


def test_epoch_seconds_uses_utc_and_rounds_down(spark):
    timestamps = [
        datetime(2025, 3, 30, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    assert evaluate(spark, "timestamp_ntz", timestamps, epoch_seconds("value")) == [
        1_743_301_800,
        -1,
    ]


def test_converts_epoch_seconds_and_timestamps_to_utc_ntz(spark):
    conversions = F.array(
        from_epoch_seconds("value"), to_utc_ntz(F.timestamp_seconds("value"))
    )
    assert evaluate(spark, "bigint", [1_743_301_800], conversions) == [
        [datetime(2025, 3, 30, 2, 30)] * 2
    ]
