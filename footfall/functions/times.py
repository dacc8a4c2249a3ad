"""Helpers for local timestamps and epoch times, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

# Producers also send 0, -1 and milliseconds; only epoch seconds from 1970 to 2099 are valid.
_VALID_EPOCH_RANGE = (1, 4_102_444_799)

# From this year on, yyyyMMddHH overflows the 32-bit key in a SQL database mirror of the star schema.
_DATE_KEY_CUTOFF_YEAR = 2148

_DATE = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}"
_TIME = r"\d{1,2}:\d{1,2}:\d{1,2}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``lit`` alone would interpret the datetime in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_local_timestamp(text: Column | str) -> Column:
    """Read ``2025-03-17 09:05:59``, padded or not; null for any other form or an impossible time."""
    text = _to_column(text)
    return (
        F.when(text.rlike(f"{_DATE} {_TIME}"), text)
        .when(text.rlike(rf"{_DATE}\s+{_TIME}"), F.regexp_replace(text, r"\s+", " "))
        .try_cast("timestamp_ntz")
    )


def hourly_date_key(timestamp: Column | str) -> Column:
    """Return the numeric yyyyMMddHH date key, or null for years beyond the date dimension's range."""
    year = F.year(timestamp).cast("bigint")
    key = (
        year * 1_000_000
        + F.month(timestamp) * 10_000
        + F.dayofmonth(timestamp) * 100
        + F.hour(timestamp)
    )
    return F.when(year < _DATE_KEY_CUTOFF_YEAR, key)


def date_key_parts(date_key: Column | str) -> dict[str, Column]:
    """Split an hourly date key into ``year``, ``month``, ``day`` and ``hour``."""
    key = _to_column(date_key)
    parts = {
        "year": key / 1_000_000,
        "month": key % 1_000_000 / 10_000,
        "day": key % 10_000 / 100,
        "hour": key % 100,
    }
    return {name: part.cast("int") for name, part in parts.items()}


def is_valid_event_time(seconds: Column | str) -> Column:
    """Check whether a producer's epoch seconds are in the valid range for ordering and grouping events."""
    return _to_column(seconds).between(*_VALID_EPOCH_RANGE)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch seconds, flooring any fractional part."""
    return F.floor(
        (_to_column(timestamp) - F.expr(_EPOCH)).cast("decimal(18, 6)")
    ).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC."""
    return F.expr(_EPOCH) + _to_column(seconds).cast("interval second")


def period_start(seconds: Column | str, period_seconds: int) -> Column:
    """Round epoch seconds down to the start of the enclosing period of length ``period_seconds``."""
    return _to_column(seconds) - F.pmod(seconds, F.lit(period_seconds))


def hour_start(day: Column | str, hour: Column | str) -> Column:
    """Return the start of the given hour on the given date as a TIMESTAMP_NTZ."""
    return _to_column(day).cast("timestamp_ntz") + _to_column(hour).cast(
        "interval hour"
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)
