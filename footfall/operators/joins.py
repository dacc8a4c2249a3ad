"""Joins that adapt their strategy to table size and key skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.frames import estimate_size_bytes
from footfall.operators.pruning import build_key_range_filter
from footfall.operators.skew import HotKeys, find_hot_keys
from footfall.session import get_broadcast_threshold

# Maximum number of 8-byte key hashes to broadcast, which uses about 100 MB per executor.
MAX_BROADCAST_KEYS = 2_000_000

# Up to this multiple of the broadcast threshold, a history is cheaper to shuffle than to prefilter.
_SHORT_HISTORY = 2


@dataclass(frozen=True)
class LookupTable:
    """A table that is unique on ``keys``, with an optional measured size."""

    table: DataFrame
    keys: Sequence[str]
    measured_bytes: int | None = None

    def fits_broadcast(self) -> bool:
        size_bytes = (
            estimate_size_bytes(self.table)
            if self.measured_bytes is None
            else self.measured_bytes
        )
        return size_bytes <= get_broadcast_threshold(self.table.sparkSession)


def join_lookups(
    rows: DataFrame,
    *lookups: LookupTable,
    spread_by: Sequence[str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Left-join each lookup table to ``rows``.

    Tables within the session's broadcast threshold are broadcast. Larger tables use a shuffle join in
    which hot keys, including null, are salted by the ``spread_by`` columns and their lookup rows are
    replicated. Hot keys are detected in ``profile``, which defaults to ``rows`` but can be any DataFrame
    that has a similar key distribution and is cheaper to read.
    """
    profile = rows if profile is None else profile
    large_lookups = []
    for lookup in lookups:
        if lookup.fits_broadcast():
            rows = rows.join(F.broadcast(lookup.table), list(lookup.keys), "left")
        else:
            large_lookups.append(lookup)
    if large_lookups:
        for lookup, hot_keys in zip(
            large_lookups,
            find_hot_keys(profile, *(lookup.keys for lookup in large_lookups)),
        ):
            rows = salted_join(rows, lookup.table, hot_keys, spread_by, "left")
    return rows


def salted_join(
    rows: DataFrame, table: DataFrame, hot: HotKeys, spread_by: Sequence[str], how: str
) -> DataFrame:
    """Join on ``hot.keys``, salting hot keys in ``rows`` and replicating their ``table`` rows for each salt."""
    if not hot:
        return rows.join(table, list(hot.keys), how)
    salted_df = rows.withColumn("_salt", hot.salt(*spread_by))
    replicated_df = table.withColumn("_salt", F.explode(hot.all_salts()))
    return salted_df.join(replicated_df, [*hot.keys, "_salt"], how).drop("_salt")


def is_large_history(history_df: DataFrame) -> bool:
    """Return whether shuffling the history for every batch would cost more than prefiltering it."""
    return estimate_size_bytes(history_df) > _SHORT_HISTORY * get_broadcast_threshold(
        history_df.sparkSession
    )


def prefilter_by_batch(
    history_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter out history rows that cannot match the batch before they are shuffled.

    A large history is pruned to the batch's key ranges if the first key is a string. The batch is then
    counted and, if it is small enough, its key hashes are broadcast to filter the history during the scan.
    Non-matching rows may remain, so the caller must still join on the keys.
    """
    if not is_large_history(history_df):
        return history_df
    if dict(history_df.dtypes)[keys[0]] == "string":
        history_df = history_df.where(build_key_range_filter(batch_df, keys[0]))
    if batch_df.count() > MAX_BROADCAST_KEYS:
        return history_df
    key_hashes_df = batch_df.select(F.xxhash64(*keys).alias("_wanted")).distinct()
    return history_df.join(
        F.broadcast(key_hashes_df), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )


def prefilter_by_large_batch(
    history_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``prefilter_by_batch``, but use a sort-merge join on key hashes for a batch about as large as the history.

    Numeric hashes sort much faster than the keys, and usually few rows remain for the caller's join.
    """
    key_hashes_df = batch_df.select(F.xxhash64(*keys).alias("_wanted")).distinct()
    return history_df.join(
        key_hashes_df.hint("merge"), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )


def contains_all_keys(
    history_df: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether every key in ``rows`` exists in ``history_df``. Only the key columns are read."""
    combined_df = history_df.selectExpr(*keys, "true AS _stored").union(
        rows.selectExpr(*keys, "false")
    )
    return (
        not combined_df.groupBy(*keys)
        .agg(F.expr("bool_or(_stored) AS _stored"))
        .where("NOT _stored")
        .count()
    )


def exclude_existing_keys(
    rows: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``history_df``, reading only its key columns.

    This uses an outer join because Spark pushes an anti-join below the aggregation that deduplicated
    the rows, which would send all duplicates of a key to a single task.
    """
    existing_keys_df = history_df.selectExpr(*keys, "true AS _stored")
    return (
        rows.join(existing_keys_df, list(keys), "left")
        .where("_stored IS NULL")
        .selectExpr(*rows.columns)
    )
