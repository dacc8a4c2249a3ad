"""Predicates that prune the scan of a large history to the rows a batch can match.

The predicates are small enough to be pushed down to the Parquet reader, which uses statistics to skip
row groups and pages. They hold for every row in the batch, so they never change a result.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import SECONDS_PER_DAY
from footfall.schemas import MESSAGE_KEY

# Adjacent ranges are merged to stay within this limit.
_MAX_RANGES = 32

# Keys are clustered by a prefix of this length, and treated as random above _MAX_CLUSTERS clusters.
_CLUSTER_PREFIX_LENGTH = 4
_MAX_CLUSTERS = 1024


def on_days_of(batch: DataFrame, seconds: str, margin: int = 0) -> Column:
    """Build a predicate that limits the ``seconds`` column to the batch's ranges from ``compute_day_ranges``."""
    return overlaps_any_range(
        seconds, seconds, compute_day_ranges(batch, seconds, margin)
    )


def compute_day_ranges(
    batch: DataFrame, seconds: str, margin: int = 0
) -> list[tuple[int, int]]:
    """Return a bounded list of epoch-second ranges covering every day in the batch, padded by ``margin`` seconds.

    A single min-to-max range could span the whole history if just one producer's clock is wrong, so
    the range is split at the largest gaps between days. The column must contain plausible epoch
    seconds, which bounds the number of distinct days collected to the driver.
    """
    days = sorted(
        day
        for (day,) in batch.select(F.floor(F.col(seconds) / SECONDS_PER_DAY))
        .distinct()
        .collect()
    )
    gaps_by_size = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])
    gaps = sorted(
        (prev_day, next_day)
        for prev_day, next_day in gaps_by_size[: _MAX_RANGES - 1]
        if next_day - prev_day > 1
    )
    start_days = [*days[:1], *(next_day for _, next_day in gaps)]
    end_days = [*(prev_day for prev_day, _ in gaps), *days[-1:]]
    return [
        (
            start_day * SECONDS_PER_DAY - margin,
            (end_day + 1) * SECONDS_PER_DAY - 1 + margin,
        )
        for start_day, end_day in zip(start_days, end_days)
    ]


def at_offsets_of(batch: DataFrame) -> Column:
    """Build a predicate that covers the batch's offset range in each log partition."""
    partition_bucket = F.pmod("msg_partition", F.lit(_MAX_RANGES))
    bucket_bounds = (
        batch.groupBy(partition_bucket)
        .agg(*(agg_fn(name) for name in MESSAGE_KEY for agg_fn in (F.min, F.max)))
        .collect()
    )
    predicates = (
        F.col("msg_partition").between(*row[1:3])
        & F.col("msg_offset").between(*row[3:])
        for row in bucket_bounds
    )
    return reduce(operator.or_, predicates, F.lit(False))


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a range predicate on the string column ``key`` that covers all of the batch's values."""
    ranges = compute_key_ranges(batch, key)
    return F.lit(True) if ranges is None else overlaps_any_range(key, key, ranges)


def compute_key_ranges(batch: DataFrame, key: str) -> list[tuple[str, str]] | None:
    """Return a bounded list of ranges covering all of the batch's values in the string column ``key``.

    Event IDs often have a timestamp prefix, so apart from a few outliers, a batch's IDs cluster in the
    recent past and most of the history falls outside these ranges. Returns None if the keys are random
    or contain invalid UTF-8, which would not round-trip as a range bound.
    """
    clusters = batch.where(F.isnotnull(key)).groupBy(
        F.substring(key, 1, _CLUSTER_PREFIX_LENGTH)
    )
    agg_exprs = [
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        F.bool_and(F.is_valid_utf8(key)).alias("is_text"),
    ]
    cluster_bounds = clusters.agg(*agg_exprs).take(_MAX_CLUSTERS + 1)
    if len(cluster_bounds) > _MAX_CLUSTERS or not all(
        row.is_text for row in cluster_bounds
    ):
        return None

    ranges, prefix_length = (
        sorted((row.low, row.high) for row in cluster_bounds),
        _CLUSTER_PREFIX_LENGTH,
    )
    while len(ranges) > _MAX_RANGES:
        prefix_length -= 1
        prefix_groups = (
            list(group)
            for _, group in groupby(
                ranges, key=lambda bounds: bounds[0][:prefix_length]
            )
        )
        ranges = [(group[0][0], group[-1][1]) for group in prefix_groups]
    return ranges


def overlaps_any_range(
    start_col: str, end_col: str, ranges: Iterable[tuple[object, object]]
) -> Column:
    """Build a predicate that checks whether the interval ``[start_col, end_col]`` overlaps any of the ranges."""
    return reduce(
        operator.or_,
        ((F.col(end_col) >= low) & (F.col(start_col) <= high) for low, high in ranges),
        F.lit(False),
    )
