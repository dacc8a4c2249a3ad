"""Hot key detection and salting for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import get_shuffle_partitions

# A key with fewer rows than this is never split, regardless of its share of the data.
MIN_ROWS_SETTING = "spark.footfall.hotKey.minRows"
_DEFAULT_MIN_ROWS = 20_000

# Expected number of sampled rows for the smallest hot key; enough to estimate its size within 10%.
_SAMPLES_PER_HOT_KEY = 100
_ALL_ROWS = 0


@dataclass(frozen=True)
class HotKeys:
    """Hot values of a set of key columns. ``slices`` maps each value's hash to its number of salt buckets."""

    keys: Sequence[str]
    slices: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.slices)

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        literals = ", ".join(f"{key_hash}L" for key_hash in self.slices)
        return F.expr(f"{self._hash()} IN ({literals})" if self else "false")

    def salt(self, *salt_cols: str) -> Column:
        """Return the row's salt bucket, which is always 0 for a non-hot key.

        The salt is a hash rather than a random number, so a retried task assigns each row to the same bucket.
        """
        return F.pmod(F.hash(*salt_cols), self._slices_of_row())

    def all_salts(self) -> Column:
        """Return an array of all salt values for the row's key."""
        return F.sequence(F.lit(0), self._slices_of_row() - 1)

    def _slices_of_row(self) -> Column:
        if not self:
            return F.lit(1)
        entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.slices.items()
        )
        return F.when(
            self.holds_row(), F.expr(f"map({entries})[{self._hash()}]")
        ).otherwise(1)

    def _hash(self) -> str:
        return f"xxhash64({', '.join(f'`{key}`' for key in self.keys)})"


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    """For each set of key columns, find the values with more rows than an average shuffle partition.

    All key sets are estimated in one sampled pass. The result only affects how work is distributed,
    never the query output. It has fewer entries per key set than there are shuffle partitions.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)

    key_hashes = F.array(F.lit(0), *(F.xxhash64(*keys) for keys in key_sets))
    top_key_counts = (
        df.sample(sample_fraction, seed=0)
        .select(F.posexplode(key_hashes).alias("key_set", "value"))
        .groupBy("key_set", "value")
        .agg(F.count("*").alias("seen"))
        .where(F.col("seen") >= min_rows * sample_fraction)
        .orderBy(F.desc("seen"), "key_set")
        .take(1 + num_partitions * len(key_sets))
    )

    hot_keys = [HotKeys(keys, {}) for keys in key_sets]
    for key_set_index, key_hash, sample_count in top_key_counts:
        skew_ratio = sample_count * num_partitions / top_key_counts[0].seen
        if key_set_index != _ALL_ROWS and skew_ratio > 1:
            hot_keys[key_set_index - 1].slices[key_hash] = math.ceil(3 * skew_ratio)
    return hot_keys
