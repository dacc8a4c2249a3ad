"""Find all pairs of similar texts that are not yet connected, using prefix filtering (Xiao et al., WWW 2008).

When shingles are sorted in a global order, rarest first, the first shingle shared by two similar sets must appear
early in both, since enough shingles must follow it to reach the required overlap. Shingles unique to one cluster sort
first and are excluded from the join, so an already connected cluster of near-duplicates triggers no comparisons
within itself.

Texts are partitioned into bounded-size blocks and matched against whole blocks. Each text therefore joins one
comparison group per block that may contain a match, regardless of how many matches that block contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import minhash
from footfall.llm.arrays import slice_text_batches
from footfall.llm.tasks import map_and_materialize
from footfall.operators.joins import LookupTable, join_lookups, salted_join
from footfall.operators.skew import find_hot_keys
from footfall.scratch import materialize, materialized

# Prevents floating-point rounding from excluding a pair exactly at the threshold.
_EPSILON = 1e-6


@materialized
def groups_across_clusters(
    members: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return ``group`` and ``key`` such that any two similar members of different clusters share a group.

    ``members`` and ``texts`` must be unique on ``key``. Each member has a ``cluster``, the fraction of a block it
    occupies (``room``), and a blocking key that similar members tend to share (``home``). A group spans at most two
    blocks.
    """
    compute_shingles = partial(_shingle_batches, shingle_words)
    shingle_sets = texts.join(_with_blocks(members), "key")
    shingle_sets = map_and_materialize(
        shingle_sets,
        compute_shingles,
        "key binary, cluster long, block long, size long, shingles array<long>",
    )
    prefixes = materialize(_select_prefix_shingles(shingle_sets, threshold))
    block_stats = prefixes.groupBy("shingle", F.col("block").alias("other")).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.when(F.min("cluster") == F.max("cluster"), F.min("cluster")).alias(
            "only_cluster"
        ),
    )
    (hot_keys,) = find_hot_keys(prefixes, ["shingle"])
    return (
        salted_join(prefixes, materialize(block_stats), hot_keys, ["key"], "inner")
        .where(
            "NOT cluster <=> only_cluster AND least_size <= reach AND size <= most_reach"
        )
        .selectExpr(
            "unhex(md5(concat_ws(' ', least(block, other), greatest(block, other)))) AS group",
            "key",
        )
        .distinct()
    )


def _with_blocks(members: DataFrame) -> DataFrame:
    """Assign each member a ``block``. Clusters that fill a block get their own; smaller ones share blocks by ``home``."""

    def with_total_size(df: DataFrame, group_col: str) -> DataFrame:
        totals = materialize(df.groupBy(group_col).agg(F.sum("room").alias("total")))
        return join_lookups(df, LookupTable(totals, [group_col]), spread_by=["key"])

    pooled = with_total_size(members, "cluster").withColumn(
        "pool", F.expr("if(total >= 1, cluster, home)")
    )
    pooled = with_total_size(materialize(pooled.drop("total")), "pool")
    return pooled.selectExpr(
        "key", "cluster", "xxhash64(pool, pmod(xxhash64(key), ceil(total))) AS block"
    )


def _select_prefix_shingles(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each ``shingle`` that could be the first one a set shares with a similar set in another cluster.

    ``reach`` is the upper bound on the other set's size in that case.
    """
    set_cols = ["key", "cluster", "block", "size"]
    exploded = shingle_sets.select(*set_cols, F.explode("shingles").alias("shingle"))
    in_multiple_clusters = (F.min("cluster") < F.max("cluster")).alias("in_several")
    shared_shingles = (
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("holders"), in_multiple_clusters)
        .where("in_several")
    )
    max_overlap = F.col("shared") - F.col("place")
    return (
        join_lookups(
            exploded,
            LookupTable(materialize(shared_shingles.drop("in_several")), ["shingle"]),
            spread_by=["key"],
        )
        .where("holders IS NOT NULL")
        .groupBy(*set_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
                "shingle"
            ].alias("in_order")
        )
        .withColumn("shared", F.size("in_order"))
        .withColumn(
            "length", F.col("shared") - F.ceil(F.col("size") * threshold - _EPSILON) + 1
        )
        .where("length > 0")
        .select(
            *set_cols,
            "shared",
            F.posexplode(F.expr("slice(in_order, 1, int(length))")).alias(
                "place", "shingle"
            ),
        )
        .select(
            *set_cols,
            "shingle",
            (
                (max_overlap * (1 + threshold) + _EPSILON) / threshold - F.col("size")
            ).alias("reach"),
        )
    )


def _shingle_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = minhash.build_shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("key", "cluster", "block")},
                "size": shingle_sets.sizes,
                "shingles": pa.ListArray.from_arrays(
                    shingle_sets.offsets, shingle_sets.values.view(np.int64)
                ),
            }
        )
