"""Exact top-k co-occurring items for each item, ranked by the number of shared baskets.

Pair generation is quadratic in basket size, and a single bot's basket can contain the whole catalog.
The few largest baskets are therefore never expanded into pairs. Each becomes one bit in a per-item bitmask,
so co-occurrence in those baskets is a bit count. All other baskets are split into tiles of bounded size,
which distributes their pairs across the cluster but does not reduce the number of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import LookupTable, join_lookups
from footfall.operators.ranking import top_per_group
from footfall.scratch import materialize
from footfall.session import get_shuffle_partitions

TILE_SIZE = 256

# Keep this small because distinct masks are compared pairwise: ten bits give at most about half a million pairs.
MASK_BITS = 10


def top_cooccurring_items(
    basket_items_df: DataFrame,
    limit: int,
    min_shared: int,
    tile_size: int = TILE_SIZE,
    mask_bits: int = MASK_BITS,
) -> DataFrame:
    """Return the top ``limit`` co-occurring items for each item, given distinct ``(basket, item)`` rows.

    The result has ``item``, ``partner``, ``place`` (rank), and the number of baskets with both items (``shared``)
    or ``either`` item. Pairs must share at least ``min_shared`` baskets; ties are broken by ascending ``partner``.
    """
    basket_items_df = materialize(basket_items_df)
    large_baskets_df = materialize(_find_large_baskets(basket_items_df, tile_size))
    masked_baskets = [
        row.basket
        for row in large_baskets_df.orderBy(F.desc("tiles"), "basket").take(mask_bits)
    ]
    basket_bit = _basket_mask_bit(masked_baskets)

    items_df = materialize(
        basket_items_df.groupBy("item")
        .agg(F.count("*").alias("baskets"), F.bit_or(basket_bit).alias("mask"))
        .where(F.col("baskets") >= min_shared)
    )
    lookups = [
        LookupTable(items_df, ["item"]),
        LookupTable(large_baskets_df, ["basket"]),
    ]
    members_df = (
        join_lookups(
            basket_items_df.where(basket_bit == 0),
            *lookups,
            spread_by=["basket", "item"],
        )
        .where("baskets IS NOT NULL")
        .selectExpr("basket", "tiles", "struct(item, baskets, mask) AS member")
    )

    top_pairs_df = _top_by_shared_count(
        _count_pairs_by_tile(members_df).where(F.col("shared") >= min_shared),
        "item",
        limit,
    )
    if len(masked_baskets) >= min_shared:
        candidates_df = top_pairs_df.drop("place").unionByName(
            _top_pairs_by_mask(items_df, limit, min_shared, tile_size)
        )
        candidates_df = candidates_df.groupBy("item", "partner", "summed").agg(
            F.max("shared").alias("shared")
        )
        top_pairs_df = _top_by_shared_count(candidates_df, "item", limit)
    return top_pairs_df.selectExpr(
        "item", "partner", "place", "shared", "summed - shared AS either"
    )


def _count_pairs_by_tile(members_df: DataFrame) -> DataFrame:
    """For pairs in unmasked baskets, count all ``shared`` baskets and add both items' basket counts (``summed``)."""
    return (
        _generate_item_pairs(members_df)
        .selectExpr(
            "a.item AS item",
            "b.item AS partner",
            "a.baskets + b.baskets AS summed",
            "bit_count(a.mask & b.mask) AS in_masked",
        )
        .groupBy("item", "partner", "summed", "in_masked")
        .agg(F.expr("in_masked + count(*) AS shared"))
        .selectExpr(
            "stack(2, item, partner, partner, item) AS (item, partner)",
            "summed",
            "shared",
        )
    )


def _top_by_shared_count(
    candidates_df: DataFrame, group_col: str, limit: int
) -> DataFrame:
    return top_per_group(
        candidates_df, [group_col], [F.desc("shared"), "partner"], limit
    )


def _find_large_baskets(basket_items_df: DataFrame, tile_size: int) -> DataFrame:
    num_tiles = F.ceil(F.count("*") / tile_size).cast("int")
    return (
        basket_items_df.groupBy("basket")
        .agg(num_tiles.alias("tiles"))
        .where("tiles > 1")
    )


def _basket_mask_bit(masked_baskets: list[object]) -> Column:
    bit = F.when(~F.col("basket").isin(masked_baskets), 0)
    for position, basket in enumerate(masked_baskets):
        bit = bit.when(F.col("basket") == basket, 1 << position)
    return bit.cast("bigint")


def _generate_item_pairs(members_df: DataFrame) -> DataFrame:
    """Generate ``(basket, a, b)`` pairs with ``a < b`` from ``(basket, tiles, member)`` rows.

    Null ``tiles`` means one tile. Work is partitioned by tile pair, so no task processes an entire large basket.
    """
    tiles_df = (
        members_df.selectExpr("basket", "member", "coalesce(tiles, 1) AS tiles")
        .groupBy("basket", "tiles", F.expr("pmod(hash(member), tiles) AS tile"))
        .agg(F.collect_list("member").alias("members"))
    )
    left_df = tiles_df.selectExpr(
        "basket",
        "tile AS low",
        "explode(sequence(tile, tiles - 1)) AS high",
        "members AS left",
    )
    right_df = tiles_df.selectExpr(
        "basket",
        "explode(sequence(0, tile)) AS low",
        "tile AS high",
        "members AS right",
    )
    join_keys = ["basket", "low", "high"]
    # Tiles are small but expensive to process; a fixed partition count stops Spark from coalescing them by size.
    repartitioned_df = left_df.repartition(
        get_shuffle_partitions(members_df.sparkSession), *join_keys
    )
    return (
        repartitioned_df.join(right_df.hint("shuffle_hash"), join_keys)
        .selectExpr("basket", "low < high AS apart", "explode(left) AS one", "right")
        .selectExpr("basket", "apart", "one", "explode(right) AS other")
        .where("apart OR one < other")
        .selectExpr("basket", "least(one, other) AS a", "greatest(one, other) AS b")
    )


def _top_pairs_by_mask(
    items_df: DataFrame, limit: int, min_shared: int, tile_size: int
) -> DataFrame:
    """Return each item's top co-occurring items, counting only the masked baskets.

    Items with the same mask are interchangeable here, so masks are compared instead of items. Only the
    ``limit + 1`` smallest items per mask are candidates; the extra one allows for dropping self-pairs.
    """
    items_df = items_df.where(F.bit_count("mask") >= min_shared)
    mask_items_df = top_per_group(items_df, ["mask"], ["item"], limit + 1)
    mask_items_df = materialize(
        mask_items_df.groupBy("mask").agg(
            F.collect_list(F.struct("item", "baskets")).alias("offered")
        )
    )

    set_bits_df = mask_items_df.selectExpr(
        "explode(sequence(0, 63)) AS basket", "mask AS member"
    ).where("getbit(member, basket) = 1")
    mask_pairs_df = (
        _generate_item_pairs(
            set_bits_df.join(
                F.broadcast(_find_large_baskets(set_bits_df, tile_size)),
                "basket",
                "left",
            )
        )
        .where("shiftleft(1L, basket) = (a & b & -(a & b))")
        .selectExpr("stack(2, a, b, b, a) AS (own_mask, mask)")
        .union(mask_items_df.select("mask", "mask"))
        .withColumn("shared", F.expr("bigint(bit_count(own_mask & mask))"))
        .where(F.col("shared") >= min_shared)
    )
    candidates_df = mask_pairs_df.join(mask_items_df, "mask").selectExpr(
        "own_mask", "shared", "inline(offered) AS (partner, partner_baskets)"
    )
    top_partners_df = _top_by_shared_count(candidates_df, "own_mask", limit + 1)
    top_partners_df = top_partners_df.groupBy(F.col("own_mask").alias("mask")).agg(
        F.collect_list(F.struct("partner", "partner_baskets", "shared")).alias(
            "partners"
        )
    )
    return (
        join_lookups(
            items_df, LookupTable(top_partners_df, ["mask"]), spread_by=["item"]
        )
        .selectExpr("item", "baskets", "inline(partners)")
        .where("item <> partner")
        .selectExpr("item", "partner", "baskets + partner_baskets AS summed", "shared")
    )
