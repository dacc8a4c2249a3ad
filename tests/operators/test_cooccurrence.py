import random
from collections import defaultdict

import pytest

from footfall.operators.cooccurrence import MASK_BITS, top_cooccurring_items
from tests.support import make_df, rows_of


def brute_force(basket_items, limit, min_shared):
    baskets_by_item = defaultdict(set)
    for basket, item in basket_items:
        baskets_by_item[item].add(basket)
    for item, baskets in baskets_by_item.items():
        ranked = sorted(
            (-len(baskets & other_baskets), other_item)
            for other_item, other_baskets in baskets_by_item.items()
            if other_item != item
        )
        for rank, (negated_count, other_item) in enumerate(ranked[:limit], start=1):
            if -negated_count >= min_shared:
                yield item, other_item, rank, -negated_count, len(
                    baskets | baskets_by_item[other_item]
                )


@pytest.mark.parametrize("mask_bits", [0, 3, MASK_BITS])
def test_top_cooccurring_items_match_brute_force_across_mask_sizes(large, mask_bits):
    rng = random.Random(8)
    items = [f"i{i}" for i in range(60)]
    basket_sizes = [
        60,
        45,
        30,
        30,
        12,
        *(rng.randint(1, 8) for _ in range(130 if mask_bits == MASK_BITS else 25)),
    ]
    basket_items = [
        (f"b{basket}", item)
        for basket, size in enumerate(basket_sizes)
        for item in rng.sample(items, size)
    ]

    baskets_df = make_df(large, "basket string, item string", basket_items)
    result_df = top_cooccurring_items(
        baskets_df, limit=3, min_shared=2, tile_size=4, mask_bits=mask_bits
    )
    assert rows_of(result_df) == sorted(
        brute_force(basket_items, limit=3, min_shared=2)
    )
