import random
from collections import Counter

from pyspark.sql import functions as F

from footfall.operators.sequences import SkewAwareWindow
from tests.support import make_df, rows_of

SCHEMA = "step int, key string, mark string, amount bigint"


def make_rows():
    """Generate skewed rows with a sparse `mark` column that must be forward-filled across all-null blocks."""
    rng = random.Random(5)
    keys = ["hot"] * 10 + [None] * 6 + [f"k{i}" for i in range(10)]
    return [
        (
            step,
            rng.choice(keys),
            f"m{step}" if rng.random() < 0.02 else None,
            rng.randint(0, 3),
        )
        for step in range(900)
    ]


def test_previous_and_running_sum_match_sequential_reference(either_size):
    rows = make_rows()
    expected = []
    last_marks = {}
    totals = Counter()
    for step, key, mark, amount in rows:
        totals[key] += amount
        expected.append((step, last_marks.get(key), totals[key]))
        last_marks[key] = mark or last_marks.get(key)

    window = SkewAwareWindow.of(
        make_df(either_size, SCHEMA, rows[::-1]), ["key"], ["step"]
    )
    result_df = (
        window.previous(last_mark=F.col("mark")).running_sum(total=F.col("amount")).rows
    )
    assert rows_of(result_df.select("step", "last_mark", "total")) == expected


def test_splits_hot_keys_into_small_blocks(large):
    blocks_df = SkewAwareWindow.of(
        make_df(large, SCHEMA, make_rows()), ["key"], ["step"]
    ).blocks
    block_sizes = rows_of(blocks_df.groupBy("key", "_block").count())
    assert {key for key, _, _ in block_sizes} == {"hot", None}
    assert max(size for _, _, size in block_sizes) < 900 / 8
