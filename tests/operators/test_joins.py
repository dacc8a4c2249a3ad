from pyspark.sql import functions as F

from footfall.operators import joins
from footfall.operators.joins import LookupTable, join_lookups, prefilter_by_batch
from footfall.operators.skew import find_hot_keys
from footfall.scratch import materialize
from tests.support import make_df, get_executed_plan, rows_of

# A third of the rows share one hot join key and another third have a null key.
SKEWED_ROWS = [(i, ["hot", None, f"k{i}"][i % 3]) for i in range(600)]
LABELS = {"hot": "H", "k2": "two", "unused": "U"}


def run_skewed_lookup(spark):
    labels_df = materialize(
        make_df(spark, "key string, label string", list(LABELS.items()))
    )
    return join_lookups(
        make_df(spark, "id int, key string", SKEWED_ROWS),
        LookupTable(labels_df, ["key"]),
        spread_by=["id"],
    )


def test_lookup_join_returns_each_row_exactly_once(either_size):
    actual = rows_of(run_skewed_lookup(either_size).select("id", "label"))
    assert actual == [(row_id, LABELS.get(key)) for row_id, key in SKEWED_ROWS]


def test_broadcasts_lookup_table_only_within_threshold(spark, large):
    assert "Broadcast" in get_executed_plan(run_skewed_lookup(spark))
    assert "Broadcast" not in get_executed_plan(run_skewed_lookup(large))


def test_shuffle_join_splits_hot_keys_across_partitions(large):
    large.conf.set("spark.sql.adaptive.enabled", "false")
    partition_sizes_df = (
        run_skewed_lookup(large).groupBy(F.spark_partition_id()).count()
    )
    assert max(size for _, size in rows_of(partition_sizes_df)) < len(SKEWED_ROWS) / 3


def test_uniformly_distributed_keys_are_not_split(large):
    hot_ids, hot_keys = find_hot_keys(
        make_df(large, "id int, key string", SKEWED_ROWS), ["id"], ["key"]
    )
    assert not hot_ids
    assert len(hot_keys.slices) == 2


def test_prefilters_history_only_when_batch_is_within_broadcast_limit(
    large, monkeypatch
):
    history_df = large.range(100)
    batch_df = large.range(98, 103)
    assert rows_of(prefilter_by_batch(history_df, batch_df, ["id"])) == [(98,), (99,)]
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 4)
    assert prefilter_by_batch(history_df, batch_df, ["id"]) is history_df
