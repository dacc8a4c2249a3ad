import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from footfall.operators.ranking import rank_all, top_per_group
from tests.support import make_df, get_executed_plan, rows_of

SCHEMA = "name string, kind string, weight bigint"


@pytest.fixture
def many_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def rows():
    rng = random.Random(4)
    return [
        (f"n{i}", rng.choice("aab"), rng.choice([0, 0, 1, 2**40])) for i in range(300)
    ]


def test_ranks_and_running_totals_continue_across_partitions(many_blocks, rows):
    ranking = rank_all(
        make_df(many_blocks, SCHEMA, rows),
        [F.desc("weight"), "name"],
        weights=["weight"],
    )

    names, _, weights = zip(*sorted(rows, key=lambda row: (-row[2], row[0])))
    actual = rows_of(
        ranking.rows(running="weight").select("place", "name", "running_total")
    )
    assert len(ranking.summaries) > 1
    assert actual == list(zip(range(1, 301), names, accumulate(weights)))
    assert ranking.total("weight") == sum(weights)


def test_top_per_group_applies_limit_before_shuffle(spark, rows):
    plan = get_executed_plan(
        top_per_group(make_df(spark, SCHEMA, rows), ["kind"], ["name"], limit=3)
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]
