import random

import pytest
from pyspark.sql import functions as F

from footfall.functions.times import SECONDS_PER_DAY
from footfall.operators.joins import prefilter_by_batch
from footfall.operators.pruning import build_key_range_filter, on_days_of
from footfall.scratch import materialize
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import make_df, get_executed_plan, rows_of

# One ID per hour for a year, each prefixed with its creation time in hexadecimal epoch seconds.
HOURLY_IDS = [f"{1_700_000_000 + 3600 * hour:x}-event" for hour in range(365 * 24)]


def ids(spark, values):
    return make_df(spark, "id string", [(value,) for value in values])


def get_ids_after_pruning(spark, batch_ids, history_ids):
    return {
        value
        for (value,) in rows_of(
            ids(spark, history_ids).where(
                build_key_range_filter(ids(spark, batch_ids), "id")
            )
        )
    }


def test_day_filter_includes_batch_days_and_prunes_long_gaps(spark):
    batch_days = [0, *range(1000, 1100, 2), 40_000]
    batch_df = make_df(
        spark, "seconds bigint", [(day * SECONDS_PER_DAY + 5,) for day in batch_days]
    )
    calendar_df = spark.range(40_002).withColumn(
        "seconds", (F.col("id") + 1) * SECONDS_PER_DAY - 1
    )
    matched_days = {
        day for day, _ in rows_of(calendar_df.where(on_days_of(batch_df, "seconds")))
    }
    assert set(batch_days) <= matched_days <= {0, *range(1000, 1100), 40_000}


def test_key_range_filter_prunes_history_to_recent_ids_and_outliers(spark):
    batch_ids = [*HOURLY_IDS[-48:], HOURLY_IDS[100], "", "\U0001f48e"]
    assert get_ids_after_pruning(
        spark, [*batch_ids, None], HOURLY_IDS + batch_ids
    ) == set(batch_ids)


@pytest.mark.parametrize("size", [0, 200, 3000])
def test_key_range_filter_retains_all_batch_keys_regardless_of_distribution(
    spark, size
):
    rng = random.Random(13)
    batch_ids = [
        *EDGE_CASE_STRINGS,
        *(rng.randbytes(rng.randint(0, 4)).hex() for _ in range(size)),
    ]
    assert get_ids_after_pruning(spark, batch_ids, batch_ids) == set(batch_ids)


def test_key_range_filter_retains_invalid_utf8_key(spark):
    # Synthetic key containing invalid UTF-8.
    invalid_utf8_df = spark.range(1).selectExpr("CAST(X'61FF' AS string) AS id")
    assert (
        invalid_utf8_df.where(build_key_range_filter(invalid_utf8_df, "id")).count()
        == 1
    )


def test_key_range_filter_is_pushed_down_to_parquet(large):
    filtered_df = prefilter_by_batch(
        materialize(ids(large, HOURLY_IDS)), ids(large, HOURLY_IDS[-1:]), ["id"]
    )
    assert f"GreaterThanOrEqual(id,{HOURLY_IDS[-1]})" in get_executed_plan(filtered_df)
