"""Compare approximate and exact results on edge-case tables and on tables too large for a sketch to be exact."""

import bisect
import random
from datetime import date, datetime

import pytest

from footfall.functions.expressions_sql import VALID_TIME_SQL, url_domain_sql
from footfall.plans.decoding.events_sql import DEDUPLICATED_EVENTS
from footfall.plans.estimates.feed import approx_arrival_delay, approx_heavy_hitters
from tests.support import make_row, rows_of, run_sql, write_tables

FACTS_WITH_LOCATION_SQL = """(
    SELECT country_code, event_ts::DATE AS day, f.ip_address
    FROM fact_product_view f JOIN dim_location USING (location_key)
    WHERE country_code IS NOT NULL AND event_ts IS NOT NULL AND f.ip_address IS NOT NULL)"""


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    rng = random.Random(9)
    facts = [
        {
            "view_id": str(i),
            "ip_address": str(rng.randrange(400_000)),
            "store_key": rng.choice([1, 1, 1, 2]),
            "product_key": rng.choice([1, 2]),
            "location_key": 1,
            "event_ts": datetime(2025, 3, rng.choice([1, 2, 7, 8, 20])),
        }
        for i in range(300_000)
    ]
    events = [
        make_row(
            i,
            id=str(i),
            ip=str(int(rng.paretovariate(0.3))),
            time_stamp=rng.randrange(2 * 10**9),
        )
        for i in range(30_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        fact_product_view=facts,
        view_events=events,
        dim_store=[{"store_key": key, "store_id": f"s{key}"} for key in (1, 2)],
        dim_product=[{"product_key": key, "product_id": f"p{key}"} for key in (1, 2)],
        dim_location=[{"location_key": 1, "ip_address": "1", "country_code": "DE"}],
    )


@pytest.fixture(params=["awkward", "crowded", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.03)


def test_heavy_hitters_match_exact_counts_at_one_percent_threshold(spark, data):
    exact_sql = f"""SELECT name, value, count(*)
                FROM (UNPIVOT (SELECT product_id, ip, {url_domain_sql("referrer_url")} AS referrer_domain FROM view_events)
                      ON COLUMNS(*))
                GROUP BY name, value HAVING 100 * count(*) >= (SELECT count(*) FROM view_events)"""
    assert rows_of(approx_heavy_hitters(spark, data)) == rows_of(
        run_sql(exact_sql, data)
    )


def test_arrival_delay_percentiles_are_observed_values_within_rank_tolerance(
    spark, data
):
    exact_sql = f"""SELECT msg_time::DATE, list_sort(list(floor(epoch(msg_time))::BIGINT - time_stamp))
                FROM {DEDUPLICATED_EVENTS} WHERE {VALID_TIME_SQL} GROUP BY ALL"""
    delays_by_day = dict(rows_of(run_sql(exact_sql, data)))
    actual = rows_of(approx_arrival_delay(spark, data))

    assert [day for day, *_ in actual] == list(delays_by_day)
    for day, event_count, *percentiles, max_delay in actual:
        delays = delays_by_day[day]
        assert (event_count, max_delay) == (len(delays), delays[-1])
        for quantile, delay in zip([0.5, 0.95, 0.99], percentiles):
            assert delay in delays
            assert bisect.bisect_left(delays, delay) <= (quantile + 0.001) * event_count
            assert (
                bisect.bisect_right(delays, delay) >= (quantile - 0.001) * event_count
            )
