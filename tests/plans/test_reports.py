import re
from datetime import date

import pyarrow.parquet as pq
from footfall.plans.reports.daily_views import upsert_daily_product_views
from footfall.plans.reports.daily_views_sql import UPSERT_DAILY_PRODUCT_VIEWS_SQL
from footfall.plans.reports.dashboard import (
    dashboard_for_latest_day,
    dashboard_refresh,
    report_hourly_views,
    report_stores_by_country,
    report_top_products,
)
from tests.support import (
    assert_same_rows,
    make_row,
    get_executed_plan,
    rows_of,
    run_sql,
    table,
    write_tables,
)


def test_report_parameters_are_safe_from_sql_injection(spark, awkward):
    # Synthetic SQL injection payload for this test.
    injection = "x' OR '1' = '1"
    assert report_stores_by_country(spark, awkward, country=injection).isEmpty()
    assert report_hourly_views(spark, awkward, product=injection).isEmpty()
    assert not report_hourly_views(spark, awkward, product="it's").isEmpty()


def test_hourly_views_are_sorted_by_hour_with_nulls_last(spark, awkward):
    *hours, last_hour = [
        row.event_hour for row in report_hourly_views(spark, awkward).collect()
    ]
    assert last_hour is None
    assert hours == sorted(hours)


def test_report_prunes_fact_columns_and_aggregates_before_shuffle_join(large, awkward):
    plan = get_executed_plan(report_top_products(large, awkward))
    assert re.search(r"fact_product_view.*ReadSchema: struct<product_key:bigint>", plan)
    assert "partial_sum" in plan.split("SortMergeJoin")[1]


def test_dashboard_refresh_with_new_filters_overwrites_reports(
    spark, awkward, tmp_path
):
    dashboard_refresh(spark, awkward, str(tmp_path))
    date_range = {"first_day": date(2025, 3, 2), "last_day": date(2025, 3, 8)}
    rows = rows_of(
        dashboard_refresh(
            spark, awkward, str(tmp_path), country="nowhere", **date_range
        )
    )

    count_sql = "SELECT count(*) FROM fact_product_view WHERE event_ts >= '2025-03-02' AND event_ts < '2025-03-09'"
    assert [
        (views,) for report, *_, views in rows if report == "total_events"
    ] == rows_of(run_sql(count_sql, awkward))
    assert "stores_by_country" not in {report for report, *_ in rows}
    assert sum(
        pq.read_table(report_dir).num_rows for report_dir in tmp_path.iterdir()
    ) == len(rows)


def test_daily_views_upsert_is_idempotent(spark, awkward, tmp_path):
    upsert_daily_product_views(spark, awkward, str(tmp_path))
    rerun_df = upsert_daily_product_views(spark, awkward, str(tmp_path))
    assert_same_rows(rerun_df, run_sql(UPSERT_DAILY_PRODUCT_VIEWS_SQL, awkward))


def make_product_views(product_id, *event_ids):
    return [
        make_row(
            ord(event_id),
            id=event_id,
            product_id=product_id,
            local_time="2025-03-20 10:00:00",
        )
        for event_id in event_ids
    ]


def test_daily_views_upsert_includes_facts_added_to_plain_parquet(spark, tmp_path):
    for count in (1, 3):
        facts = [
            {"view_id": str(n), "product_key": 1, "event_ts": make_row(0)["msg_time"]}
            for n in range(count)
        ]
        products = [{"product_key": 1, "product_id": "p"}]
        data_dir = write_tables(
            tmp_path / "data", fact_product_view=facts, dim_product=products
        )
        assert rows_of(
            upsert_daily_product_views(spark, data_dir, str(tmp_path / "sums")).select(
                "views"
            )
        ) == [(count,)]
