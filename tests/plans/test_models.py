"""Evaluate models on held-out data or synthetic ground truth, and sanity-check them on edge-case and empty tables."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from footfall.plans.behaviour.visits_sql import SESSIONIZED_EVENTS_SQL
from footfall.plans.decoding.events_sql import DEDUPLICATED_EVENTS
from footfall.plans.models.cart_prediction import predict_cart_add
from footfall.plans.models.forecast import forecast_hourly_views
from footfall.plans.models.recommendations import (
    CONTEXT_WINDOW,
    SHRINKAGE,
    recommend,
    recommend_products,
)
from footfall.plans.models.robots import detect_robot_traffic
from footfall.plans.models.segments import segment_visitors
from tests.support import (
    make_row,
    make_df,
    get_executed_plan,
    rows_of,
    run_sql,
    sample_folder,
    write_tables,
)

MODELS = [
    recommend_products,
    predict_cart_add,
    forecast_hourly_views,
    segment_visitors,
    detect_robot_traffic,
]


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert rows_of(model(spark, empty)) == []


def recommend_by_brute_force(histories, limit):
    """Yield the top ``limit`` recommendations for each device by scoring every product it has not viewed."""
    viewer_counts = Counter(product for seen in histories.values() for product in seen)
    cooccurrences = Counter()
    for seen in histories.values():
        cooccurrences.update(
            (a, b)
            for i, a in enumerate(seen)
            for j, b in enumerate(seen)
            if 0 < abs(i - j) <= CONTEXT_WINDOW
        )

    def compute_affinity(seen_product, candidate):
        return cooccurrences[seen_product, candidate] / (
            viewer_counts[seen_product] + SHRINKAGE
        )

    for device, seen in histories.items():
        scores = {
            product: max(
                count / viewer_counts.total(),
                *(compute_affinity(seen_product, product) for seen_product in seen),
            )
            for product, count in viewer_counts.items()
            if product not in seen
        }
        for rank, product in enumerate(
            sorted(scores, key=lambda item: (-scores[item], item))[:limit], start=1
        ):
            yield device, rank, product, pytest.approx(scores[product])


def test_paginated_recommendations_match_brute_force(large):
    rng = random.Random(10)
    products = ["", *(f"p{i}" for i in range(24))]
    history_sizes = [25, 23, 18, *(rng.randint(1, 9) for _ in range(30))]
    histories = {
        f"d{i:02}": rng.sample(products, size) for i, size in enumerate(history_sizes)
    }
    rows = [
        (device, product, step)
        for device, seen in histories.items()
        for step, product in enumerate(seen)
    ]

    actual_df = recommend(
        make_df(large, "device_id string, product_id string, seen_at int", rows),
        limit=4,
        page_size=3,
    )
    assert rows_of(actual_df) == list(recommend_by_brute_force(histories, limit=4))


def test_recommendations_beat_popularity_baseline_on_held_out_events(spark):
    data_dir = sample_folder("sf0.01")
    train = defaultdict(set)
    holdout = defaultdict(set)
    views_sql = f"""SELECT device_id, product_id, min(msg_time) < '2025-04-07' FROM {DEDUPLICATED_EVENTS}
                WHERE device_id IS NOT NULL AND product_id IS NOT NULL GROUP BY device_id, product_id"""
    for device, product, is_training in rows_of(run_sql(views_sql, data_dir)):
        (train if is_training else holdout)[device].add(product)
    viewer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular_products = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )
    baseline = {
        device: [
            product for product in popular_products if product not in train[device]
        ][:10]
        for device in train
    }

    recommended = defaultdict(list)
    for device, _, product, _ in rows_of(recommend_products(spark, data_dir)):
        recommended[device].append(product)

    def count_hits(recommendations):
        return sum(
            not holdout[device].isdisjoint(products)
            for device, products in recommendations.items()
        )

    assert all(len(set(recommended[device]) - train[device]) == 10 for device in train)
    assert count_hits(recommended) > 1.3 * count_hits(baseline)


def test_cart_prediction_recovers_true_rates_on_held_out_visits(spark, tmp_path):
    rng, events = random.Random(11), []
    for i in range(4000):
        signed_in = rng.random() < 0.4
        visit = {"device_id": f"{signed_in} {i}", "user_agent": f"agent {i}"}
        events.append(
            {
                **visit,
                "time_stamp": i + 1,
                "email_address": "a@post.example" if signed_in else None,
            }
        )
        if rng.random() < (0.6 if signed_in else 0.1):
            events.append({**visit, "time_stamp": i + 2, "collection": "cart_add"})
    data_dir = write_tables(
        tmp_path,
        view_events=[make_row(n, id=str(n), **event) for n, event in enumerate(events)],
    )

    predictions = rows_of(predict_cart_add(spark, data_dir, learn_until=3001))
    assert len(predictions) == 1000
    for device, _, _, probability in predictions:
        assert probability == pytest.approx(
            0.6 if device.startswith("True") else 0.1, abs=0.04
        )


def test_cart_prediction_returns_correct_labels_and_valid_probabilities_on_edge_cases(
    spark, awkward
):
    visits_sql = f"""SELECT device_id, min(time_stamp) AS started_at, count(*) FILTER (collection = 'cart_add') > 0
                 FROM {SESSIONIZED_EVENTS_SQL} GROUP BY device_id, visit_no HAVING started_at >= 1743984000"""
    predictions = rows_of(predict_cart_add(spark, awkward))
    assert [row[:3] for row in predictions] == rows_of(run_sql(visits_sql, awkward))
    assert all(0 < probability < 1 for *_, probability in predictions)


def test_forecast_learns_daily_seasonality_without_data_leakage(spark, tmp_path):
    origin = datetime(2025, 3, 10)

    def get_view_count(hour):
        return (9 if hour % 24 >= 12 else 1) * (1 if hour < 0 else 3)

    timestamps = [
        origin + timedelta(hours=hour, minutes=5)
        for hour in range(-600, 170)
        for _ in range(get_view_count(hour))
    ]
    facts = [
        {"location_key": 1, "event_ts": ts}
        for ts in [*timestamps, None, datetime(2150, 1, 1)]
    ]
    facts += [{"location_key": key, "event_ts": origin} for key in (2, None)]
    locations = [
        {"location_key": 1, "country_code": ""},
        {"location_key": 2, "country_code": "only later"},
    ]
    data_dir = write_tables(tmp_path, fact_product_view=facts, dim_location=locations)

    assert rows_of(forecast_hourly_views(spark, data_dir, origin)) == [
        (
            "",
            origin + timedelta(hours=hour),
            get_view_count(hour),
            pytest.approx(get_view_count(hour - 168), abs=0.3),
        )
        for hour in range(168)
    ]


def test_cart_prediction_meets_auc_threshold_and_is_unbiased_on_sample_data(spark):
    pdf = predict_cart_add(spark, sample_folder("sf0.1")).toPandas()
    n_pos = pdf.carted.sum()
    auc = (
        (pdf.probability.rank()[pdf.carted].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(pdf) - n_pos)
    )
    assert len(pdf) >= 2000 and auc >= 0.65
    assert pdf.probability.mean() == pytest.approx(pdf.carted.mean(), abs=0.03)


def test_forecast_beats_mean_baseline_and_pushes_down_date_filter(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet
    data_dir = sample_folder("sf0.1")

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    forecasts = rows_of(forecast_hourly_views(spark, data_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_ts,2025-02-17.*LessThan\(event_ts,2025-03",
        plans[0],
    )

    baseline_sql = """SELECT country_code, count(*) / 504 FROM fact_product_view JOIN dim_location USING (location_key)
                  WHERE event_ts >= '2025-02-17' AND event_ts < '2025-03-10' GROUP BY ALL"""
    baseline = dict(rows_of(run_sql(baseline_sql, data_dir)))
    squared_error = sum(
        (actual - forecast) ** 2 for _, _, actual, forecast in forecasts
    )
    assert squared_error <= 0.9 * sum(
        (actual - baseline[country]) ** 2 for country, _, actual, _ in forecasts
    )


def test_segments_have_low_within_cluster_variance_and_are_ordered_by_activity(spark):
    data_dir = sample_folder("sf0.01")
    activity_sql = f"""SELECT device_id, count(*), count(DISTINCT product_id), count(DISTINCT msg_time::DATE),
                          count(*) FILTER (collection = 'cart_add')
                   FROM {DEDUPLICATED_EVENTS} WHERE device_id IS NOT NULL GROUP BY device_id"""
    actual = rows_of(segment_visitors(spark, data_dir))
    assert [row[:5] for row in actual] == rows_of(run_sql(activity_sql, data_dir))

    features = np.log1p([row[1:5] for row in actual])
    segments = np.array([row[5] for row in actual])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[segments]) ** 2).sum() < 0.3 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert centroids[0, 0] == centroids[:, 0].min()


def test_segmentation_handles_fewer_distinct_feature_vectors_than_segments(
    spark, tmp_path
):
    events = [
        make_row(i, id=str(i), device_id=device)
        for i, device in enumerate(["", "a", "b", "b", None])
    ]
    actual = rows_of(
        segment_visitors(spark, write_tables(tmp_path, view_events=events))
    )
    assert [(device, segment) for device, *_, segment in actual] == [
        ("", 0),
        ("a", 0),
        ("b", 1),
    ]


def generate_human_events(rng):
    """Yield events 45 seconds apart for visitors with stable cookies; a third of the visitors share a gateway IP."""
    for visitor_id in range(300):
        visitor = {
            "ip": f"home {visitor_id}" if visitor_id % 3 else "gateway",
            "device_id": f"d{visitor_id}",
        }
        for step in range(rng.randint(1, 12)):
            referrer = "https://shop.de/" if step or rng.random() < 0.5 else None
            yield {**visitor, "time_stamp": 1000 + 45 * step, "referrer_url": referrer}


@pytest.mark.parametrize(
    ("robots", "cookie", "seconds_apart"),
    [(0, None, 1), (4, None, 30), (4, "steady {0}", 0.2), (4, "new {0} {1}", 0.2)],
    ids=[
        "none",
        "slow-without-cookie",
        "fast-with-steady-cookie",
        "fast-with-rotating-cookies",
    ],
)
def test_detects_robots_with_spoofed_user_agents_without_false_positives(
    spark, tmp_path, robots, cookie, seconds_apart
):
    robot_events = [
        {
            "ip": f"robot {robot}",
            "time_stamp": int(1000 + step * seconds_apart),
            "device_id": cookie and cookie.format(robot, step),
            "referrer_url": cookie and "https://shop.de/",
        }
        for robot in range(robots)
        for step in range(600)
    ]
    quick_clicks = [
        {"ip": "impatient", "device_id": "quick", "time_stamp": 1000 + step}
        for step in range(4)
    ]
    events = [
        *generate_human_events(random.Random(12)),
        *quick_clicks,
        *robot_events,
        {"time_stamp": -1},
    ]
    rows = [
        make_row(i, id=str(i), user_agent="Chrome/1", **event)
        for i, event in enumerate(events)
    ]

    actual = rows_of(
        detect_robot_traffic(spark, write_tables(tmp_path, view_events=rows))
    )
    assert [ip for ip, *_, is_robot in actual if is_robot] == [
        f"robot {robot}" for robot in range(robots)
    ]
    assert all(math.isfinite(probability) for *_, probability, _ in actual)
