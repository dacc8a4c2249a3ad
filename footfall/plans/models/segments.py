"""Segment devices by activity using k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.dedupe import dedupe_by_event_id
from footfall.schemas import EVENTS
from footfall.scratch import materialize
from footfall.session import run_concurrently
from footfall.sources.warehouse import Dataset

_ACTIVITY_COLUMNS = ("events", "products", "active_days", "cart_adds")

# k-means converges to a local optimum, so run it with this many seeds and keep the lowest-cost model.
_KMEANS_RESTARTS = 6


def aggregate_device_activity(events: DataFrame) -> DataFrame:
    """Count events, distinct products, active days and cart adds per device."""
    deduped_events = dedupe_by_event_id(
        events, "device_id", "product_id", "msg_time", "collection"
    )
    return (
        deduped_events.where("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("product_id").alias("products"),
            F.count_distinct(F.to_date("msg_time")).alias("active_days"),
            F.expr("count_if(collection = 'cart_add') AS cart_adds"),
        )
    )


def with_segment(devices: DataFrame, segments: int) -> DataFrame:
    """Add a ``segment`` column using k-means on log-transformed counts; 0 is the least active segment.

    Most devices share the same few small counts, so the model is fitted on distinct points weighted by frequency.
    """
    features = F.array(*map(F.log1p, _ACTIVITY_COLUMNS))
    points = materialize(
        devices.groupBy(*_ACTIVITY_COLUMNS).count().orderBy(*_ACTIVITY_COLUMNS)
    )
    centroids = sorted(
        _fit_centroids(
            points.withColumn("features", array_to_vector(features)), segments
        )
    )

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.log1p(name) - value) ** 2
            for name, value in zip(_ACTIVITY_COLUMNS, centroid)
        )

    distances = F.array(*map(squared_distance, centroids)).cast("array<double>")
    return devices.withColumn(
        "segment", F.array_position(distances, F.array_min(distances)).cast("int") - 1
    )


def _fit_centroids(points: DataFrame, segments: int) -> list[list[float]]:
    """Fit centroids. With at most ``segments`` points Spark's k-means fails, so return the points themselves."""
    sample_rows = points.select("features").take(segments + 1)
    if len(sample_rows) <= segments:
        return [row.features.toArray().tolist() for row in sample_rows]

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, seed=seed, weightCol="count", maxIter=20, tol=1e-2
        ).fit(points)

    models = run_concurrently(
        points.sparkSession, (partial(fit, seed) for seed in range(_KMEANS_RESTARTS))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def segment_visitors(spark: SparkSession, data: str, segments: int = 5) -> DataFrame:
    """Return each device's activity counts and segment, ranging from one-time viewers to frequent shoppers."""
    return with_segment(
        materialize(aggregate_device_activity(Dataset(spark, data)[EVENTS.name])),
        segments,
    )
