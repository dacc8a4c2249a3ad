"""Streaming interval join of cart adds to the product views that preceded them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import is_valid_event_time
from footfall.operators.joins import is_large_history, prefilter_by_batch, salted_join
from footfall.operators.merge import insert_if_absent
from footfall.operators.pruning import on_days_of
from footfall.operators.skew import HotKeys, find_hot_keys
from footfall.schemas import EVENTS
from footfall.scratch import materialize, new_folder_path
from footfall.sources.table import Table
from footfall.sources.warehouse import Dataset
from footfall.streaming.ledger import DeduplicationStore
from footfall.streaming.replay import replay
from footfall.streaming.running import QueryOptions, start_query

MAX_SECONDS_TO_CART = 1800

# At this bucket size, the lookback window fits within a single bucket for 75% of cart adds.
_BUCKET_SECONDS = 4 * MAX_SECONDS_TO_CART

_EVENT_COLUMNS = ("time_stamp", "id", "device_id", "product_id", "collection")
_JOIN_KEY = ("device_id", "product_id", "slot")


class ViewToCart:
    """Joins cart adds to views of the same product on the same device in the preceding 30 minutes.

    Views and cart adds are persisted in a deduplication store, and each batch is joined to the stored events
    within 30 minutes of its event dates. Matches are therefore found even for late or out-of-order events.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._steps = DeduplicationStore(
            Table(spark, f"{target}/steps"), _EVENT_COLUMNS
        )
        self._pairs = Table(spark, f"{target}/pairs")

    def start(self, events: DataFrame, options: QueryOptions) -> StreamingQuery:
        funnel_events = events.where(
            F.col("collection").isin("product_view", "cart_add")
            & is_valid_event_time("time_stamp")
        )
        return start_query(
            funnel_events.select(*_EVENT_COLUMNS).dropna(), self._add, options
        )

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _add(self, batch_df: DataFrame) -> None:
        """Insert new matches only, since replayed batches and events resent with new timestamps can repeat a match."""
        deduped_df = materialize(batch_df.distinct())
        self._steps.record(deduped_df)
        history_df = self._steps.table.read()
        if is_large_history(history_df):
            history_df = history_df.where(
                on_days_of(deduped_df, "time_stamp", MAX_SECONDS_TO_CART)
            )
            history_df = materialize(
                prefilter_by_batch(history_df, deduped_df, ["device_id", "product_id"])
            )

        (hot_keys,) = find_hot_keys(_bucket_views(history_df), _JOIN_KEY)
        matches = _pairs(
            _bucket_views(history_df), _bucket_cart_adds(deduped_df), hot_keys
        ).union(
            _pairs(_bucket_views(deduped_df), _bucket_cart_adds(history_df), hot_keys)
        )
        insert_if_absent(self._pairs, matches.distinct(), matches.columns)
        self._pairs.fold(lambda df: df.orderBy("cart_id", "view_id"))


def _bucket_views(events: DataFrame) -> DataFrame:
    return events.where("collection = 'product_view'").selectExpr(
        "device_id",
        "product_id",
        f"time_stamp DIV {_BUCKET_SECONDS} AS slot",
        "id AS view_id",
        "time_stamp AS viewed_at",
    )


def _bucket_cart_adds(events: DataFrame) -> DataFrame:
    """Explode each cart add into one row per time bucket that its lookback window overlaps."""
    buckets_expr = f"sequence((time_stamp - {MAX_SECONDS_TO_CART}) DIV {_BUCKET_SECONDS}, time_stamp DIV {_BUCKET_SECONDS})"
    return events.where("collection = 'cart_add'").selectExpr(
        "device_id",
        "product_id",
        f"explode({buckets_expr}) AS slot",
        "id AS cart_id",
        "time_stamp AS added_at",
    )


def _pairs(views: DataFrame, cart_adds: DataFrame, hot_keys: HotKeys) -> DataFrame:
    return (
        salted_join(views, cart_adds, hot_keys, ["view_id", "viewed_at"], "inner")
        .selectExpr(
            "cart_id",
            "view_id",
            "device_id",
            "product_id",
            "added_at - viewed_at AS seconds_to_cart",
        )
        .where(
            f"cart_id <> view_id AND seconds_to_cart BETWEEN 0 AND {MAX_SECONDS_TO_CART}"
        )
    )


def stream_view_to_cart(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream the archived events and match each cart add to the product views that preceded it."""
    job = ViewToCart(spark, target or new_folder_path(spark, "view-to-cart"))
    replay(
        Dataset(spark, data)[EVENTS.name].select(*_EVENT_COLUMNS, "msg_time"),
        job,
        batches,
    )
    return job.read()
