"""Item-to-item recommendations based on co-occurrence in device view histories.

Each product has a candidate list of co-viewed products, and one additional list ranks all products by
popularity. A device's score for a product is the maximum across the device's candidate lists.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import timestamp_ntz_literal
from footfall.operators.dedupe import dedupe_by_event_id
from footfall.operators.frames import stack
from footfall.operators.joins import LookupTable, join_lookups
from footfall.operators.ranking import top_per_group
from footfall.operators.sequences import SkewAwareWindow
from footfall.schemas import EVENTS
from footfall.scratch import materialize
from footfall.sources.warehouse import Dataset

# Two products co-occur if they are at most this many positions apart in a device's first-view order.
CONTEXT_WINDOW = 4

# Added to a product's device count to down-weight chance co-occurrences of rare products.
SHRINKAGE = 10

# Candidate lists are paginated. Page size affects how much data is read, but never the result.
_PAGE_SIZE = 12

# Candidate lists are keyed by product ID; the popularity list uses a null ID.
_PRODUCT_LIST_KEY = "struct(product_id) AS list"
_POPULAR_LIST_KEY = "struct(string(NULL) AS product_id) AS list"


def build_candidate_lists(history: DataFrame) -> DataFrame:
    """Return the ``(list, product_id, score)`` entries of all candidate lists.

    In a product's list, the score is the smoothed share of its viewers that co-viewed the candidate. In the
    popularity list, it is the candidate's share of all history rows.
    """
    device_counts = history.groupBy("product_id").agg(F.count("*").alias("devices"))
    views = (
        SkewAwareWindow.of(history, ["device_id"], ["seen_at", "product_id"])
        .running_sum(step=F.lit(1))
        .rows
    )
    preceding_views = views.selectExpr(
        "device_id",
        f"explode(sequence(step + 1, step + {CONTEXT_WINDOW})) AS step",
        "product_id AS other",
    )
    pair_counts = (
        views.join(preceding_views, ["device_id", "step"])
        .selectExpr(
            "stack(2, product_id, other, other, product_id) AS (product_id, other)"
        )
        .groupBy("product_id", "other")
        .count()
    )
    related = join_lookups(
        pair_counts,
        LookupTable(device_counts, ["product_id"]),
        spread_by=["other"],
        profile=history,
    )
    related = related.selectExpr(
        _PRODUCT_LIST_KEY,
        "other AS product_id",
        f"count / (devices + {SHRINKAGE}) AS score",
    )
    return related.union(
        device_counts.selectExpr(
            _POPULAR_LIST_KEY, "product_id", f"try_divide(devices, {history.count()})"
        )
    )


def recommend(
    history: DataFrame, limit: int = 10, page_size: int = _PAGE_SIZE
) -> DataFrame:
    """Exactly the ``limit`` best unseen products per device, from distinct ``(device_id, product_id, seen_at)``.

    Giving every device its whole lists would pair it with the whole catalog. It first gets the top page
    of each, and then reads on only in those lists that could still change its result.
    """
    history = materialize(history)
    pages = materialize(
        _paginate(materialize(build_candidate_lists(history)), page_size)
    )
    device_lists = history.selectExpr("device_id", _PRODUCT_LIST_KEY).union(
        history.select("device_id")
        .distinct()
        .selectExpr("device_id", _POPULAR_LIST_KEY)
    )
    initial_top = materialize(
        _select_top_unseen(
            _read_page_entries(device_lists.selectExpr("*", "0L AS page"), pages),
            history,
            limit,
        )
    )
    extra_candidates = _read_page_entries(
        _find_additional_pages(
            device_lists, pages, initial_top, history, limit, page_size
        ),
        pages,
    )
    return _select_top_unseen(
        initial_top.drop("place").unionByName(extra_candidates), history, limit
    )


def _paginate(entries: DataFrame, page_size: int) -> DataFrame:
    """Split each list into numbered pages by descending score, recording each page's ``top_score``."""
    score_window = SkewAwareWindow.of(
        entries.withColumn("cost", -F.col("score")), ["list"], ["cost", "product_id"]
    )
    return (
        score_window.running_sum(place=F.lit(1))
        .rows.groupBy("list", F.expr(f"(place - 1) DIV {page_size} AS page"))
        .agg(
            F.expr("collect_list(struct(product_id, score)) AS entries"),
            F.expr("max(score) AS top_score"),
        )
    )


def _read_page_entries(requested_pages: DataFrame, pages: DataFrame) -> DataFrame:
    device_pages = join_lookups(
        requested_pages, LookupTable(pages, ["list", "page"]), spread_by=["device_id"]
    )
    return device_pages.selectExpr("device_id", "inline(entries)")


def _select_top_unseen(
    candidates: DataFrame, history: DataFrame, limit: int
) -> DataFrame:
    unseen = (
        stack(
            [candidates, history.selectExpr("device_id", "product_id", "true AS seen")]
        )
        .groupBy("device_id", "product_id")
        .agg(F.max("score").alias("score"), F.count("seen").alias("seen"))
        .where("seen = 0")
    )
    top_products = top_per_group(
        unseen, ["device_id"], [F.desc("score"), "product_id"], limit
    )
    return top_products.select("device_id", "place", "product_id", "score")


def _find_additional_pages(
    device_lists: DataFrame,
    pages: DataFrame,
    initial_top: DataFrame,
    history: DataFrame,
    limit: int,
    page_size: int,
) -> DataFrame:
    """Return additional pages from lists whose best unread score meets the device's cutoff in ``initial_top``.

    If a device has seen n products, a list's first n + ``limit`` entries suffice to find ``limit`` unseen ones.
    """
    unread = (
        pages.where("page > 0")
        .groupBy("list")
        .agg(F.expr("max(page) AS last"), F.expr("max(top_score) AS next"))
    )
    cutoffs = (
        stack(
            [
                history.select("device_id"),
                initial_top.where(F.col("place") == limit).select("device_id", "score"),
            ]
        )
        .groupBy("device_id")
        .agg(
            F.expr(f"(count_if(score IS NULL) + {limit - 1}) DIV {page_size} AS reach"),
            F.expr("max(score) AS bar"),
        )
        .where("reach > 0")
    )
    return (
        join_lookups(
            device_lists,
            LookupTable(unread, ["list"]),
            LookupTable(cutoffs, ["device_id"]),
            spread_by=["device_id", "list"],
        )
        .where("reach > 0 AND next >= coalesce(bar, 0)")
        .selectExpr(
            "device_id", "list", "explode(sequence(1, least(last, reach))) AS page"
        )
    )


def recommend_products(
    spark: SparkSession,
    data: str,
    learn_until: datetime = datetime(2025, 4, 7),
    limit: int = 10,
) -> DataFrame:
    """Recommend unseen products for each device, training on events that arrived before ``learn_until``."""
    events = dedupe_by_event_id(
        Dataset(spark, data)[EVENTS.name], "device_id", "product_id", "msg_time"
    )
    training = events.dropna().where(
        F.col("msg_time") < timestamp_ntz_literal(learn_until)
    )
    return recommend(
        training.groupBy("device_id", "product_id").agg(
            F.min("msg_time").alias("seen_at")
        ),
        limit,
    )
