"""Daily view counts per product, updated incrementally from new and late-arriving events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import parse_local_timestamp
from footfall.operators.dedupe import dedupe_by_event_id
from footfall.operators.frames import stack
from footfall.operators.joins import prefilter_by_batch
from footfall.operators.merge import insert_if_absent
from footfall.plans.reports.counting import count_views, get_dated_facts
from footfall.schemas import EVENTS, FACT
from footfall.scratch import new_folder_path, scratch_scope
from footfall.sources.summaries import IncrementalAggregate
from footfall.sources.table import Table
from footfall.sources.warehouse import Dataset

_KEY = ("event_date", "product_id")


class DailyProductViews:
    """View counts per day and product, from the star schema at path ``star`` plus events not yet loaded into it.

    A ledger table tracks events counted before they reach the fact table. Once such an event is loaded, its count
    moves from ``new_views`` to ``stored_views``, so it is counted exactly once regardless of load and upsert order.
    """

    def __init__(self, spark: SparkSession, folder: str, star: str) -> None:
        self._star = partial(Dataset, spark, star)
        self._ledger = Table(spark, f"{folder}/counted_events")
        self._of_events = IncrementalAggregate(
            Table(spark, f"{folder}/views_of_events"), _KEY
        )
        self._of_facts = IncrementalAggregate(
            Table(spark, f"{folder}/views_of_facts"), _KEY
        )

    def add(self, events: DataFrame) -> None:
        """Upsert counts for events not in the fact table or ledger, and for facts loaded since the last run."""
        event_date = F.to_date(parse_local_timestamp("local_time"))
        deduped_events = dedupe_by_event_id(
            events.withColumn("event_date", event_date), *_KEY
        )
        with scratch_scope(events.sparkSession):
            star = self._star()
            insert_if_absent(
                self._ledger,
                deduped_events,
                ["id"],
                also_stored=star[FACT.name].selectExpr("view_id AS id"),
            )
            star.count_facts_into(self._of_facts, self._count_facts)
        self._of_events.catch_up(self._ledger, _count_events)
        self._ledger.fold(lambda df: df.orderBy("id"))

    def read(self) -> DataFrame:
        """Return view counts with the effect of new events on each row: ``inserted``, ``updated`` or ``kept``."""
        return (
            stack([self._of_facts.table.read(), self._of_events.table.read()])
            .groupBy(*_KEY)
            .agg(F.sum("stored_views").alias("stored"), F.sum("new_views").alias("new"))
            .selectExpr(
                *_KEY,
                "stored + new AS views",
                "CASE WHEN stored = 0 THEN 'inserted' WHEN new = 0 THEN 'kept' ELSE 'updated' END AS change",
            )
            .where("views > 0")
        )

    def _count_facts(self, facts: DataFrame) -> DataFrame:
        fact_counts = count_views(
            self._star(), _KEY, get_dated_facts({FACT.name: facts})
        )
        ledger = self._ledger.read()
        fact_ids = facts.selectExpr("view_id AS id")
        # Prefilter both join sides: the facts are larger on the first run, the ledger on later runs.
        ledger, fact_ids = prefilter_by_batch(
            ledger, fact_ids, ["id"]
        ), prefilter_by_batch(fact_ids, ledger, ["id"])
        already_counted = _count_events(ledger.join(fact_ids, "id", "left_semi"))
        retractions = already_counted.withColumn("new_views", -F.col("new_views"))
        return fact_counts.selectExpr(
            *_KEY, "views AS stored_views", "0L AS new_views"
        ).union(retractions)


def _count_events(counted_events: DataFrame) -> DataFrame:
    return (
        counted_events.dropna()
        .groupBy(*_KEY)
        .agg(F.expr("0L AS stored_views"), F.expr("count(*) AS new_views"))
    )


def upsert_daily_product_views(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Build daily view counts per product from existing facts on the first run, then upsert new events and facts."""
    summary = DailyProductViews(
        spark, target or new_folder_path(spark, "daily-views"), star=data
    )
    summary.add(Dataset(spark, data)[EVENTS.name])
    return summary.read()
