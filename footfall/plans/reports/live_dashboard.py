"""Incremental dashboard refresh that runs alongside a load without re-aggregating historical data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from footfall.operators.joins import is_large_history, prefilter_by_batch
from footfall.plans.reports.counting import count_views
from footfall.plans.reports.dashboard import REPORTS, Dashboard, Report, ReportFilters
from footfall.schemas import FACT, SURROGATE_KEY_DIMENSIONS
from footfall.scratch import materialize
from footfall.sources.summaries import IncrementalAggregate
from footfall.sources.table import Table
from footfall.sources.warehouse import Warehouse


class LiveDashboard:
    """Publishes the seven reports to the warehouse's ``reports`` folder.

    Each report is ranked from its own incremental aggregate, which a refresh updates with new facts only.
    Counts never decrease, so the only top-N candidates are the previous top N and the keys just updated.
    The aggregates cover every country and product, so the filters can change between restarts.
    """

    def __init__(
        self, warehouse: Warehouse, filters: ReportFilters = ReportFilters()
    ) -> None:
        self._warehouse = warehouse
        self._selection = filters
        self._counts = {
            report: IncrementalAggregate(
                Table(warehouse.spark, f"{warehouse.root}/counts/{report.name}"),
                report.counted_by,
            )
            for report in REPORTS
        }
        self._dashboard = Dashboard(warehouse.spark, f"{warehouse.root}/reports")
        self._shows_all_counted = False

    def refresh(self) -> None:
        """Aggregate unprocessed facts and overwrite the report tables."""
        last_refresh_succeeded, self._shows_all_counted = self._shows_all_counted, False
        self._dashboard.publish(partial(self._current_rows, last_refresh_succeeded))
        self._shows_all_counted = True

    def read(self) -> DataFrame:
        return self._dashboard.read()

    def _current_rows(self, last_refresh_succeeded: bool, report: Report) -> DataFrame:
        totals = self._counts[report]
        increments = totals.catch_up(
            self._warehouse.table(FACT), partial(self._count, report)
        )

        def prefilter_candidates(counts: DataFrame) -> DataFrame:
            if not (
                last_refresh_succeeded
                and report.limit
                and report.chosen is None
                and is_large_history(counts)
            ):
                return counts
            keys = increments.select(*report.labels).union(
                self._dashboard.rows_of(report).select(*report.labels)
            )
            return prefilter_by_batch(counts, materialize(keys), report.labels)

        return report.rank(totals.read(prefilter_candidates), self._selection)

    def _count(self, report: Report, facts: DataFrame) -> DataFrame:
        dimensions = {
            dimension.name: prefilter_by_batch(
                self._warehouse.table(dimension).read(), facts, [dimension.primary_key]
            )
            for dimension in SURROGATE_KEY_DIMENSIONS
            if any(name in dimension.columns for name in report.counted_by)
        }
        return count_views(dimensions, report.counted_by, facts)
