"""Table-backed deduplication for exactly-once counting of streams with arbitrarily late rows and duplicates.

Bounding Spark's state store requires a watermark, which drops late rows, so the state is kept in a table
instead. Duplicates share a timestamp, so each batch reads only the stored rows for its own dates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from footfall.operators.merge import insert_if_absent
from footfall.operators.pruning import on_days_of
from footfall.sources.summaries import IncrementalAggregate
from footfall.sources.table import Table


@dataclass(frozen=True)
class DeduplicationStore:
    """Stores the distinct rows seen so far. ``keys`` uniquely identify a row; the first must hold epoch seconds."""

    table: Table
    keys: Sequence[str]

    def record(self, batch_df: DataFrame) -> None:
        """Insert the rows that are not already stored. Recording a batch is idempotent."""
        self.table.fold(lambda df: df.orderBy(*self.keys))
        insert_if_absent(
            self.table,
            batch_df.distinct(),
            self.keys,
            near=partial(on_days_of, seconds=self.keys[0]),
        )

    def count(
        self,
        batch_df: DataFrame,
        aggregate: IncrementalAggregate,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Record the batch, then update ``aggregate`` with any stored rows it has not yet processed."""
        self.record(batch_df)
        aggregate.catch_up(self.table, aggregate_fn)
