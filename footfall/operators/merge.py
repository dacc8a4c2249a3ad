"""Insert-if-absent, the only write operation that loads perform on a table.

Existing rows are never overwritten, so replaying rows, partially or after a lost checkpoint, is
idempotent. This gives exactly-once results from at-least-once delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from footfall.operators.frames import stack
from footfall.operators.joins import (
    exclude_existing_keys,
    is_large_history,
    prefilter_by_batch,
)
from footfall.scratch import materialize
from footfall.sources.table import Table

PruningPredicate = Callable[[DataFrame], Column]


def insert_if_absent(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    near: PruningPredicate | None = None,
    also_stored: DataFrame | None = None,
) -> None:
    """Append rows whose key is in neither the table nor ``also_stored``. The batch must be unique on ``keys``.

    A large history is prefiltered by the batch before the shuffle. ``near`` builds a pruning predicate
    from the batch to skip the rest of the history; it must hold for every stored row that matches the batch.
    Rows are written sorted by key, which also lets the reader skip most pages within a file.
    """
    snapshot = table.snapshot()
    history_dfs = [table.read(snapshot)] if snapshot.folders else []
    if also_stored is not None:
        history_dfs.append(also_stored)
    if history_dfs:
        batch_df = _filter_new_rows(
            stack(df.select(*keys) for df in history_dfs), batch_df, keys, near
        )
    table.append(batch_df.sortWithinPartitions(*keys), based_on=snapshot)


def _filter_new_rows(
    history_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    near: PruningPredicate | None,
) -> DataFrame:
    if is_large_history(history_df):
        batch_df = materialize(batch_df)
        if near is not None:
            history_df = history_df.where(near(batch_df))
        history_df = prefilter_by_batch(history_df, batch_df, keys)
    return exclude_existing_keys(batch_df, history_df, keys)
