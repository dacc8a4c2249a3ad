"""Incrementally updated merge-on-read tables with one logical row per key.

Updates append only the changed keys, and reads merge the rows for each key. Recent appends are
compacted periodically to keep reads cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.frames import stack
from footfall.sources.table import FOLD_AFTER, Table


@dataclass(frozen=True)
class IncrementalAggregate:
    """Per-key aggregates over an append-only source table: max for the columns in ``maxima``, sum for the rest.

    Each update is committed atomically with the source revision it covers, so every source row is
    counted exactly once, even if a job is interrupted or retried.
    """

    table: Table
    keys: Sequence[str]
    fold_after: int = FOLD_AFTER
    maxima: Sequence[str] = ()

    def catch_up(
        self, source: Table, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Update the aggregates with new source rows. ``aggregate_fn`` computes their per-key partial aggregates.

        Only new rows are read, unless compaction has merged them with processed rows, which forces a full refresh.
        Returns rows for the keys whose aggregates may have changed.
        """
        source_snapshot = source.snapshot()
        target_snapshot = self.table.snapshot()
        if target_snapshot.source_revision == source_snapshot.revision:
            return self.table.read(target_snapshot.after(target_snapshot.revision))
        if target_snapshot.source_revision < source_snapshot.base_revision:
            self.table.replace(
                self._by_key(aggregate_fn(source.read(source_snapshot))),
                source_revision=source_snapshot.revision,
            )
            return self.table.read()
        self.table.append(
            aggregate_fn(
                source.read(source_snapshot.after(target_snapshot.source_revision))
            ),
            target_snapshot,
            source_snapshot.revision,
        )
        appended_df = self.table.read_added_since(target_snapshot)
        self.table.fold(lambda df: self._by_key(self._merged(df)), self.fold_after)
        return appended_df

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the aggregates. ``prefilter`` runs before the merge and must keep all or none of a key's rows."""
        return self._merged(prefilter(self.table.read()))

    def _merged(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.keys]
        agg_exprs = [
            (F.max if name in self.maxima else F.sum)(name).alias(name)
            for name in value_columns
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs)

    def _by_key(self, df: DataFrame) -> DataFrame:
        """Sort each partition by key so that selective reads can skip most Parquet pages."""
        return df.sortWithinPartitions(*self.keys) if self.keys else df


@dataclass(frozen=True)
class UpsertTable:
    """A table of the latest row for each key, stored sorted by key. Upserts are idempotent."""

    table: Table
    keys: Sequence[str]
    fold_after: int = FOLD_AFTER

    def upsert(
        self,
        upserts_df: DataFrame,
        deletes_df: DataFrame | None = None,
        source_revision: int = 0,
    ) -> None:
        """Insert or replace the rows in ``upserts_df`` and delete those in ``deletes_df`` in a single commit."""
        snapshot = self.table.snapshot()
        changes = [upserts_df.withColumn("_live", F.lit(True))]
        if deletes_df is not None:
            changes.append(
                deletes_df.select(*upserts_df.columns, F.lit(False).alias("_live"))
            )
        versioned_df = stack(changes).withColumn(
            "_revision", F.lit(snapshot.revision + 1).cast("bigint")
        )
        self.table.append(
            versioned_df.sortWithinPartitions(*self.keys), snapshot, source_revision
        )
        self.table.fold(
            lambda df: self._merged(df).orderBy(*self.keys), self.fold_after
        )

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows. If ``prefilter`` drops a key's latest version, it must drop all older ones too."""
        return (
            self._merged(prefilter(self.table.read()))
            .where("_live")
            .drop("_live", "_revision")
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        """Return the latest version of each key. Tombstones are kept, as an older folder may still contain the row."""
        values = F.struct(*(name for name in df.columns if name not in self.keys))
        latest = F.max_by(values, F.struct("_revision", "_live")).alias("_latest")
        return df.groupBy(*self.keys).agg(latest).select(*self.keys, "_latest.*")
