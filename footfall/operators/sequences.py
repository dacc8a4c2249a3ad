"""Skew-aware window functions over the preceding rows of each key."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.skew import find_hot_keys
from footfall.scratch import materialize

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, which must be unique within a key.

    A non-hot key is a single window partition. Rows with hot keys are range-partitioned into evenly
    sized blocks, regardless of how their sort values are distributed. Each block is a separate window
    partition whose results are combined with the aggregate of the preceding blocks. These aggregates
    have one row per block and hot key, bounded by the shuffle partition count, so they are broadcast.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    blocks: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        profile: DataFrame | None = None,
    ) -> SkewAwareWindow:
        """Build the window, detecting hot keys in ``df`` or in ``profile``, a cheaper DataFrame with similar keys."""
        (hot_keys,) = find_hot_keys(df if profile is None else profile, keys)
        if not hot_keys:
            return cls(keys, order_by, df)
        df = materialize(df)
        hot_df = df.where(hot_keys.holds_row()).repartitionByRange(
            sum(hot_keys.slices.values()), *keys, *order_by
        )
        blocks_df = materialize(
            hot_df.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        )
        return cls(keys, order_by, df.where(~hot_keys.holds_row()), blocks_df)

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.blocks is None
            else self.ordinary.unionByName(self.blocks.drop(_BLOCK_COLUMN))
        )

    def previous(self, **exprs: Column) -> SkewAwareWindow:
        """Add each expression's last non-null value from the preceding rows of the same key."""
        return self._accumulate(
            exprs,
            last_row=-1,
            along=lambda expr: F.last(expr, ignorenulls=True),
            of_block=lambda expr: F.max_by(
                expr, F.when(expr.isNotNull(), F.struct(*self.order))
            ),
            combine=F.coalesce,
        )

    def running_sum(self, **exprs: Column) -> SkewAwareWindow:
        """Add each expression's running sum per key, including the current row. Values must not be null."""
        return self._accumulate(
            exprs,
            last_row=0,
            along=F.sum,
            of_block=F.sum,
            combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
        )

    def _accumulate(
        self,
        exprs: Mapping[str, Column],
        last_row: int,
        along: Callable[[Column], Column],
        of_block: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> SkewAwareWindow:
        def build_window_columns(*partition_cols: str) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            window = window.rowsBetween(Window.unboundedPreceding, last_row)
            return {name: along(expr).over(window) for name, expr in exprs.items()}

        non_hot_df = self.ordinary.withColumns(build_window_columns(*self.keys))
        if self.blocks is None:
            return dataclasses.replace(self, ordinary=non_hot_df)

        block_key = [*self.keys, _BLOCK_COLUMN]
        prefix_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs_df = (
            self.blocks.groupBy(*block_key)
            .agg(*(of_block(expr).alias(name) for name, expr in exprs.items()))
            .select(
                F.struct(*block_key).alias("_for"),
                F.struct(
                    *(
                        along(F.col(name)).over(prefix_window).alias(name)
                        for name in exprs
                    )
                ).alias("_before"),
            )
        )
        blocks_df = (
            self.blocks.withColumns(build_window_columns(*block_key))
            .join(
                F.broadcast(prefix_aggs_df),
                F.struct(*block_key) == F.col("_for"),
                "left",
            )
            .withColumns(
                {name: combine(F.col(name), F.col("_before")[name]) for name in exprs}
            )
            .drop("_for", "_before")
        )
        return dataclasses.replace(self, ordinary=non_hot_df, blocks=blocks_df)
