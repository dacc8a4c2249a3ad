"""Per-group and global ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from footfall.scratch import materialize


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in ``place``.

    Spark pushes a constant limit on a row number down into every task before the shuffle, so even a
    huge group shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {int(limit)}")


@dataclass(frozen=True)
class Ranking:
    """Sorted rows in range-partitioned ``blocks``, with one summary row per block in the same order."""

    blocks: DataFrame
    summaries: Sequence[Row]

    def count(self) -> int:
        return self.total("_rows")

    def total(self, weight_col: str) -> int:
        """Return the sum of a weight column over all rows."""
        return sum(summary[weight_col] for summary in self.summaries)

    def rows(self, running: str | None = None) -> DataFrame:
        """Return the rows with a 1-based rank in ``place`` and, if ``running`` names a weight, its ``running_total``."""
        first_serials = {
            summary["_block"]: summary["_first"] for summary in self.summaries
        }
        offsets = {
            block: start + 1 - first_serials[block]
            for block, start in self._before_each_block("_rows").items()
        }
        ranked_df = self.blocks.selectExpr(
            "*", f"_serial + {_block_lookup_sql(offsets)} AS place"
        )
        if running is not None:
            running_sum_sql = f"sum(`{running}`) OVER (PARTITION BY _block ORDER BY _serial ROWS UNBOUNDED PRECEDING)"
            offset_sql = _block_lookup_sql(self._before_each_block(running))
            ranked_df = ranked_df.selectExpr(
                "*", f"{running_sum_sql} + {offset_sql} AS running_total"
            )
        return ranked_df.drop("_block", "_serial")

    def _before_each_block(self, measure: str) -> dict[int, int]:
        offsets, running_total = {}, 0
        for summary in self.summaries:
            offsets[summary["_block"]] = running_total
            running_total += summary[measure]
        return offsets


def rank_all(
    df: DataFrame, order_by: Sequence[Column | str], weights: Sequence[str] = ()
) -> Ranking:
    """Sort the rows for global row numbering and running totals of the integer ``weights`` columns.

    An unpartitioned window would run in a single task. Instead, a distributed sort splits the rows into
    consecutive blocks, one summary row per block is collected, and each block is offset by the totals of
    the preceding ones. The blocks are materialized, so both steps see the same data even if an executor is lost.
    """
    position_exprs = [
        "spark_partition_id() AS _block",
        "monotonically_increasing_id() AS _serial",
    ]
    blocks_df = materialize(df.orderBy(*order_by).selectExpr("*", *position_exprs))
    agg_exprs = ["min(_serial) AS _first", "count(*) AS _rows"]
    agg_exprs += [
        f"coalesce(sum(`{weight_col}`), 0) AS `{weight_col}`" for weight_col in weights
    ]
    summaries = blocks_df.groupBy("_block").agg(*map(F.expr, agg_exprs)).collect()
    return Ranking(blocks_df, sorted(summaries, key=lambda summary: summary["_first"]))


def _block_lookup_sql(block_values: Mapping[int, int]) -> str:
    literals = ", ".join(
        f"{block_values.get(block, 0)}L"
        for block in range(max(block_values, default=0) + 1)
    )
    return f"get(array({literals}), _block)"
