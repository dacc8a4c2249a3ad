"""Helpers for creating, unioning, sizing and repartitioning DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's minimum file split size, and the smallest input worth parsing in a separate task.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**18


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_rows(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame of literals. Union it in before an aggregation to preserve empty groups."""
    rows_array = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(F.inline(rows_array)).toDF(*columns)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _estimate_task_count(scan_df: DataFrame) -> int:
    """Estimate a task count from the scan size, between one and the number of cores in the cluster."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(num_cores, estimate_size_bytes(scan_df) // _MIN_BYTES_PER_TASK))


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to increase parallelism before expensive per-row work.

    Large inputs already have enough splits and are returned unchanged, so any shuffle is small.
    """
    num_tasks = _estimate_task_count(scan_df)
    num_splits = math.ceil(estimate_size_bytes(scan_df) / _MIN_SPLIT_BYTES)
    return (
        scan_df.repartition(num_tasks)
        if num_tasks > 2 * max(num_splits, 1)
        else scan_df
    )
