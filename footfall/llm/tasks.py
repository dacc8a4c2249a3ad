"""Helpers for Python UDFs over text: broadcast bounded-size models to executors and limit Arrow batch sizes."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import slice_text_batches
from footfall.llm.corpus import text_or_empty
from footfall.scratch import materialize
from footfall.session import with_settings

# Each batch is held twice in JVM off-heap memory and once more in Python. Spark's default size suits narrow rows.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}


class _PickledWithCode:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    A plain Spark broadcast would require the value's classes to be installed on the executors.
    """

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast the value to each executor once. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Broadcast ``func`` and apply it to slices of the ``text`` column as an Arrow UDF. Null is passed as empty."""
    broadcast_func = broadcast_value(spark, func)

    def apply(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [broadcast_func.value(batch["text"]) for batch in batches]
        )

    return F.arrow_udf(apply, return_type)(F.make_valid_utf8(text_or_empty()))


def map_and_materialize(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to small Arrow batches with ``mapInArrow`` and materialize the result."""
    with with_settings(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return materialize(df.mapInArrow(func, schema))
