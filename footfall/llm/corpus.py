"""Helpers for reading corpus tables and building row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.frames import repartition_small_scan


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, repartitioning it if the scan is too small to use all cores."""
    return repartition_small_scan(
        spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
    )


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def select_ids_and_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns for Python UDFs.

    Null text becomes an empty string and invalid UTF-8 is replaced with U+FFFD.
    """
    return docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        *extra_cols,
    )


def text_key() -> Column:
    """Return a 128-bit content hash of ``text``, shared by exact duplicates."""
    return _digest(text_or_empty())


def row_key() -> Column:
    """Return a 128-bit hash of ``doc_id`` and ``text``. Unlike the id, it is never null."""
    return _digest(
        F.concat(
            F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
            F.lit(" "),
            text_or_empty(),
        )
    )


def in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, one of ``folds`` deterministic, even splits. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))
