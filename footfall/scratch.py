"""Scratch space on the cluster's shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from footfall.session import with_settings
from footfall.sources.files import HadoopPath

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Each row group is read by one task. Small row groups allow parallel reads even if few tasks wrote the table.
SMALL_ROW_GROUPS = {"parquet.block.size": str(2 * 2**20)}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(_SHARED_FOLDER_SETTING, None):
        return HadoopPath(spark, f"{folder}/{sc.applicationId}").absolute()
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique folder, deleted when the enclosing ``scratch_scope`` exits or else on application exit."""
    if scope := _scope_folder.get():
        return f"{scope}/{uuid.uuid4().hex}"
    folder = new_folder_path(spark, "scratch")
    HadoopPath(spark, folder).make_temporary_folder()
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit, so they do not accumulate in a streaming job."""
    folder = new_folder_path(spark, "batch")
    with HadoopPath(spark, folder).as_temporary_folder():
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back. ``options`` are passed to the Parquet writer.

    Like a checkpoint, this truncates the lineage and survives executor loss. It also enables column
    pruning downstream and gives the planner the actual size instead of an estimate compounded
    across joins.
    """
    return _materialize_to(scratch_folder(rows.sparkSession), rows, options)


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and clean up its intermediate files.

    Shuffle files are deleted as soon as their query finishes, and scratch tables when the function returns.
    """

    @wraps(step)
    def wrapper(rows: DataFrame, *args: object, **options: object) -> DataFrame:
        spark = rows.sparkSession
        folder = scratch_folder(spark)
        with scratch_scope(spark), with_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            return _materialize_to(folder, step(rows, *args, **options))

    return wrapper


def _materialize_to(
    folder: str, rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
