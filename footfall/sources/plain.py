"""Publish plain Parquet directories at fixed paths for external tools to read."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import HadoopPath

_OUTPUT_FILE_PATTERN = re.compile(r"(.*/)?rows-\d+\.parquet")


def publish(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the Parquet data in ``folder`` with ``rows`` and return a DataFrame that reads it back.

    Spark's overwrite mode would delete everything at the path and leave it empty while the job runs. Instead, the
    output is fully staged first, then each file replaces the existing file with the same index. Stale files are
    overwritten with empty Parquet files, so no existing path is deleted. Raises ``FileExistsError`` if the folder
    contains files that this package did not publish.
    """
    spark = rows.sparkSession
    folder = str(folder).rstrip("/")
    existing_files = set(HadoopPath(spark, folder).visible_files())
    if not all(map(_OUTPUT_FILE_PATTERN.fullmatch, existing_files)):
        raise FileExistsError(
            f"{folder} holds files that were not published by this package"
        )

    staging_dir = f"{folder}/_draft-{uuid.uuid4().hex}"
    with HadoopPath(spark, staging_dir).as_temporary_folder():
        rows.write.parquet(
            f"{staging_dir}/rows", partitionBy=list(partition_by) or None
        )
        published_files = _move_staged_files(spark, f"{staging_dir}/rows", folder)
        if stale_files := existing_files - published_files:
            rows.drop(*partition_by).limit(0).write.parquet(f"{staging_dir}/none")
            empty_file = HadoopPath(
                spark,
                f"{staging_dir}/none/{next(HadoopPath(spark, f'{staging_dir}/none').visible_files())}",
            )
            for path in stale_files:
                empty_file.copy_over(HadoopPath(spark, f"{folder}/{path}"))
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def _move_staged_files(spark: SparkSession, staging_dir: str, folder: str) -> set[str]:
    """Move staged files to ``folder``, numbered from 0 per partition, and return their relative paths."""
    moved_files, file_counts = set(), Counter()
    for path in sorted(HadoopPath(spark, staging_dir).visible_files()):
        partition = posixpath.dirname(path)
        target_path = posixpath.join(
            partition, f"rows-{file_counts[partition]:05}.parquet"
        )
        HadoopPath(spark, f"{staging_dir}/{path}").move_over(
            HadoopPath(spark, f"{folder}/{target_path}")
        )
        file_counts[partition] += 1
        moved_files.add(target_path)
    return moved_files
