"""Write pages as deduplicated WARC files and read WARC files in byte-range splits."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)
from footfall.operators.joins import LookupTable, join_lookups
from footfall.scratch import materialize
from footfall.sources.files import HadoopPath

PAGE_ID_HEADER = "Page-ID"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 2**22
_READ_AHEAD_BYTES = 2**20
_MIN_SPLIT_BYTES, _MAX_SPLIT_BYTES = 2**16, 2**26


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``pages_df`` (``page_id``, ``url``, ``html``) to a new or empty folder.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ID is a ``response``, and the rest are ``revisit`` records referencing it.

    Duplicate rows produce duplicate records. A page with no ID is always a response, a missing URL defaults to
    ``about:blank``, and extra columns are ignored. Empty input writes no files. Each task commits its file by
    renaming it, so task retries leave no partial or duplicate records.
    """
    output_dir = HadoopPath(pages_df.sparkSession, folder)
    if next(output_dir.children(), None) is not None:
        raise FileExistsError(f"{folder} is not empty")

    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages_df = pages_df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals_df = (
        pages_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("page_id").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined_df = join_lookups(
        pages_df,
        LookupTable(materialize(originals_df), ["content"]),
        spread_by=["page_id"],
    )

    file_system, path = _resolve_file_system(output_dir.absolute())
    file_system.create_dir(path)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    output_paths_df = joined_df.mapInArrow(
        partial(_write_file, output_dir.absolute(), date), "path string"
    )
    output_paths_df.write.save(format="noop", mode="append")


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int | None = None,
    skip_damage: bool = False,
) -> DataFrame:
    """Recursively read all records, with headers and payloads, from the ``*.warc.gz`` files under ``folder``.

    Files are divided into splits of ``split_bytes``, sized by default to use all cores. Each task scans its split
    for the gzip magic bytes, starts at the first match that decodes as a WARC record, and reads all records
    that start in the split. No index is needed, and the result is independent of the split boundaries.

    Corrupt data fails the job unless ``skip_damage`` is set. Empty files and folders produce no rows.
    """
    listing_df = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    files_df = listing_df.select("path", "length")
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    if split_bytes is None:
        target_bytes = total_bytes // (2 * spark.sparkContext.defaultParallelism)
        split_bytes = min(max(target_bytes, _MIN_SPLIT_BYTES), _MAX_SPLIT_BYTES)
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits_df = files_df.where("length > 0").withColumn(
        "start", F.explode(start_offsets)
    )
    num_tasks = 1 + total_bytes // max(split_bytes, _MIN_SPLIT_BYTES)
    read_partition = partial(_read_splits, split_bytes, skip_damage)
    return splits_df.repartition(num_tasks).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill ``columns`` of each revisit from the record it references, or with null if that record is missing."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.where(is_revisit).drop(*columns)
    non_revisits_df = records_df.where(~is_revisit)
    referenced_ids_df = revisits_df.select("refers_to").distinct()
    originals_df = non_revisits_df.select(
        F.col("record_id").alias("refers_to"), *columns
    ).join(referenced_ids_df, "refers_to", "left_semi")
    lookup = LookupTable(
        materialize(originals_df.dropDuplicates(["refers_to"])), ["refers_to"]
    )
    return non_revisits_df.unionByName(
        join_lookups(revisits_df, lookup, spread_by=["record_id"])
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(r"([\w+.-]+):(//[^/]*)?(.*)", uri).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    file_system, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority}/"
    )
    return file_system, root.rstrip("/") + path


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    file_system, path = _resolve_file_system(folder)
    task = TaskContext.get()
    temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
    final_path = f"{path}/pages-{task.partitionId():05}.warc.gz"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_AHEAD_BYTES
    ) as file:
        for page in chain([first_page], pages):
            file.write(_encode_page_record(page, date))
    file_system.move(temp_path, final_path)
    yield pa.record_batch({"path": [final_path]})


def _encode_page_record(page: Mapping[str, Any], date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, str(page_id) + '/' + page['content'].hex()).urn}>"

    payload = page["payload"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: page["page_id"],
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if page["page_id"] is None or page["original"] in (None, page["page_id"]):
        return encode_record(headers, http_headers.encode() + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": make_record_id(page["original"]),
        "WARC-Truncated": "length",
    }
    return encode_record(headers | revisit_headers, http_headers.encode())


def _read_splits(
    split_bytes: int, skip_damage: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _read_split(
            split["path"], split["length"], split["start"], split_bytes, skip_damage
        ):
            rows.append(row)
            buffered_bytes += len(row["payload"]) + sum(
                map(len, row["headers"].values())
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_split(
    uri: str, file_size: int, start: int, length: int, skip_damage: bool
) -> Iterator[dict[str, Any]]:
    file_system, path = _resolve_file_system(uri)
    with io.BufferedReader(
        file_system.open_input_file(path), _READ_AHEAD_BYTES
    ) as file:
        try:
            for record in read_records_in_range(
                file, file_size, start, min(start + length, file_size), skip_damage
            ):
                yield {
                    "path": uri,
                    "offset": record.start,
                    "record_id": record.headers["warc-record-id"],
                    "record_type": record.headers["warc-type"],
                    "url": record.headers.get("warc-target-uri"),
                    "refers_to": record.headers.get("warc-refers-to"),
                    "headers": record.headers,
                    "payload": record.payload(),
                }
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{uri}: {error}") from None
