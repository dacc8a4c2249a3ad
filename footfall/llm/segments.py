"""Content-defined chunking: split texts so that equal substrings are segmented the same way at any offset.

A *window* is any substring of a given length. Its *anchor* is its minimizer, the substring with the smallest hash
(winnowing; Schleimer, Wilkerson and Aiken, 2003), so equal windows have the same anchor at the same offset. Consecutive
windows with the same anchor form a *segment*. Every window belongs to exactly one segment, and a segment is shorter
than two windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import HASH_MULTIPLIER, RaggedArray, sliding_uint64, mix64
from footfall.llm.tasks import map_and_materialize

# Anchors are selected for this many windows at a time; the low bits of each hash store its index in the batch.
_WINDOWS_PER_BATCH = 2**16

_SEGMENT_SCHEMA = (
    "row binary, content bigint, start bigint, last_start bigint, copies bigint, length int, phase int, "
    "anchor bigint, digest binary"
)


def segment_texts(texts: DataFrame, window: int, stride: int) -> DataFrame:
    """Split the bytes in ``text`` into segments, each tagged with its source ``row`` key and ``content`` hash.

    Each segment has a ``start``, a ``length``, a ``digest`` of its bytes, an ``anchor`` hash, and a ``phase``: its
    first offset that is a multiple of ``stride`` away from the anchor. Consecutive identical segments, as in periodic
    text, are run-length encoded as one row with the number of ``copies`` and the ``last_start``.
    """
    hashed = texts.select("row", "text", F.xxhash64("text").alias("content"))
    return map_and_materialize(
        hashed, partial(_segment_batches, window, stride), _SEGMENT_SCHEMA
    )


def _segment_batches(
    window: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = RaggedArray.from_arrow(batch["text"])
        for base in range(0, len(texts.values) - window + 1, _WINDOWS_PER_BATCH):
            data = texts.values[base : base + _WINDOWS_PER_BATCH + window - 1]
            starts, ends, anchors, hashes = _find_anchor_runs(data, window)
            rows = np.searchsorted(texts.offsets, base + anchors, "right") - 1
            starts = np.maximum(starts, texts.offsets[rows] - base)
            ends = np.minimum(ends, texts.offsets[rows + 1] - base)
            valid_indices = np.flatnonzero(ends - starts >= window)
            if not len(valid_indices):
                continue

            content, bounds = data.tobytes(), zip(
                starts[valid_indices].tolist(), ends[valid_indices].tolist()
            )
            digests = pa.array(
                [xxhash.xxh3_128_digest(content[start:end]) for start, end in bounds]
            )
            run_keys = np.column_stack(
                [
                    RaggedArray.from_arrow(digests, "i8").values.reshape(-1, 2),
                    rows[valid_indices],
                ]
            )
            is_run_start = np.append(True, (run_keys[1:] != run_keys[:-1]).any(axis=1))
            first = valid_indices[is_run_start]
            last = valid_indices[np.roll(is_run_start, -1)]
            offset_in_text = base - texts.offsets[rows[first]]
            yield pa.record_batch(
                {
                    "row": batch["row"].take(rows[first]),
                    "content": batch["content"].take(rows[first]),
                    "start": starts[first] + offset_in_text,
                    "last_start": starts[last] + offset_in_text,
                    "copies": last - first + 1,
                    "length": (ends - starts)[first].astype(np.int32),
                    "phase": ((anchors - starts) % stride)[first].astype(np.int32),
                    "anchor": hashes[first].view(np.int64),
                    "digest": digests.filter(is_run_start),
                }
            )


def _find_anchor_runs(data: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Return the start, end, anchor offset and anchor hash of each run of windows that share an anchor."""
    anchor_len = min(8, max(1, window // 3))
    hashes = mix64(
        (
            sliding_uint64(data)[: len(data) - anchor_len + 1]
            << np.uint64(64 - 8 * anchor_len)
        )
        + HASH_MULTIPLIER
    )
    while 2 * anchor_len <= window // 3:
        hashes = (
            hashes[:-anchor_len] * (HASH_MULTIPLIER + np.uint64(2 * anchor_len))
            + hashes[anchor_len:]
        )
        anchor_len *= 2

    index_mask = np.uint64((1 << (_WINDOWS_PER_BATCH + window).bit_length()) - 1)
    rolling_min = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window - anchor_len + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    starts = np.flatnonzero(np.append(True, rolling_min[1:] != rolling_min[:-1]))
    anchors = (rolling_min[starts] & index_mask).astype(np.int64)
    return (
        starts,
        np.append(starts[1:], len(rolling_min)) + window - 1,
        anchors,
        hashes[anchors],
    )
