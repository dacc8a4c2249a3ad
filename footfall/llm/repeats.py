"""Exact substring deduplication using distributed prefix doubling.

Suffixes are ranked as in suffix array construction (Manber and Myers, 1993; with discarding as in
Dementiev et al., 2008): Spark sorts the pairs (rank at position, rank at position + offset), assigns equal pairs the
same new rank, drops positions that have become unique, and doubles the offset until the ranks cover the minimum length.

Ranking every byte would shuffle a hundred times the corpus size, so three exact reductions are applied first:

* Substrings of the minimum length (*windows*) are grouped into *segments* by their *anchors* (see ``segments``).
  A segment that shares its anchor with no other segment is unique and is pruned up front.
* Exact duplicate texts are removed in full and count as one text in the search. Identical segments are ranked once,
  weighted by their number of copies.
* Only positions a multiple of the *stride* away from the anchor are ranked, since these align across equal windows.
  The final step combines a rank with the few bytes of each window before and after the ranked blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    RaggedArray,
    concat_ranges,
    running_total,
    slice_text_batches,
)
from footfall.llm.corpus import row_key, text_or_empty
from footfall.llm.segments import segment_texts
from footfall.operators.frames import stack
from footfall.operators.joins import salted_join
from footfall.operators.skew import find_hot_keys
from footfall.scratch import materialize, materialized

_BLOCKS_PER_WINDOW = 8

# A position is encoded as segment id * this value + block index. A segment is shorter than two windows.
_POSITIONS_PER_SEGMENT = 4 * _BLOCKS_PER_WINDOW

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans ``[start, end)`` and the ``kept`` bytes for each row.
    Span boundaries may split a multi-byte character. All occurrences are removed, including overlapping ones and those
    within a single text. Matches never cross document boundaries.

    Null text is treated as empty, texts shorter than ``min_bytes`` are unchanged, and duplicate rows match each other.
    Null and duplicate ids are preserved, other columns are ignored, and empty input gives an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row"),
        text_or_empty().cast("binary").alias("text"),
    )
    spans = _find_repeated_spans(texts.where(F.length("text") >= min_bytes), min_bytes)
    return (
        texts.join(spans, "row", "left")
        .drop("row")
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )


@materialized
def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """For each ``row`` with repeats, return possibly overlapping ``spans`` that cover exactly its repeated windows."""
    stride = max(1, window // _BLOCKS_PER_WINDOW)
    occurrences = _segments_with_shared_anchor(texts, window, stride)
    segments = materialize(_dedupe_segments(occurrences, texts))

    # Every window contains this many full blocks (its core), regardless of its alignment to the anchor.
    core_blocks = (window - stride + 1) // stride
    cores = _rank_by_prefix_doubling(segments, stride, core_blocks)
    repeated = materialize(
        _find_repeated_windows(cores, segments, window, stride, core_blocks * stride)
    )

    # A segment has fewer windows than a window has bytes, so its first and last repeated windows leave no gap.
    span = F.expr(
        f"named_struct('start', start + first_window, 'end', last_start + last_window + {window})"
    )
    (hot_keys,) = find_hot_keys(occurrences, ["digest"])
    spans = salted_join(
        occurrences, repeated, hot_keys, ["row", "start"], "inner"
    ).select("row", span.alias("span"))
    return (
        spans.union(_find_duplicate_texts(texts))
        .groupBy("row")
        .agg(F.collect_set("span").alias("spans"))
    )


def _find_duplicate_texts(texts: DataFrame) -> DataFrame:
    full_span_expr = "named_struct('start', 0L, 'end', bigint(length(text))) AS span"
    digests = materialize(
        texts.selectExpr(
            "row", full_span_expr, "unhex(sha2(text, 256)) AS digest", "1L AS copies"
        )
    )
    return _keep_duplicate_keys(digests, ["digest"]).select("row", "span")


@materialized
def _segments_with_shared_anchor(
    texts: DataFrame, window: int, stride: int
) -> DataFrame:
    """Return the segments whose anchor occurs in multiple distinct texts, or at multiple offsets in one text."""
    segments = segment_texts(texts, window, stride)
    min_max_aggs = {
        "one": "min(content)",
        "other": "max(content)",
        "first": "min(start)",
        "last": "max(last_start)",
    }
    return (
        _with_key_aggregates(segments, ["anchor"], **min_max_aggs)
        .where("one < other OR first < last")
        .drop("content", *min_max_aggs)
    )


def _dedupe_segments(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate segments by digest, returning each with an id, its total ``copies`` and its ``bytes``."""
    segments_by_row = (
        occurrences.groupBy("digest")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("row", "start", "length", "phase")).alias("one"),
        )
        .groupBy("one.row")
        .agg(
            F.collect_list(
                F.struct("digest", "copies", "one.phase", "one.start", "one.length")
            ).alias("parts")
        )
    )
    # The outer lambda binds the text once. Reading the column for every part would copy the full text each time.
    slice_expr = "part -> struct(part.digest, part.copies, part.phase, substring(own, part.start + 1, part.length) AS bytes)"
    return (
        texts.join(segments_by_row, "row")
        .selectExpr(
            f"inline(transform(array(text), own -> transform(parts, {slice_expr}))[0])"
        )
        .withColumn("segment", F.monotonically_increasing_id())
    )


@materialized
def _rank_by_prefix_doubling(
    segments: DataFrame, stride: int, blocks: int
) -> DataFrame:
    """Return the start positions of repeated substrings of ``blocks`` blocks. Equal substrings share a ``rank``.

    ``fewest_copies`` is the minimum of ``copies`` over the positions with that rank.
    """
    rank_aggs = {"rank": "min(position)", "fewest_copies": "min(copies)"}
    initial_blocks = segments.selectExpr(
        "*", f"explode(sequence(0, (length(bytes) - phase) div {stride} - 1)) AS block"
    ).selectExpr(
        f"segment * {_POSITIONS_PER_SEGMENT} + block AS position",
        "copies",
        f"substring(bytes, phase + block * {stride} + 1, {stride}) AS prefix",
    )
    ranked = _keep_duplicate_keys(initial_blocks, ["prefix"], **rank_aggs)
    prefix_blocks = 1

    segment_window = Window.partitionBy(
        F.expr(f"position div {_POSITIONS_PER_SEGMENT}")
    ).orderBy("position")
    while prefix_blocks < blocks:
        offset = min(prefix_blocks, blocks - prefix_blocks)
        # If an intermediate position was dropped, the longer substring contains a unique one and is also unique.
        is_contiguous = (
            F.lead("position", offset).over(segment_window)
            == F.col("position") + offset
        )
        next_rank = F.when(is_contiguous, F.lead("rank", offset).over(segment_window))
        pairs = ranked.select(
            "position",
            "copies",
            F.col("rank").alias("here"),
            next_rank.alias("further"),
        )
        ranked = _keep_duplicate_keys(
            materialize(pairs.where("further IS NOT NULL")),
            ["here", "further"],
            **rank_aggs,
        )
        prefix_blocks += offset
    return ranked.select("position", "copies", *rank_aggs)


def _find_repeated_windows(
    cores: DataFrame, segments: DataFrame, window: int, stride: int, core_bytes: int
) -> DataFrame:
    """Return the start offsets of the first and last repeated windows for each ``digest`` with repeats."""
    by_segment = cores.groupBy(
        F.expr(f"position div {_POSITIONS_PER_SEGMENT} AS segment")
    )
    core = F.struct(
        F.expr(f"position % {_POSITIONS_PER_SEGMENT} AS block"), "rank", "fewest_copies"
    )
    candidates = (
        materialize(
            segments.join(
                by_segment.agg(F.collect_list(core).alias("cores")), "segment"
            )
        )
        .selectExpr("*", "inline(cores)")
        .selectExpr("*", f"phase + block * {stride} AS core")
        .selectExpr(
            "*",
            f"greatest(core - {stride - 1}, 0) AS low",
            f"least(core, length(bytes) - {window}) AS high",
        )
        .where("low <= high")
    )

    # If every position of a rank has multiple copies, refinement cannot make any of them unique. Other ranks are first
    # refined by the full context around their core, then per window only if that leaves a position unmatched.
    ambiguous = candidates.where("fewest_copies = 1").selectExpr(
        *("segment", "low", "high", "copies", "rank"),
        "substring(bytes, low + 1, core - low) AS before",
        f"substring(bytes, core + {core_bytes + 1}, high + {window - core_bytes} - core) AS after",
    )
    ambiguous = materialize(
        _with_key_aggregates(
            ambiguous, ["rank", "before", "after"], alike="sum(copies)"
        )
    )
    ambiguous = materialize(
        _with_key_aggregates(ambiguous, ["rank"], fewest_copies="min(alike)")
    )
    windows = (
        ambiguous.where("fewest_copies = 1")
        .selectExpr("*", "explode(sequence(low, high)) AS start")
        .withColumn("before", F.expr("substring(before, start - low + 1)"))
        .withColumn(
            "after", F.expr("substring(after, 1, length(after) - high + start)")
        )
        .selectExpr(
            "segment",
            "start",
            "copies",
            "rank",
            "before",
            "after",
            "hash(rank, before, after) AS bucket",
        )
    )
    # The hash is the leading sort key only because integers sort faster than binary values.
    refined = _keep_duplicate_keys(windows, ["bucket", "rank", "before", "after"])
    refined = refined.selectExpr("segment", "start AS low", "start AS high")
    confirmed = (
        df.where("fewest_copies > 1").select("segment", "low", "high")
        for df in (candidates, ambiguous)
    )
    extents = stack([*confirmed, refined]).groupBy("segment")
    extents = extents.agg(
        F.min("low").alias("first_window"), F.max("high").alias("last_window")
    )
    return (
        segments.select("segment", "digest")
        .join(extents, "segment")
        .drop("segment")
        .distinct()
    )


def _keep_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], **aggs: str
) -> DataFrame:
    """Keep the rows whose key has at least two ``copies`` in total, and add the per-key aggregates."""
    return (
        _with_key_aggregates(rows, keys, all_copies="sum(copies)", **aggs)
        .where("all_copies > 1")
        .drop("all_copies")
    )


def _with_key_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggs: str
) -> DataFrame:
    """Add per-key aggregates to each row, using a window partitioned by ``keys``.

    Hot keys that are too large for one task use a group-by and a broadcast join instead. There are fewer hot keys than
    shuffle partitions, which bounds the broadcast size.
    """
    (hot_keys,) = find_hot_keys(rows, keys)
    key_window = Window.partitionBy(*keys)
    result = rows.where(~hot_keys.holds_row()).select(
        "*", *(F.expr(expr).over(key_window).alias(name) for name, expr in aggs.items())
    )
    if hot_keys:
        hot_rows = rows.where(hot_keys.holds_row())
        hot_aggregates = hot_rows.groupBy(*keys).agg(
            *(F.expr(expr).alias(name) for name, expr in aggs.items())
        )
        result = result.unionByName(
            hot_rows.join(F.broadcast(hot_aggregates), list(keys))
        )
    return result


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent spans and remove them from each text."""
    for batch in slice_text_batches(batches):
        texts, spans = RaggedArray.from_arrow(batch["text"]), batch["spans"].flatten()
        rows = np.repeat(
            np.arange(len(texts)),
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        # Leave a one-byte gap between texts so that spans from adjacent texts are not merged.
        shifts = texts.offsets[rows] + rows
        starts, ends = (
            np.sort(spans.field(field).to_numpy() + shifts)
            for field in ("start", "end")
        )
        is_new_span = starts > np.append(-1, ends)[:-1]
        rows = rows[is_new_span]
        starts = (starts - shifts)[is_new_span]
        ends = (ends - shifts)[np.roll(is_new_span, -1)]

        keep_mask = np.ones(len(texts.values), bool)
        keep_mask[concat_ranges(texts.offsets[rows] + starts, ends - starts)] = False
        offsets = running_total(np.bincount(rows, minlength=len(texts)))
        deduped = RaggedArray.with_sizes(
            texts.values[keep_mask],
            texts.sizes - RaggedArray(starts, offsets).sums(ends - starts),
        )
        removed = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.sizes,
                "removed": removed,
                "kept": deduped.to_arrow(),
            }
        )
