"""Detect test-set contamination in training documents with MinHash containment search.

A short item in a long document has a very low Jaccard similarity, so standard MinHash misses it. Instead, only the
item is reduced to a sketch of its ``k`` smallest shingle hashes, which is probed with every document hash up to the
largest of those (Koslicki and Zabeti, 2019). Items are partitioned by size, as in LSH Ensemble (Zhu et al., VLDB 2016).
Each partition sets ``k`` slightly above the number of shingles of its largest item that a matching document may lack.
A matching document must therefore hit the sketch several times, and there are no false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    RaggedArray,
    WordSpans,
    hash_ngrams,
    concat_ranges,
    running_total,
)
from footfall.llm.corpus import text_key
from footfall.llm.tasks import apply_text_udf
from footfall.operators.frames import stack
from footfall.operators.joins import LookupTable, join_lookups
from footfall.scratch import materialize

_MATCHES_TYPE = "array<struct<containment: double, item_id: bigint>>"
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_UNICODE_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

# Extra hashes per sketch, so that a single common phrase does not make a document a candidate.
_EXTRA_SKETCH_HASHES = 3


@dataclass(frozen=True)
class ContainmentRule:
    """A text contains an item if it has at least a ``threshold`` fraction of the item's distinct shingles.

    Words are lowercased alphanumeric runs, so matching is robust to changes in punctuation and spacing. An item
    shorter than one shingle must appear in full. Items are broadcast in blocks of about ``block_bytes`` of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_bytes: int = 2**24

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must lie in (0, 1]")

    def needed(self, n_shingles: np.ndarray | int) -> np.ndarray:
        """Return the minimum number of shingles that meets the threshold, allowing for floating-point error."""
        return np.ceil(self.threshold * n_shingles - 1e-9).astype(np.int64)


def flag_contamination(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and ``matches`` among ``items`` (``item_id``, ``text``).

    Matches are structs of the exact ``containment`` and the ``item_id``, sorted by those fields in descending order.
    Texts are never truncated. On either side, null texts and texts without words match nothing. Items are
    deduplicated. Null and duplicate ids pass through, other columns are ignored, and empty ``docs`` returns no rows.
    If ``items`` is empty, no document is flagged.
    """
    matched = _with_matches(docs.select("doc_id", "text"), items, rule)
    return matched.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` flags, preserving all columns."""
    matched = _with_matches(
        docs.select("doc_id", "text", F.struct("*").alias("document")), items, rule
    )
    return matched.where(F.size("matches") == 0).select("document.*")


def _with_matches(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Add the ``matches`` column.

    A single block of items is searched inline. Multiple blocks take one scan each, materializing only the hits.
    """
    items = (
        items.selectExpr("bigint(item_id)", "make_valid_utf8(text) AS text")
        .where("text IS NOT NULL")
        .distinct()
    )
    n_blocks = (
        1
        + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // rule.block_bytes
    )

    def search_block(block: int) -> DataFrame:
        table = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()
        index = _ItemIndex(
            table["item_id"].combine_chunks(), table["text"].combine_chunks(), rule
        )
        return docs.withColumn(
            "matches", apply_text_udf(docs.sparkSession, index.search, _MATCHES_TYPE)
        )

    def materialize_hits(block: int) -> DataFrame:
        return materialize(
            search_block(block).select(
                text_key().alias("key"), F.explode("matches").alias("match")
            )
        )

    if n_blocks == 1:
        matched = search_block(0)
    else:
        hits = (
            stack(map(materialize_hits, range(n_blocks)))
            .groupBy("key")
            .agg(F.collect_set("match").alias("matches"))
        )
        matched = join_lookups(
            docs.withColumn("key", text_key()),
            LookupTable(materialize(hits), ["key"]),
            spread_by=["doc_id"],
        )
    return matched.withColumn(
        "matches",
        F.expr("sort_array(array_distinct(coalesce(matches, array())), false)"),
    )


def _hash_words(texts: pa.Array) -> RaggedArray:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_SEPARATOR_PATTERN, " "
    )
    return WordSpans(normalized, _NOT_ALPHANUMERIC).hashes()


class _SizePartition:
    """The items in one size class, each with its full shingle set and a bottom-k sketch."""

    def __init__(
        self, items: np.ndarray, sets: RaggedArray, max_size: int, rule: ContainmentRule
    ) -> None:
        self._items = items
        self._sets = sets
        self._needed = rule.needed(sets.sizes)
        sketch_sizes = np.minimum(
            max_size - rule.needed(max_size) + _EXTRA_SKETCH_HASHES, sets.sizes
        )
        self._needed_hits = sketch_sizes - (sets.sizes - self._needed)

        hashes = sets.values[concat_ranges(sets.offsets[:-1], sketch_sizes)]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = np.repeat(np.arange(len(sets)), sketch_sizes)[order]
        self._is_slot_used = np.zeros(16 << len(hashes).bit_length(), bool)
        self._is_slot_used[self._slots(hashes)] = True

    def matches(self, shingles: RaggedArray) -> Iterator[tuple[int, int, float]]:
        """Yield the text index, item index and exact containment of each candidate that meets the threshold."""
        for row, candidates in self._candidates(shingles):
            sets = self._sets.take(candidates)
            intersection_sizes = sets.sums(np.isin(sets.values, shingles[row]))
            for i in np.flatnonzero(intersection_sizes >= self._needed[candidates]):
                yield row, self._items[candidates[i]], intersection_sizes[
                    i
                ] / sets.sizes[i]

    def _candidates(self, shingles: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield, per text, the items with enough sketch hits.

        Two cheap prefilters discard most shingles before the binary search.
        """
        probes = shingles.where(self._is_slot_used[self._slots(shingles.values)])
        probes = probes.where(probes.values <= self._hashes[-1])
        probes = probes.where(
            self._hashes[np.searchsorted(self._hashes, probes.values)] == probes.values
        )
        for row in np.flatnonzero(probes.sizes):
            starts, ends = (
                np.searchsorted(self._hashes, np.unique(probes[row]), side)
                for side in ("left", "right")
            )
            set_indices, hits = np.unique(
                self._owners[concat_ranges(starts, ends - starts)], return_counts=True
            )
            if len(candidates := set_indices[hits >= self._needed_hits[set_indices]]):
                yield row, candidates

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._is_slot_used) - 1)


class _ItemIndex:
    """A search index over one block of items, usable on any executor."""

    def __init__(self, ids: pa.Array, texts: pa.Array, rule: ContainmentRule) -> None:
        self._ids = ids
        self._partitions = defaultdict(list)
        words = _hash_words(texts)
        widths = np.minimum(words.sizes, rule.shingle_words)
        for width in np.unique(widths[widths > 0]).tolist():
            items = np.flatnonzero(widths == width)
            sets = hash_ngrams(words.take(items), width).distinct()
            size_classes = 2 ** np.ceil(np.log2(sets.sizes)).astype(np.int64)
            for max_size in np.unique(size_classes):
                members = np.flatnonzero(size_classes == max_size)
                self._partitions[width].append(
                    _SizePartition(items[members], sets.take(members), max_size, rule)
                )

    def search(self, texts: pa.Array) -> pa.Array:
        words, matches = _hash_words(texts), []
        for width, partitions in self._partitions.items():
            shingles = hash_ngrams(words, width)
            matches += [
                match
                for partition in partitions
                for match in partition.matches(shingles)
            ]
        matches.sort()
        rows, items = (
            np.array([match[i] for match in matches], np.int64) for i in (0, 1)
        )
        fields = [
            pa.array([containment for *_, containment in matches], pa.float64()),
            self._ids.take(items),
        ]
        offsets = running_total(np.bincount(rows, minlength=len(texts)))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["containment", "item_id"])
        )
