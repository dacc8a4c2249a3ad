"""Pack documents into training sequences so that related documents share a context window.

Following retrieval-based packing (Zhao et al., ACL 2024), each window starts with a seed document and is filled
greedily with the most similar unused documents from a BM25 index. The document that overflows is split, and its
remainder seeds the next window, so only the last window of a shard needs padding.

The index is sharded by document and each shard is packed independently, so tasks never contend for a document.
Documents are partitioned by topic, a MinHash of their tokens: two documents share a topic with probability equal to
the Jaccard similarity of their vocabularies, and a topic spans as many shards as it needs. Terms are token ids,
weighted by corpus-wide statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    split_by_size,
    mix64,
    concat_ranges,
    running_total,
    slice_text_batches,
)
from footfall.llm.corpus import select_ids_and_texts
from footfall.llm.tasks import map_and_materialize, broadcast_value
from footfall.llm.vocabularies import (
    ENCODE_BATCH_BYTES,
    CachingWordEncoder,
    WordVocabulary,
)
from footfall.operators.skew import find_hot_keys

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75

# Each document counts as at least this many tokens of shard capacity, which also bounds the documents per shard.
_MIN_REMAINING_TOKENS = 512

_TOKENS_PER_BATCH = 2**18

# For terms in at least this fraction of a shard's documents, adding a dense vector is faster than scanning postings.
_COMMON_TERM_FRACTION = 1 / 8

_CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class _CorpusStatistics(NamedTuple):
    """Corpus-wide BM25 statistics: inverse document frequency per term and mean document length."""

    inverse_frequency: np.ndarray
    mean_length: float


def pack_by_retrieval(
    docs: DataFrame,
    vocabulary: WordVocabulary,
    end_id: int,
    window: int = 2048,
    shard_tokens: int = 2**21,
) -> DataFrame:
    """Split documents into chunks and assign each chunk to a sequence of at most ``window`` tokens.

    A document is encoded as its token ids followed by ``end_id``. Each chunk has ``doc_id``, ``start`` within the
    document, ``length``, ``ids`` as little-endian uint32 values, ``doc_tokens``, ``sequence_id`` and ``offset``
    within the sequence. Every token belongs to exactly one chunk. The query for a seed is all of its distinct terms,
    and a task holds about ``shard_tokens`` tokens at a time.

    A null or empty text encodes to just ``end_id``, and a long text spans multiple sequences. Score ties go to the
    smaller id. Every row is packed, including those with null or duplicate ids. Other columns are ignored, and empty
    input gives empty output.
    """
    size = max(vocabulary.size, end_id + 1)
    kind = "<u2" if size <= 2**16 else "<u4"
    encode = partial(
        _encode,
        broadcast_value(docs.sparkSession, CachingWordEncoder(vocabulary)),
        end_id,
        size,
        kind,
    )
    encoded = map_and_materialize(
        select_ids_and_texts(docs),
        encode,
        "doc_id bigint, ids binary, tokens bigint, topic int",
    )
    statistics = _compute_corpus_statistics(encoded, size, kind)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids = RaggedArray.from_arrow(shard["ids"].combine_chunks(), kind)
        order = _compute_packing_order(
            _InvertedIndex(ids, statistics), ids.sizes.tolist(), window
        )
        ordered_ids = RaggedArray.from_arrow(
            shard["ids"].take(order).combine_chunks(), kind
        )
        return _split_into_chunks(
            shard["doc_id"].take(order),
            ordered_ids,
            window,
            shard["shard"][0].as_py() << 32,
        )

    return (
        _assign_shards(encoded, shard_tokens)
        .groupBy("shard")
        .applyInArrow(pack_shard, _CHUNK_SCHEMA)
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids``, ``doc_ids`` and ``lengths`` of its chunks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _encode(
    encoder: Broadcast,
    end_id: int,
    size: int,
    kind: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    permutation = np.argsort(
        mix64(np.arange(size, dtype=np.uint64) + HASH_MULTIPLIER)
    ).astype(np.int32)
    for batch in slice_text_batches(batches, ENCODE_BATCH_BYTES):
        ids = encoder.value.encode(batch["text"])
        terminated_ids = RaggedArray.with_sizes(
            np.insert(ids.values.astype(kind), ids.offsets[1:], end_id), ids.sizes + 1
        )
        topics = ids.reduce(np.minimum, permutation[ids.values])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": terminated_ids.to_arrow(),
                "tokens": terminated_ids.sizes,
                "topic": topics,
            }
        )


def _compute_corpus_statistics(
    encoded: DataFrame, size: int, kind: str
) -> _CorpusStatistics:
    """Compute BM25 statistics over all documents. The vocabulary size bounds the data collected to the driver."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for start, end in split_by_size(
                batch["tokens"].to_numpy(), _TOKENS_PER_BATCH
            ):
                terms = RaggedArray.from_arrow(batch["ids"][start:end], kind).distinct()
                counts += np.bincount(terms.values, minlength=size)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = encoded.select("ids", "tokens").mapInArrow(
        count_document_frequencies, "term bigint, documents bigint"
    )
    total_counts = (
        partial_counts.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(size)
    doc_freqs[total_counts["term"].to_numpy()] = total_counts["documents"].to_numpy()
    num_docs, mean_length = encoded.agg(F.count("*"), F.avg("tokens")).first()
    return _CorpusStatistics(
        np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32),
        mean_length,
    )


def _assign_shards(encoded: DataFrame, shard_tokens: int) -> DataFrame:
    """Give each topic a contiguous token range, hash its documents into that range, and bucket the offsets into shards.

    The number of topics is at most the vocabulary size, which bounds the data collected and broadcast.
    Rows whose id is a hot key may be exact duplicates, so they are hashed by file name and row index to avoid skew.
    """
    topic_size = F.sum(F.greatest("tokens", F.lit(_MIN_REMAINING_TOKENS)))
    topics = (
        encoded.groupBy("topic")
        .agg(topic_size.alias("room"))
        .toArrow()
        .sort_by("topic")
    )
    topics = topics.append_column(
        "before", pa.array(running_total(topics["room"].to_numpy())[:-1])
    )
    topic_ranges = encoded.sparkSession.createDataFrame(
        topics, "topic int, room bigint, before bigint"
    )
    (hot_keys,) = find_hot_keys(encoded, ["doc_id"])
    location_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    hashed = encoded.withColumn(
        "lot",
        F.when(hot_keys.holds_row(), location_hash).otherwise(
            F.xxhash64("doc_id", "ids")
        ),
    )
    shard_expr = f"(before + pmod(lot, room)) div {shard_tokens} AS shard"
    return hashed.join(F.broadcast(topic_ranges), "topic").selectExpr(
        shard_expr, "doc_id", "ids"
    )


class _InvertedIndex:
    """Inverted index for one shard, mapping each term to the documents that contain it and their BM25 weights.

    Common terms also have a dense weight vector, with 0 for documents that do not contain the term.
    """

    def __init__(self, ids: RaggedArray, statistics: _CorpusStatistics) -> None:
        self._terms, term_freqs = ids.counted()
        doc_indices = self._terms.row_numbers()
        terms = self._terms.values
        length_norm = _K1 * (1 - _B + _B * ids.sizes / statistics.mean_length)
        weights = (
            statistics.inverse_frequency[terms]
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norm[doc_indices])
        )

        term_order = np.argsort(terms, kind="stable")
        self._postings = RaggedArray.with_sizes(
            doc_indices[term_order], np.bincount(terms)
        )
        self._posting_weights = weights[term_order]

        self._is_common = self._postings.sizes >= _COMMON_TERM_FRACTION * len(ids)
        common_terms = np.flatnonzero(self._is_common)
        common_mask = self._is_common[terms]
        dense_weights = np.zeros((len(common_terms), len(ids)))
        dense_weights[
            running_total(self._is_common)[terms[common_mask]], doc_indices[common_mask]
        ] = weights[common_mask]
        self._rows = dict(zip(common_terms.tolist(), dense_weights))

    def scores(self, seed_doc: int) -> np.ndarray:
        """Return the BM25 score of every document in the shard, using the seed's distinct terms as the query."""
        query = self._terms[seed_doc]
        common_terms = query[self._is_common[query]]
        rare_terms = query[~self._is_common[query]]
        scores = np.zeros(len(self._terms))
        for term in common_terms.tolist():
            scores += self._rows[term]
        posting_indices = concat_ranges(
            self._postings.offsets[rare_terms], self._postings.sizes[rare_terms]
        )
        return scores + np.bincount(
            self._postings.values[posting_indices],
            self._posting_weights[posting_indices],
            len(scores),
        )


def _compute_packing_order(
    index: _InvertedIndex, lengths: list[int], window: int
) -> np.ndarray:
    """Return document indices in the order they are greedily packed into consecutive windows."""
    order, tokens_in_window = [0], lengths[0]
    used_mask = np.zeros(len(lengths))
    used_mask[0] = -np.inf
    while len(order) < len(lengths):
        scores = index.scores(order[-1]) + used_mask
        tokens_in_window %= window
        while tokens_in_window < window and len(order) < len(lengths):
            best_doc = int(scores.argmax())
            scores[best_doc] = used_mask[best_doc] = -np.inf
            order.append(best_doc)
            tokens_in_window += lengths[best_doc]
    return np.array(order)


def _split_into_chunks(
    doc_ids: pa.ChunkedArray, ids: RaggedArray, window: int, first_sequence_id: int
) -> pa.Table:
    """Split concatenated documents into chunks at every document and window boundary."""
    boundaries = np.union1d(ids.offsets, np.arange(0, len(ids.values), window))
    chunks = RaggedArray(ids.values.astype("<u4"), boundaries)
    doc_indices = np.searchsorted(ids.offsets, boundaries[:-1], "right") - 1
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": boundaries[:-1] - ids.offsets[doc_indices],
            "length": chunks.sizes,
            "ids": chunks.to_arrow(),
            "doc_tokens": ids.sizes[doc_indices],
            "sequence_id": first_sequence_id + boundaries[:-1] // window,
            "offset": boundaries[:-1] % window,
        }
    )
