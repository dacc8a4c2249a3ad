"""Shingle sets, MinHash signatures and pairwise comparison within groups of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    WordSpans,
    mix64,
    hash_ngrams,
)

NUM_PERMUTATIONS = 128
NUM_CHECKSUMS = 32

_CELLS_PER_BATCH = 2**21


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's distinct shingle hashes after ASCII lowercasing.

    A text that has words, but fewer than ``shingle_words``, forms a single shingle.
    """
    return hash_ngrams(
        WordSpans(pc.ascii_lower(texts)).hashes(), shingle_words, keep_short=True
    ).distinct()


def compute_signatures(sets: RaggedArray) -> np.ndarray:
    """Compute MinHash signatures. Two sets match at each position with probability equal to their Jaccard similarity."""
    elements = (sets.values >> np.uint64(32)).astype(np.uint32)
    multipliers = (
        mix64(np.arange(NUM_PERMUTATIONS, dtype=np.uint64) + HASH_MULTIPLIER).astype(
            np.uint32
        )
        | 1
    )
    return np.column_stack(
        [sets.reduce(np.minimum, elements * multiplier) for multiplier in multipliers]
    )


def compute_checksums(sets: RaggedArray) -> np.ndarray:
    """Compute a checksum per hash bucket of each set. Unlike signatures, these detect a single changed element."""
    buckets = sets.row_numbers() * NUM_CHECKSUMS + (sets.values % NUM_CHECKSUMS).astype(
        np.int64
    )
    sums = np.bincount(buckets, sets.values >> np.uint64(40), len(sets) * NUM_CHECKSUMS)
    return sums.astype(np.int64).astype(np.uint32).reshape(-1, NUM_CHECKSUMS)


def min_signature_matches(similarity: float, false_negative_rate: float) -> int:
    """Return the signature match cutoff that misses pairs at ``similarity`` with at most ``false_negative_rate``."""
    probabilities = (
        math.comb(NUM_PERMUTATIONS, k)
        * similarity**k
        * (1 - similarity) ** (NUM_PERMUTATIONS - k)
        for k in range(NUM_PERMUTATIONS + 1)
    )
    return sum(cdf <= false_negative_rate for cdf in accumulate(probabilities))


def signature_match_matrix(signatures: np.ndarray, min_matches: int) -> np.ndarray:
    """Return a boolean matrix of the signature pairs that match in at least ``min_matches`` positions."""
    step = max(1, _CELLS_PER_BATCH // signatures.size)
    blocks = (
        signatures[start : start + step, None] == signatures
        for start in range(0, len(signatures), step)
    )
    return np.concatenate(
        [
            is_equal.view(np.uint8).sum(axis=2, dtype=np.uint8) >= min_matches
            for is_equal in blocks
        ]
    )


def jaccard_match_matrix(sets: RaggedArray, threshold: float) -> np.ndarray:
    """Return a boolean matrix of the set pairs whose exact Jaccard similarity is at least ``threshold``."""
    order = np.argsort(sets.values)
    elements = sets.values[order]
    rows = sets.row_numbers()[order]
    is_first = np.append(True, elements[1:] != elements[:-1])
    is_shared = ~(is_first & np.roll(is_first, -1))
    columns = np.cumsum(is_first[is_shared]) - 1
    rows = rows[is_shared]

    intersection_sizes = np.zeros(
        (len(sets), len(sets)), np.float32 if sets.sizes.max() < 2**24 else np.float64
    )
    width = _CELLS_PER_BATCH // len(sets)
    for start in range(0, columns.max(initial=-1) + 1, width):
        block = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sets), columns[block][-1] - start + 1), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, sets.sizes)
    return np.array(
        [
            overlap >= threshold * (size + sets.sizes - overlap) - 1e-7
            for size, overlap in zip(sets.sizes, intersection_sizes)
        ]
    )


def find_connected_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the connected components with at least two nodes, given a symmetric adjacency matrix."""
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    while unvisited.any():
        frontiers = [np.array([unvisited.argmax()])]
        while len(frontiers[-1]):
            unvisited[frontiers[-1]] = False
            frontiers.append(
                np.flatnonzero(adjacency[frontiers[-1]].any(axis=0) & unvisited)
            )
        yield np.sort(np.concatenate(frontiers))
