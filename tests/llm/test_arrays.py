from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.arrays import RaggedArray, WordSpans, hash_ngrams, slice_text_batches
from footfall.llm.minhash import (
    NUM_PERMUTATIONS,
    compute_signatures,
    build_shingle_sets,
    jaccard_match_matrix,
)
from tests.llm.support import replace_random_words, generate_text

text_lists = st.lists(
    st.none() | st.text("ab\0é😀 \n", max_size=40), min_size=1, max_size=8
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(text_lists, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    words_by_doc = [(text or "").split() for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))]
        for words in words_by_doc
    ]
    hashes = hash_ngrams(
        WordSpans(pa.array(["skipped", *texts], pa.string())[1:]).hashes(),
        n,
        keep_short=True,
    )
    assert hashes.sizes.tolist() == list(map(len, ngrams_by_doc))
    pairs = set(
        zip(
            (ngram for ngrams in ngrams_by_doc for ngram in ngrams),
            hashes.values.tolist(),
        )
    )
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@deterministic_settings
@given(st.lists(st.lists(st.integers(0, 5)), min_size=1))
def test_counts_values_per_row(rows):
    distinct, counts = RaggedArray.from_rows(
        [np.array(row, np.int64) for row in rows]
    ).counted()
    counts = RaggedArray(counts, distinct.offsets)
    assert [dict(zip(distinct[i], counts[i])) for i in range(len(rows))] == list(
        map(Counter, rows)
    )


@deterministic_settings
@given(text_lists, st.integers(1, 2000))
def test_batch_slicing_preserves_texts_and_order(texts, limit):
    slices = slice_text_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], limit
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts


@deterministic_settings
@given(
    st.lists(st.frozensets(st.integers(0, 12), min_size=1), min_size=2, max_size=8),
    st.integers(1, 100),
)
def test_jaccard_match_matrix_is_exact_at_any_threshold(shingle_sets, threshold_pct):
    actual = jaccard_match_matrix(
        RaggedArray.from_rows(
            [np.array(sorted(shingles), np.uint64) for shingles in shingle_sets]
        ),
        threshold_pct / 100,
    )
    assert actual.tolist() == [
        [100 * len(a & b) >= threshold_pct * len(a | b) for b in shingle_sets]
        for a in shingle_sets
    ]


def test_minhash_bias_and_variance_meet_recall_assumptions():
    z_scores = []
    for seed in range(300):
        shingle_sets = build_shingle_sets(
            pa.array(
                [
                    generate_text(seed, 150),
                    replace_random_words(generate_text(seed, 150), seed, 5),
                ]
            ),
            3,
        )
        jaccard = len(np.intersect1d(shingle_sets[0], shingle_sets[1])) / len(
            np.unique(shingle_sets.values)
        )
        signatures = compute_signatures(shingle_sets)
        z_scores.append(
            ((signatures[0] == signatures[1]).mean() - jaccard)
            / np.sqrt(jaccard * (1 - jaccard) / NUM_PERMUTATIONS)
        )
    assert abs(np.mean(z_scores)) < 0.2 and np.std(z_scores) < 1.15
