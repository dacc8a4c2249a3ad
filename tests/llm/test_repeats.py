import random
import re
from collections import Counter

import pytest

from footfall.llm.repeats import remove_repeated_substrings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def brute_force(rows, min_bytes):
    texts = [(row[1] or "").encode() for row in rows]
    hash_counts = Counter(
        hash(text[start : start + min_bytes])
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    for row, text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if hash_counts[hash(text[start : start + min_bytes])] > 1:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield row[0], len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, min_bytes):
    result_rows = remove_repeated_substrings(
        make_documents_df(spark, rows), min_bytes
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == Counter(brute_force(rows, min_bytes))


def test_removes_repeated_substrings_at_exact_byte_offsets(large):
    base_text = generate_text(1, 400, "de")
    passage = generate_text(2, 150)
    unique_text = generate_text(3, 3000)
    texts = [
        base_text,
        *(replace_random_words(base_text, seed, 1 + seed % 6) for seed in range(12)),
    ]
    texts += [
        f"{generate_text(100 + seed, seed)}#{passage}#{generate_text(200 + seed, 30)}"
        for seed in range(40)
    ]
    texts += [
        "ab" * 100,
        "cd" * 100 + "c",
        "ef" * 101,
        "g" * 201,
        "The " * 300 + "end " * 70,
        passage[:100],
    ]
    for i, length in enumerate(range(197, 230)):
        shared_substring = unique_text[i * 300 : i * 300 + length]
        texts += [
            f"<{shared_substring}>",
            f"{generate_text(300 + i, 40)}[{shared_substring}]",
        ]
    assert_matches_brute_force(large, [*enumerate(texts), *EDGE_CASE_ROWS], 200)


@pytest.mark.parametrize("size", [1, 15, 37])
def test_matches_brute_force_on_repetitive_texts_across_thresholds(spark, size):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices(["a", "ab", "aaaaaaaa", "é"], k=rng.randint(0, 90)))
        for _ in range(40)
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), (99, "xyz")], size)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
