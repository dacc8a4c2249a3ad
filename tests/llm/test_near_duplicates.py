from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from footfall.llm import minhash
from footfall.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def brute_force(rows, threshold_percent, shingle_words):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_words])
                for start in range(max(len(words) - shingle_words + 1, bool(words)))
            }
        )
    group_ids = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            group_ids = [
                group_ids[i] if group_id == group_ids[j] else group_id
                for group_id in group_ids
            ]
    for (doc_id, _), shingles, doc_group_id in zip(rows, shingle_sets, group_ids):
        min_doc_id = min(
            (
                row[0]
                for row, group_id in zip(rows, group_ids)
                if group_id == doc_group_id and row[0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def test_groups_match_brute_force(either_size):
    texts = [
        replace_random_words(
            generate_text(seed // 4, 120), seed, seed % 4 * (1 + seed % 3)
        )
        for seed in range(160)
    ]
    chain_words = generate_text(500, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    # With 17 of 20 shingles shared, the first two are exactly at the threshold, and the last is just below it.
    texts += [
        " ".join(f"w{i}" for i in range(*span)) for span in [(0, 22), (0, 19), (4, 22)]
    ]
    texts += [generate_text(600, 50)] * 80
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]
    groups_df = find_near_duplicate_groups(
        make_documents_df(either_size, rows),
        ChosenPathConfig(threshold=0.85, shingle_words=3),
    )
    assert collect_multiset(groups_df) == Counter(brute_force(rows, 85, 3))


def test_group_exceeding_node_limit_is_connected_through_original(large):
    # Most variants meet the threshold with the original but not with each other. Unrelated texts share a passage.
    original = generate_text(1, 188)
    passage = generate_text(2, 60)
    texts = [
        *(replace_random_words(original, seed, 4 + seed % 3) for seed in range(200)),
        original,
    ]
    # These edits to the original are too small to show up in the MinHash signatures.
    texts += [f"{original} more{i} words{i}" for i in range(400)]
    texts += [
        f"{passage} {generate_text(1000 + seed // 2, 60)} {seed}" for seed in range(100)
    ]
    texts += [generate_text(3, 30) + " " * num_spaces for num_spaces in range(40)]
    rows = list(enumerate(texts))
    config = ChosenPathConfig(threshold=0.85, shingle_words=3, node_texts=24)
    assert collect_multiset(
        find_near_duplicate_groups(make_documents_df(large, rows), config)
    ) == Counter(brute_force(rows, 85, 3))


@pytest.mark.parametrize(
    "limit", [{"node_texts": 24}, {"node_bytes": 20_000}], ids=["texts", "bytes"]
)
def test_finds_transitive_matches_in_oversized_node_despite_signature_collisions(
    spark, limit
):
    # Each far variant matches only the near variant it extends, which has the same MinHash signature as the original.
    original = generate_text(1, 102)
    near_variants = [f"{original} near{i} copy{i}" for i in range(300)]
    signatures = minhash.compute_signatures(
        minhash.build_shingle_sets(pa.array([original, *near_variants]), 3)
    )
    colliding_variants = [
        text
        for text, signature in zip(near_variants, signatures[1:])
        if (signature == signatures[0]).all()
    ]
    far_variants = [
        text + "".join(f" far{i}x{j}" for j in range(17))
        for i, text in enumerate(colliding_variants)
    ]
    unmatched_text = original + "".join(f" stray{j}" for j in range(18))
    rows = list(enumerate([original, *near_variants, *far_variants, unmatched_text]))
    expected = Counter(brute_force(rows, 85, 3))
    assert (
        len(far_variants) > 10
        and sum(is_canonical for *_, is_canonical in expected) == 2
    )
    config = ChosenPathConfig(threshold=0.85, shingle_words=3, **limit)
    assert (
        collect_multiset(
            find_near_duplicate_groups(make_documents_df(spark, rows), config)
        )
        == expected
    )


def test_oversized_node_at_max_depth_preserves_all_matches(spark):
    # Adjacent texts share 34 of 40 shingles, exactly the threshold, and no text is representative of the rest.
    words = [f"w{i}" for i in range(300)]
    rows = [
        (start, " ".join(words[start : start + 39]))
        for start in range(0, 240, 3)
        if start != 120
    ]
    config = ChosenPathConfig(threshold=0.85, shingle_words=3, depth=2, node_texts=2)
    assert collect_multiset(
        find_near_duplicate_groups(make_documents_df(spark, rows), config)
    ) == Counter(brute_force(rows, 85, 3))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (2, generate_text(1, 200)),
        (1, replace_random_words(generate_text(1, 200), 0, 2)),
        (None, generate_text(1, 200)),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        row
        for row, (*_, is_canonical) in zip(rows, brute_force(rows, 80, 5))
        if is_canonical
    }
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
        < ChosenPathConfig(threshold=0.5).trees
    )
    assert ChosenPathConfig(threshold=1).trees == 1
    with pytest.raises(ValueError):
        ChosenPathConfig(threshold=0)
