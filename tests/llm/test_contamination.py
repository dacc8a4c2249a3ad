import re
from collections import Counter

import pytest

from footfall.llm.contamination import (
    ContainmentRule,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import make_df, get_executed_plan

BENCHMARK_ITEMS = [
    (item_id, generate_text(item_id, num_words))
    for item_id, num_words in enumerate([9, 14, 20, 21, 36, 37, 70, 300])
]
EDGE_CASE_ITEMS = [
    (20, None),
    (21, "?!"),
    (22, "Café 東京"),
    (None, "one two"),
    BENCHMARK_ITEMS[0],
]


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def brute_force(text, items):
    normalized_text = " ".join(re.findall(r"[^\W_]+", f"{text or ''}".lower()))
    for item_id, item_text in set(items):
        item_words = re.findall(r"[^\W_]+", (item_text or "").lower())
        shingles = {
            " ".join(item_words[i : i + 5])
            for i in range(max(len(item_words) - 4, bool(item_words)))
        }
        num_shared = sum(
            f" {shingle} " in f" {normalized_text} " for shingle in shingles
        )
        if shingles and 100 * num_shared >= 80 * len(shingles):
            yield num_shared / len(shingles), item_id


@pytest.mark.parametrize("block_bytes", [2**24, 1500])
def test_flag_contamination_matches_brute_force(spark, block_bytes):
    texts = [
        f"{generate_text(50, 30_000)} {BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[1][1].upper().replace(' ', ' — ')} {generate_text(51, 500)}"
    ]
    for index, (_, item_text) in enumerate(BENCHMARK_ITEMS):
        words = item_text.split()
        texts += [
            f"{generate_text(60 + index, 200)} {replace_random_words(item_text, num_edits, num_edits)}"
            for num_edits in (1, 2, 8)
        ]
        texts += [
            " ".join(words[: 4 + round(fraction * (len(words) - 4))])
            for fraction in (0.5, 0.75, 0.8, 0.85)
        ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    items = BENCHMARK_ITEMS + EDGE_CASE_ITEMS

    rule = ContainmentRule(block_bytes=block_bytes)
    actual = flag_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), rule
    ).collect()
    expected = Counter(
        (doc_id, frozenset(brute_force(text, items))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, frozenset(map(tuple, row.matches))) for row in actual)
        == expected
    )
    assert all(
        row.contaminated == bool(row.matches)
        and len(set(row.matches)) == len(row.matches)
        for row in actual
    )
    assert (0, frozenset({(1.0, 0), (1.0, 1)})) in expected


def test_drop_contaminated_preserves_columns_without_join(spark):
    docs_df = make_documents_df(
        spark, [(1, BENCHMARK_ITEMS[2][1]), (2, generate_text(99, 40)), (3, None)]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert collect_multiset(clean_df) == collect_multiset(docs_df.where("doc_id > 1"))
    assert "Join" not in get_executed_plan(clean_df)


def test_multi_block_join_salts_heavily_duplicated_documents(large):
    rows = [
        *((doc_id, BENCHMARK_ITEMS[2][1]) for doc_id in range(300)),
        (300, generate_text(99, 40)),
    ]
    clean_df = drop_contaminated(
        make_documents_df(large, rows),
        make_benchmark_df(large, BENCHMARK_ITEMS),
        ContainmentRule(block_bytes=2000),
    )
    assert collect_multiset(clean_df, "doc_id") == Counter([(300,)])
    assert "_salt" in get_executed_plan(clean_df)


def test_empty_tables(spark):
    assert flag_contamination(
        make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
    ).collect() == [(1, False, [])]
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
