import math
from collections import Counter

import pytest

from footfall.llm.language import fit_language_profiles
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_multiset,
    make_documents_df,
    generate_text,
)

TRAINING_ROWS = [
    (seed, generate_text(seed, 100, lang), lang)
    for seed, lang in enumerate(list(SYLLABLES) * 10)
]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [
        (1, None, "fr"),
        (2, "12 !?", "es"),
        (3, generate_text(3, 50), None),
    ]
    return fit_language_profiles(
        make_documents_df(
            spark,
            TRAINING_ROWS + invalid_rows + [(4, generate_text(4, 20, "de"), "en")] * 10,
        )
    )


def test_identifies_short_unseen_texts_regardless_of_label(spark, profiles):
    assert profiles.languages == ["de", "en", "ru"]
    expected = dict(enumerate(list(SYLLABLES) * 30, start=1000))
    docs = make_documents_df(
        spark,
        [
            (seed, generate_text(seed, 8, lang).title(), "xx")
            for seed, lang in expected.items()
        ],
    )
    assert {
        row.doc_id: row.lang_pred for row in profiles.identify(docs).collect()
    } == expected


def test_score_approximates_trigram_cosine_similarity_and_is_order_sensitive(spark):
    model = fit_language_profiles(
        make_documents_df(
            spark, [(1, "abcdefgh", "forward"), (2, "hgfedcba", "backward")]
        )
    )
    predictions_df = model.identify(
        make_documents_df(spark, [(1, "ABCDEFGH!"), (2, "hgfedcba"), (3, "abcdexyz")])
    ).orderBy("doc_id")
    expected = [
        ("forward", 1.0),
        ("backward", 1.0),
        ("forward", pytest.approx(0.5, abs=0.07)),
    ]
    assert [(row.lang_pred, row.score) for row in predictions_df.collect()] == expected


def test_returns_one_prediction_per_edge_case_row(spark, profiles):
    predictions = profiles.identify(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter((row.doc_id, row.lang_pred == "und") for row in predictions) == expected
    )
    assert all(0 <= row.score <= 1 and math.isfinite(row.score) for row in predictions)


def test_breaks_ties_by_language_sort_order(spark):
    docs = make_documents_df(spark, [(1, "same text", "b"), (2, "same text", "a")])
    assert collect_multiset(
        fit_language_profiles(docs).identify(docs), "lang_pred"
    ) == {("a",): 2}


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    assert collect_multiset(
        fit_language_profiles(make_documents_df(spark, [])).identify(
            make_documents_df(spark, [(1, "text")])
        )
    ) == {(1, "und", 0.0): 1}
    assert profiles.identify(make_documents_df(spark, [])).collect() == []
