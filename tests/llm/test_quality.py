from collections import Counter

import numpy as np
import pytest

from footfall.llm.quality import _dual_coordinate_descent, fit_quality_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
)
from tests.support import make_df


def generate_synthetic_document(seed):
    """Generate text, degrading it for every third seed with symbols, all caps or repeated words."""
    words = generate_text(seed, 20 + seed % 150).split()
    corruptions = {
        0: lambda word: f"{word}###",
        3: lambda word: f"{word.upper()}!!",
        6: lambda word: f"{word} " * 9,
    }
    return " ".join(map(corruptions.get(seed % 9, str), words))


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(
        spark,
        [
            *((seed, generate_synthetic_document(seed)) for seed in range(400)),
            *EDGE_CASE_ROWS,
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [
        (None, 1),
        (9001, 1),
        (9011, 1),
        (9011, 1),
        (9012, None),
        (0, 1),
        (777_777, 0),
    ]
    return make_labels_df(
        spark, [*((seed, int(seed % 3 > 0)) for seed in range(200)), *edge_case_labels]
    )


@pytest.mark.parametrize("bounds", [{}, {"sample_rows": 90}, {"sample_ngrams": 20_000}])
def test_held_out_texts_are_classified_correctly(docs, labels, bounds):
    predictions_df = fit_quality_model(docs, labels, **bounds).classify(
        docs.where("doc_id BETWEEN 200 AND 399")
    )
    assert collect_multiset(predictions_df, "doc_id", "predicted") == Counter(
        (seed, int(seed % 3 > 0)) for seed in range(200, 400)
    )


def test_scores_each_edge_case_row_once_and_fit_is_independent_of_partitioning(
    docs, labels
):
    model = fit_quality_model(docs, labels)
    predictions = model.classify(docs).collect()
    assert Counter((row.doc_id,) for row in predictions) == collect_multiset(
        docs, "doc_id"
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    assert (
        len({row.score for row in predictions if row.doc_id in (9001, 9002, 9003)}) == 1
    )
    assert model.accepted(docs).columns == docs.columns
    assert collect_multiset(model.accepted(docs), "doc_id") == Counter(
        (row.doc_id,) for row in predictions if row.predicted
    )
    assert np.array_equal(
        fit_quality_model(docs.coalesce(1), labels).weights, model.weights
    )


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 0)], 0.25)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, docs, rows, score
):
    model = fit_quality_model(docs, make_labels_df(spark, rows))
    assert [
        row.score for row in model.classify(docs.limit(3)).collect()
    ] == pytest.approx([score] * 3)
    assert model.classify(make_documents_df(spark, [])).collect() == []


def test_dual_coordinate_descent_finds_max_margin_weights():
    feature_indices = [np.array([0]), np.array([1])] * 5
    targets = np.array([1.0, -1.0] * 5)
    weights, _ = _dual_coordinate_descent(feature_indices, np.ones(2), targets, cost=10)
    assert weights == pytest.approx([1, -1], abs=0.05)
