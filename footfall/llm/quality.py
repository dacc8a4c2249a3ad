"""NBSVM quality classifier: a linear SVM on naive Bayes features (Wang and Manning, ACL 2012).

Each text is represented by binary hashed n-gram features: word 1-2 grams, and word-shape 1-4 grams, which generalise
to out-of-vocabulary words. Each feature is scaled by its log-count ratio between the classes, and the vector is
L2-normalised. A linear model with hinge loss is fitted by dual coordinate descent (Hsieh et al., ICML 2008), and Platt
scaling (Platt, 1999) converts its margins to scores.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    WordSpans,
    mix64,
    hash_ngrams,
)
from footfall.llm.tasks import apply_text_udf
from footfall.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

MIN_QUALITY_SCORE = 0.3

_FEATURE_BITS = 21
_WORD_GRAMS, _SHAPE_GRAMS = (1, 2), (1, 2, 3, 4)

# Ignore features that occur in fewer training texts than this, as they would only cause overfitting.
_MIN_DOC_FREQUENCY = 3

_TOLERANCE, _MAX_PASSES = 0.05, 500


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM model: per-feature log-count ratios and weights, plus the Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability of label 1, computed from the full ``text`` value.

        Null is treated as empty. A text with no known n-grams is scored on the intercept alone.
        """
        return apply_text_udf(spark, self._scores, "double")

    def classify(
        self, docs: DataFrame, threshold: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

        Null and duplicate ids are preserved, other columns are ignored, and empty input gives an empty result.
        """
        scored = docs.select("doc_id", self.score(docs.sparkSession).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def accepted(
        self, docs: DataFrame, threshold: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Filter to the rows for which ``classify`` predicts 1, keeping all columns."""
        return docs.where(self.score(docs.sparkSession) >= threshold)

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        ratios = self.ratios[features.values].astype(float)
        norms = np.sqrt(features.sums(ratios**2))
        margins = features.sums(ratios * self.weights[features.values]) / np.where(
            norms > 0, norms, 1
        )
        return pa.array(_sigmoid(self.slope * margins + self.shift))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    sample_rows: int = 20_000,
    sample_ngrams: int = 2**24,
) -> QualityModel:
    """Fit the model to the texts whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    To bound memory use, training uses a deterministic pseudo-random sample of at most ``sample_rows`` full texts, whose
    distinct n-gram counts sum to at most ``sample_ngrams``. ``cost`` is the SVM penalty C for margin violations.

    Null labels and ids are skipped, conflicting labels resolve to 0, and rows are deduplicated. With fewer than two
    classes, every text gets the same score: the smoothed proportion of label 1.
    """
    sample = _sample_training_data(docs, labels, sample_rows, sample_ngrams)
    doc_features = [
        np.frombuffer(features.as_buffer(), "<u4") for features in sample["features"]
    ]
    order = np.argsort(sample["turn"].to_numpy())
    doc_features, is_positive = [doc_features[row] for row in order], sample[
        "quality"
    ].to_numpy()[order] == 1

    ratios = _log_count_ratios(doc_features, is_positive)
    weights, margins = _dual_coordinate_descent(
        doc_features, ratios, np.where(is_positive, 1.0, -1.0), cost
    )
    return QualityModel(ratios, weights, *_fit_sigmoid(margins, is_positive))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_ngrams: int
) -> pa.Table:
    labels_by_doc = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    features = apply_text_udf(
        docs.sparkSession, lambda texts: _extract_features(texts).to_arrow(), "binary"
    )
    with scratch_scope(docs.sparkSession):
        labelled = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = labelled.select(
            F.xxhash64("doc_id", "text").alias("turn"),
            "quality",
            features.alias("features"),
        )
        examples = materialize(examples.distinct())
        sizes = (
            examples.select("turn", F.length("features").alias("bytes"))
            .orderBy("turn")
            .limit(max_rows)
            .toArrow()
        )
        sample_keys = sizes["turn"].to_numpy()[
            np.cumsum(sizes["bytes"].to_numpy() // 4) <= max_ngrams
        ]
        return examples.where(
            F.col("turn") <= int(sample_keys[-1]) if len(sample_keys) else F.lit(False)
        ).toArrow()


def _extract_features(texts: pa.Array) -> RaggedArray:
    """Return the distinct feature indices of each text."""
    spans = WordSpans(texts)
    words = WordSpans(pc.ascii_lower(texts)).hashes()
    is_repeat = np.append(False, words.values[1:] == words.values[:-1])[
        : len(words.values)
    ]
    is_repeat[words.offsets[:-1][words.sizes > 0]] = False

    # A word shape encodes the classes of the first and last characters (a for lowercase, A for uppercase, 0 for
    # digits) and whether the word repeats the previous one.
    char_classes = np.array([_character_class(byte) for byte in range(256)], np.uint64)
    first = char_classes[spans.text.values[spans.starts]]
    last = char_classes[spans.text.values[spans.ends - 1]]
    shapes = spans.per_text(
        mix64((first * 512 + last * 2 + is_repeat) * HASH_MULTIPLIER)
    )

    ngrams = [
        *(hash_ngrams(words, n) for n in _WORD_GRAMS),
        *(hash_ngrams(shapes, n) for n in _SHAPE_GRAMS),
    ]
    by_text = RaggedArray.stack(ngrams).take(
        np.arange(len(ngrams) * len(texts)).reshape(len(ngrams), -1).T.ravel()
    )
    return RaggedArray(
        (by_text.values >> (64 - _FEATURE_BITS)).astype("<u4"),
        by_text.offsets[:: len(ngrams)],
    ).distinct()


def _character_class(byte: int) -> int:
    char = chr(byte) if byte < 128 else "a"
    return ord(
        "A"
        if char.isupper()
        else "a" if char.islower() else "0" if char.isdigit() else char
    )


def _log_count_ratios(
    doc_features: list[np.ndarray], is_positive: np.ndarray
) -> np.ndarray:
    """Compute log-count ratios, smoothing in proportion to class size so that rarity favours neither class."""
    counts = np.zeros((2, 2**_FEATURE_BITS), np.float32)
    for features, label in zip(doc_features, is_positive):
        counts[int(label), features] += 1
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros_like(counts[0])
    negative_freq, positive_freq = counts / totals + 1 / totals.min()
    return np.where(
        counts.sum(axis=0) >= _MIN_DOC_FREQUENCY,
        np.log(positive_freq / negative_freq),
        0,
    )


def _dual_coordinate_descent(
    doc_features: list[np.ndarray],
    ratios: np.ndarray,
    signed_labels: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights that minimise the regularised hinge loss, and each text's margin excluding the intercept.

    Optimises one dual variable at a time. Uses shrinking: examples that needed no update are removed from the active
    set until the rest have converged.
    """
    vectors = [
        ratios[features] / (np.linalg.norm(ratios[features]) or 1)
        for features in doc_features
    ]
    weights = np.zeros_like(ratios)
    intercept = 0.0
    alphas = np.zeros(len(doc_features))
    rng = np.random.default_rng(0)
    active = range(len(doc_features))
    for _ in range(_MAX_PASSES):
        updated_rows, max_gradient = [], 0.0
        for row in rng.permutation(active).tolist():
            features, vector, old_alpha = doc_features[row], vectors[row], alphas[row]
            gradient = signed_labels[row] * (weights[features] @ vector + intercept) - 1
            alphas[row] = min(
                max(old_alpha - gradient / (vector @ vector + 1), 0), cost
            )
            if step := (alphas[row] - old_alpha) * signed_labels[row]:
                weights[features] += step * vector
                intercept = intercept + step
                max_gradient = max(max_gradient, abs(gradient))
                updated_rows.append(row)
        if max_gradient < _TOLERANCE and len(active) == len(doc_features):
            break
        active = (
            updated_rows if max_gradient >= _TOLERANCE else range(len(doc_features))
        )
    else:
        logger.warning("the quality model has not settled after %d passes", _MAX_PASSES)
    return weights, np.array(
        [weights[features] @ vector for features, vector in zip(doc_features, vectors)],
        float,
    )


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and shift by Newton's method. Targets are smoothed more for smaller samples."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(100):
        scores = _sigmoid(inputs @ params)
        hessian = inputs.T * (scores * (1 - scores)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - scores))
        params += step / max(1, np.abs(step).max())
    return float(params[0]), float(params[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
