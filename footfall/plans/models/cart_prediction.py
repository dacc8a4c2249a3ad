"""Predict from a visit's first event whether the visit will include an add-to-cart."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.agents import AgentRule, read_rules
from footfall.functions.urls import domain_country
from footfall.plans.behaviour.visits import first_event_values, sessionize_events
from footfall.plans.decoding.agents import with_agent_labels
from footfall.plans.decoding.events import with_domains_and_times
from footfall.schemas import AGENT_RULES, EVENTS
from footfall.scratch import materialize
from footfall.sources.warehouse import Dataset

_LANDING_FIELDS = (
    "user_agent",
    "current_url",
    "referrer_url",
    "local_time",
    "email_address",
    "show_recommendation",
)

# All features are categorical. They are hashed, so values unseen in training need no special handling.
_FEATURES = {
    "device_type": "device_type",
    "browser": "browser",
    "os": "os",
    "country": "country",
    "source": "CASE WHEN referrer_domain = domain THEN 'internal' WHEN referrer_domain <> '' THEN 'external' END",
    "outside_referrer": "nullif(referrer_domain, domain)",
    "signed_in": "coalesce(trim(email_address), '') <> ''",
    "recommendations_shown": "show_recommendation",
    "part_of_day": "event_hour DIV 6",
}
_HASH_BUCKETS = 2**15

# Precision of the Gaussian prior on each weight; the regularization weakens as the training set grows.
_L2_PENALTY = 8.0


def build_visit_features(events: DataFrame, rules: Iterable[AgentRule]) -> DataFrame:
    """Return one row per visit with ``device_id``, ``started_at``, ``carted`` and its first event's features."""
    visits = (
        sessionize_events(events, "collection", *_LANDING_FIELDS)
        .rows.groupBy("device_id", "visit_no")
        .agg(
            F.min("time_stamp").alias("started_at"),
            F.expr("bool_or(collection <=> 'cart_add') AS carted"),
            first_event_values(*_LANDING_FIELDS).alias("landing"),
        )
    )
    landings = materialize(
        visits.select("device_id", "started_at", "carted", "landing.*")
    )
    landings = with_domains_and_times(
        with_agent_labels(landings, rules, spread_by=["device_id", "started_at"])
    )
    landings = landings.withColumn("country", domain_country("domain"))
    feature_exprs = (
        f"coalesce(string({expr}), 'none') AS {name}"
        for name, expr in _FEATURES.items()
    )
    return landings.selectExpr("device_id", "started_at", "carted", *feature_exprs)


def with_cart_probability(training: DataFrame, visits: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``training`` and add the predicted ``probability`` to ``visits``.

    Visits with identical features and labels are aggregated into one weighted row to keep solver iterations cheap.
    If either class is missing from the training set, no model is fitted and every visit gets the smoothed base rate.
    """
    examples = materialize(
        training.groupBy(
            *_FEATURES, F.col("carted").cast("double").alias("label")
        ).count()
    )
    total, positives = examples.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
    ).first()
    if positives in (0, total):
        return visits.withColumn("probability", F.lit((positives + 1) / (total + 2)))

    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    classifier = LogisticRegression(
        weightCol="count",
        regParam=_L2_PENALTY / total,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    scored = Pipeline(stages=[hasher, classifier]).fit(examples).transform(visits)
    return scored.select(
        *visits.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def predict_cart_add(
    spark: SparkSession, data: str, learn_until: int = 1_743_984_000
) -> DataFrame:
    """Train on visits before ``learn_until`` (epoch seconds) and predict add-to-cart probability for the rest."""
    tables = Dataset(spark, data)
    visits = materialize(
        build_visit_features(tables[EVENTS.name], read_rules(tables[AGENT_RULES.name]))
    )
    is_training = F.col("started_at") < learn_until
    scored = with_cart_probability(
        visits.where(is_training), visits.where(~is_training)
    )
    return scored.select("device_id", "started_at", "carted", "probability")
