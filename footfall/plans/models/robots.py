"""Unsupervised robot detection based on IP address behaviour.

Each address's events are bucketed into windows of a few seconds (``moments``), and each window is tested for binary
signals. Each signal is modelled as a mixture of robots, which almost always trigger it, and humans, who occasionally
do. Expectation-maximisation (EM) estimates the human rate and the share of robots. One signal is sufficient and the
model ignores the user agent, so a robot that spoofs a browser, cookies and referrers is detected by its event rate.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.agent_catalog import ROBOT_LABEL
from footfall.functions.agents import AgentRule, read_rules
from footfall.functions.times import is_valid_event_time, period_start
from footfall.operators.dedupe import dedupe_by_event_id
from footfall.operators.frames import stack
from footfall.plans.decoding.agents import with_agent_labels
from footfall.schemas import AGENT_RULES, EVENTS, MESSAGE_KEY
from footfall.scratch import materialize
from footfall.sources.warehouse import Dataset

logger = logging.getLogger(__name__)

# Burst threshold: a sender is flagged as ``hurried`` at this many events in a window of this many seconds.
_HURRIED_EVENTS, _MOMENT_SECONDS = 3, 10

# A signal triggers when most events in a window lack both cookie and referrer, come from high-rate senders, or form
# a burst with single-use cookies. A shared gateway also has high traffic, but triggers none of these.
ROBOT_SIGNALS = {
    "bare": "2 * bare > sent",
    "hurried": "2 * hurried > sent",
    "churning": f"2 * throwaway > sent AND throwaway >= {_HURRIED_EVENTS} AND moment IS NOT NULL",
}

# Fixed signal rate for robots, and upper bound on the fitted rate for humans.
_ROBOT_RATE, _MAX_PERSON_RATE = 0.9, 0.5

# Signal-free windows added to every address, so that a single anomalous window does not flag it as a robot.
_HUMAN_PSEUDOCOUNT = 2

_MAX_STEPS, _SETTLED = 200, 0.01


@dataclass(frozen=True)
class MixtureParams:
    """Per-signal mixture parameters: the share of robot addresses and the signal rate for humans."""

    robot_share: np.ndarray
    person_rate: np.ndarray

    def robot_probabilities(self) -> Column:
        """Return an address's posterior robot probability per signal, given its ``moments`` and signal counts."""
        window_weight = np.log((1 - _ROBOT_RATE) / (1 - self.person_rate))
        signal_weight = np.log(_ROBOT_RATE / self.person_rate) - window_weight
        prior_log_odds = (
            np.log(self.robot_share / (1 - self.robot_share))
            + _HUMAN_PSEUDOCOUNT * window_weight
        )
        weights = F.lit(
            np.column_stack([prior_log_odds, window_weight, signal_weight]).tolist()
        )

        def compute_posterior(weight: Column, signal_count: Column) -> Column:
            return (
                1
                + F.tanh(
                    (
                        weight[0]
                        + weight[1] * F.col("moments")
                        + weight[2] * signal_count
                    )
                    / 2
                )
            ) / 2

        return F.zip_with(weights, F.array(*ROBOT_SIGNALS), compute_posterior)


def build_address_features(events: DataFrame, rules: Iterable[AgentRule]) -> DataFrame:
    """Count events, events with a robot user agent, time windows and windows with each signal per IP address."""
    flagged_events = with_agent_labels(
        events, rules, spread_by=MESSAGE_KEY
    ).withColumns(
        {
            "declared": F.col("browser").rlike(ROBOT_LABEL),
            "bare": F.expr("device_id IS NULL AND coalesce(referrer_url, '') = ''"),
            "moment": F.when(
                is_valid_event_time("time_stamp"),
                period_start("time_stamp", _MOMENT_SECONDS),
            ),
        }
    )
    sender_counts = materialize(
        dedupe_by_event_id(
            flagged_events, "ip", "device_id", "moment", "declared", "bare"
        )
        .where("ip IS NOT NULL")
        .groupBy("ip", "device_id", "moment")
        .agg(
            F.count("*").alias("sent"),
            *(F.count_if(flag).alias(flag) for flag in ("bare", "declared")),
        )
        .withColumn(
            "hurried",
            F.expr(f"if(moment IS NOT NULL AND sent >= {_HURRIED_EVENTS}, sent, 0)"),
        )
    )
    single_use_devices = (
        sender_counts.where("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("uses"),
            *(F.min(name).alias(name) for name in ("ip", "moment", "sent")),
        )
        .where("uses = 1")
        .selectExpr("ip", "moment", "sent AS throwaway")
    )
    count_cols = ("sent", "declared", "bare", "hurried", "throwaway")
    window_counts = (
        stack([sender_counts, single_use_devices])
        .groupBy("ip", "moment")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return window_counts.groupBy(F.col("ip").alias("ip_address")).agg(
        F.expr("sum(sent) AS events"),
        F.expr("sum(declared) AS declared"),
        F.expr("count(*) AS moments"),
        *(
            F.expr(f"count_if({condition}) AS {signal}")
            for signal, condition in ROBOT_SIGNALS.items()
        ),
    )


def fit_mixture(features: DataFrame) -> MixtureParams:
    """Fit the mixture model with EM. Each iteration is one aggregation over the distinct combinations of counts."""
    patterns = materialize(
        features.groupBy("moments", *ROBOT_SIGNALS).agg(F.count("*").alias("addresses"))
    )
    agg_exprs = [
        F.expr(f"coalesce(sum(addresses * {term}), 0)")
        for i, signal in enumerate(ROBOT_SIGNALS)
        for term in (
            "1",
            f"robot[{i}]",
            f"(1 - robot[{i}]) * moments",
            f"(1 - robot[{i}]) * {signal}",
        )
    ]
    params = MixtureParams(
        robot_share=np.full(len(ROBOT_SIGNALS), 0.01),
        person_rate=np.full(len(ROBOT_SIGNALS), 0.1),
    )
    for _ in range(_MAX_STEPS):
        totals = (
            patterns.withColumn("robot", params.robot_probabilities())
            .agg(*agg_exprs)
            .first()
        )
        addresses, robots, human_windows, human_signals = (
            np.array(totals, float).reshape(-1, 4).T
        )
        previous = params
        params = MixtureParams(
            (robots + 1) / (addresses + 2),
            np.minimum((human_signals + 1) / (human_windows + 2), _MAX_PERSON_RATE),
        )
        if np.allclose(
            [params.robot_share, params.person_rate],
            [previous.robot_share, previous.person_rate],
            _SETTLED,
        ):
            return params
    logger.warning("the robot model has not settled after %d steps", _MAX_STEPS)
    return params


def score_addresses(events: DataFrame, rules: Iterable[AgentRule]) -> DataFrame:
    """Return signal shares and ``robot_probability`` per IP address; ``is_robot`` also considers the user agent."""
    features = materialize(build_address_features(events, rules))
    probability = F.array_max(fit_mixture(features).robot_probabilities())
    return features.withColumn("robot_probability", probability).selectExpr(
        "ip_address",
        "events",
        *(f"{signal} / moments AS {signal}_share" for signal in ROBOT_SIGNALS),
        "2 * declared > events AS declares_robot",
        "robot_probability",
        "robot_probability > 0.5 OR 2 * declared > events AS is_robot",
    )


def detect_robot_traffic(spark: SparkSession, data: str) -> DataFrame:
    """Classify each IP address, with supporting metrics, so that reports can exclude robot traffic."""
    tables = Dataset(spark, data)
    return score_addresses(tables[EVENTS.name], read_rules(tables[AGENT_RULES.name]))
