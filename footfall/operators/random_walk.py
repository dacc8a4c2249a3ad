"""PageRank on a weighted directed graph, with a per-node error bound."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import salted_join
from footfall.operators.skew import find_hot_keys
from footfall.scratch import materialize, materialized

# Number of iterations that run as one query, reusing one shuffle of the edges, before scores are materialized.
_STEPS_PER_QUERY = 5


@materialized
def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``node``, ``weight_in``, ``weight_out`` and PageRank ``score`` for edges ``(source, target, weight)``.

    The random walk follows an edge with probability ``damping``. Otherwise, or at a dangling node, it teleports
    to a random node. Scores sum to 1, and each has a relative error of at most ``tolerance``.
    """
    edges = materialize(edges.selectExpr("source AS node", "target", "weight"))
    endpoints_df = edges.selectExpr(
        "stack(2, node, 0L, weight, target, weight, 0L) AS (node, weight_in, weight_out)"
    )
    nodes_df = materialize(
        endpoints_df.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in ("weight_in", "weight_out"))
        )
    )
    num_nodes, total_weight = nodes_df.agg(F.count("*"), F.sum("weight_in")).first()
    if num_nodes == 0:
        return nodes_df.withColumn("score", F.lit(0.0))
    hot_keys = find_hot_keys(edges, ["node"])[0]

    def run_iteration(
        scores_df: DataFrame, teleport_score: float, keep_previous: bool
    ) -> DataFrame:
        sources_df = scores_df.select(
            "node",
            F.try_divide(F.col("score") * damping, "weight_out").alias("per_weight"),
        )
        contributions_df = salted_join(
            edges, sources_df, hot_keys, ["target"], "inner"
        ).selectExpr("target AS node", "per_weight * weight AS score")
        base_df = (
            scores_df.selectExpr(*nodes_df.columns, "score AS previous")
            if keep_previous
            else nodes_df
        )
        combined_df = base_df.withColumn("score", F.lit(teleport_score)).unionByName(
            contributions_df, allowMissingColumns=True
        )
        return combined_df.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in combined_df.columns[1:])
        )

    scores_df = nodes_df.withColumn(
        "score",
        F.col("weight_in") * (damping / total_weight) + (1 - damping) / num_nodes,
    )
    teleport_score, max_relative_change = (1 - damping) / num_nodes, math.inf
    while max_relative_change * _error_bound_factor(num_nodes, damping) > tolerance:
        for iteration in range(1, _STEPS_PER_QUERY + 1):
            scores_df = run_iteration(
                scores_df, teleport_score, keep_previous=iteration == _STEPS_PER_QUERY
            )
        scores_df = materialize(scores_df)
        total_score, dangling_score, max_relative_change = scores_df.selectExpr(
            "sum(score)",
            "sum(if(weight_out = 0, score, 0))",
            "max(abs(score / previous - 1))",
        ).first()
        scores_df = scores_df.select(
            *nodes_df.columns, (F.col("score") / total_score).alias("score")
        )
        teleport_score = (
            1 - damping + damping * dangling_score / total_score
        ) / num_nodes
    return scores_df


def _error_bound_factor(num_nodes: int, damping: float) -> float:
    """Return the factor by which a score's remaining error can exceed the last iteration's largest relative change.

    A propagated change decays by ``damping`` per iteration, and no score is below ``(1 - damping) / num_nodes``.
    The error is bounded by the sum of all changes yet to propagate, doubled by the final normalization.
    """
    decay_iterations = math.log(num_nodes / (1 - damping)) / -math.log(damping)
    return 2 * (decay_iterations + 1 / (1 - damping))
