import random
from collections import defaultdict

import numpy as np
import pytest

from footfall.operators.components import connected_components
from footfall.operators.forest import find_roots
from footfall.operators.random_walk import page_rank
from footfall.plans.behaviour.products import product_centrality
from footfall.plans.behaviour.products_sql import PRODUCT_MOVES_SQL
from tests.support import make_df, rows_of, run_sql


@pytest.mark.parametrize("edges_per_batch", [8, 10_000])
def test_connected_components_of_chain_star_and_small_subgraphs(spark, edges_per_batch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    chain = list(range(120))
    star = list(range(200, 260))
    random.Random(6).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (300, 301),
        (301, 300),
        (400, 400),
    ]

    nodes_by_component = defaultdict(set)
    for node, component in rows_of(
        connected_components(make_df(session, "a int, b int", edges))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(star),
        {300, 301},
    ]


def test_finds_roots_of_deep_trees_across_batches(large):
    large.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    rng = random.Random(7)
    parents = {0: None} | {node: node - 1 for node in range(1, 150)}
    parents |= {
        node: rng.choice([None, 3, 3, rng.randrange(node)]) for node in range(150, 300)
    }

    def build_expected_row(node):
        root, depth = node, 0
        while parents[root] is not None:
            root, depth = parents[root], depth + 1
        return node, parents[node], root, depth, f"label {root}"

    rows = [(node, parent, f"label {node}") for node, parent in parents.items()]
    nodes_df = make_df(large, "id int, parent_id int, label string", rows)
    assert rows_of(find_roots(nodes_df, ["id"])) == list(
        map(build_expected_row, parents)
    )


def solve_page_rank(edges, damping=0.85):
    """Solve PageRank as a linear system and return (node, in-weight, out-weight, approximate score) tuples."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] = weight
    transition_matrix = weights / np.maximum(weights.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix, np.ones(len(nodes))
    )
    approx_scores = [pytest.approx(score, rel=1e-3) for score in scores / scores.sum()]
    return list(zip(nodes, weights.sum(axis=1), weights.sum(axis=0), approx_scores))


def test_page_rank_with_hub_dangling_nodes_and_closed_cycle(spark):
    edges = [(0, leaf, leaf) for leaf in range(1, 30)] + [
        (leaf, 0, 1) for leaf in range(1, 30, 3)
    ]
    edges += [(1, 40, 1), (40, 41, 1), (41, 40, 1)]
    actual = rows_of(
        page_rank(make_df(spark, "source int, target int, weight bigint", edges))
    )
    assert actual == solve_page_rank(edges)
    assert sum(score for *_, score in actual) == pytest.approx(1)


def test_product_centrality_matches_page_rank_over_transitions(large, awkward):
    assert rows_of(product_centrality(large, awkward)) == solve_page_rank(
        rows_of(run_sql(PRODUCT_MOVES_SQL, awkward))
    )


def test_product_centrality_is_empty_without_transitions(spark, empty):
    assert rows_of(product_centrality(spark, empty)) == []
