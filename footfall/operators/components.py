"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import LookupTable, join_lookups
from footfall.scratch import materialize, materialized


@materialized
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node by the edges ``(a, b)``.

    The component ID is an arbitrary member node. Each iteration contracts every node into the node with the
    smallest hash reachable within one Arrow batch of edges. This shrinks any graph, including long chains,
    by a constant factor on average, and terminates once the remaining edges fit in one batch.
    """
    levels = []
    edges = _normalize_edges(edges, "a", "b")
    while not edges.isEmpty():
        leaders_df = materialize(_elect_leaders(edges, seed=len(levels)))
        levels.append(leaders_df)
        lookups = [
            LookupTable(leaders_df.toDF(endpoint, f"leader_{endpoint}"), [endpoint])
            for endpoint in ("a", "b")
        ]
        edges = _normalize_edges(
            join_lookups(edges, *lookups, spread_by=["a", "b"]), "leader_a", "leader_b"
        )

    components_df = levels.pop() if levels else edges
    for leaders_df in reversed(levels):
        joined_df = join_lookups(
            leaders_df,
            LookupTable(components_df.toDF("leader", "component"), ["leader"]),
            spread_by=["node"],
        )
        components_df = materialize(
            joined_df.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return components_df.toDF("node", "component")


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    ordered_df = edges.select(
        F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")
    )
    return materialize(ordered_df.where("a < b").distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Find a candidate leader for each node in every batch, then keep the candidate with the smallest hash."""

    def find_batch_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[codes] = np.concatenate([batch["hash_a"], batch["hash_b"]])

            # Rank nodes by hash, then run union-find: each edge attaches the larger rank to the smaller one.
            hash_order = np.argsort(hashes)
            edge_ranks = np.argsort(hash_order)[codes].reshape(2, -1)
            leader = np.arange(len(hashes))
            while (leader[edge_ranks[0]] != leader[edge_ranks[1]]).any():
                np.minimum.at(
                    leader,
                    leader[edge_ranks].max(axis=0),
                    leader[edge_ranks].min(axis=0),
                )
                for _ in range(len(leader).bit_length()):
                    leader = leader[leader]

            nodes = endpoints.dictionary
            leader_codes = hash_order[leader]
            yield pa.record_batch(
                {
                    "node": nodes.take(hash_order),
                    "hash": hashes[leader_codes],
                    "leader": nodes.take(leader_codes),
                }
            )

    node_type = dict(edges.dtypes)["a"]
    return (
        edges.selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
        )
        .mapInArrow(
            find_batch_leaders, f"node {node_type}, hash bigint, leader {node_type}"
        )
        .groupBy("node")
        .agg(F.min(F.struct("hash", "leader"))["leader"].alias("leader"))
    )
