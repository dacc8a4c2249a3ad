"""Near-duplicate detection using the chosen-path set similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each tree starts with all distinct texts in its root. A node samples about ``1 / threshold`` MinHash coordinates and
routes each text to one child per coordinate, keyed by the text's token at that coordinate, so a similar pair is
expected to share at least one path. Small nodes are compared pairwise, first by signature and then by full shingle
set. Adding independent trees reduces the false negative rate to the desired level.

Splitting barely shrinks a large node of near-duplicates, since most members have the same token at every coordinate.
These nodes, and any that are still large at the maximum depth, are marked as dense (``is_crowd``) and joined exactly.
Comparing each member with the node's centre, its most representative member, connects most of them cheaply. A
prefix-filter join on the full sets then finds all remaining edges between texts that are not yet connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import minhash
from footfall.llm.arrays import (
    SLICE_BYTES,
    RaggedArray,
    split_by_size,
    slice_text_batches,
)
from footfall.llm.corpus import select_ids_and_texts, row_key, text_key
from footfall.llm.minhash import NUM_CHECKSUMS, NUM_PERMUTATIONS
from footfall.llm.prefix_filter import groups_across_clusters
from footfall.llm.tasks import map_and_materialize
from footfall.operators.components import connected_components
from footfall.operators.frames import stack
from footfall.operators.joins import LookupTable, join_lookups, prefilter_by_batch
from footfall.operators.ranking import top_per_group
from footfall.scratch import materialize, materialized

# Approximate sample size for a large node's most common tokens. It only guides the search; no member is excluded.
_CONSENSUS_SAMPLE_SIZE = 64

_SKETCH_SCHEMA = "doc_id long, row binary, key binary, bytes long, n_shingles long, tokens array<int>, low_bytes binary"


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for the chosen-path join.

    ``recall`` is the probability of finding a pair exactly at the threshold that takes ``depth`` levels to reach a
    small node. A node is small if it has at most ``node_texts`` texts totalling at most ``node_bytes``. Larger nodes
    are either split further, up to ``depth`` levels, or joined exactly.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    depth: int = 4
    node_texts: int = 4096
    node_bytes: int = 2**24

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @property
    def trees(self) -> int:
        extra_child_prob, num_children = math.modf(1 / self.threshold)
        tree_recall = 1.0
        for _ in range(self.depth):
            child_recall = self.threshold * tree_recall
            tree_recall = 1 - (1 - child_recall) ** num_children * (
                1 - extra_child_prob * child_recall
            )
        return (
            1
            if tree_recall == 1
            else math.ceil(math.log(1 - self.recall) / math.log(1 - tree_recall))
        )

    @property
    def agreement(self) -> int:
        """Minimum number of matching MinHash tokens for a pair to be verified on its full shingle sets."""
        return minhash.min_signature_matches(self.threshold, (1 - self.recall) / 100)


def find_near_duplicate_groups(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle yields a single shingle;
    a null text or one with no words yields none and matches nothing. Texts are never truncated. Duplicate rows get
    identical results, rows that share only an id are each matched on their own text, and a row with a null id is
    kept only if every id in its group is null. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_duplicate_groups(docs, paths).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group: the one with the smallest id, with all columns."""
    kept_row_keys = (
        _assign_duplicate_groups(docs, paths).where("row = kept_row").select("row")
    )
    keyed_docs = docs.select(row_key().alias("row"), F.struct("*").alias("document"))
    return (
        top_per_group(keyed_docs, ["row"], ["row"], limit=1)
        .join(kept_row_keys, "row", "left_semi")
        .select("document.*")
    )


@materialized
def _assign_duplicate_groups(docs: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    texts = select_ids_and_texts(docs, row_key().alias("row"), text_key().alias("key"))
    row_sketches = map_and_materialize(
        texts, partial(_compute_sketches, paths.shingle_words), _SKETCH_SCHEMA
    )
    order_by_id = [F.asc_nulls_last("doc_id")]
    sketches = materialize(
        top_per_group(
            row_sketches.where("n_shingles > 0"), ["key"], order_by_id, limit=1
        ).drop("place")
    )

    components = materialize(
        sketches.join(
            _find_components(sketches, texts, paths), "key", "left"
        ).selectExpr(
            "key",
            "coalesce(component, key) AS component",
            "struct(doc_id IS NULL AS no_id, doc_id, row) AS name",
        )
    )
    canonical_rows = materialize(
        components.groupBy("component").agg(F.min("name").alias("first"))
    )
    canonical_by_key = materialize(
        join_lookups(
            components.drop("name"),
            LookupTable(canonical_rows, ["component"]),
            spread_by=["key"],
        )
    )
    assignments = join_lookups(
        row_sketches.select("doc_id", "row", "key", "n_shingles"),
        LookupTable(canonical_by_key, ["key"]),
        spread_by=["row"],
    )
    return assignments.selectExpr(
        "doc_id",
        "row",
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(first.row, row) AS kept_row",
    )


def _find_components(
    sketches: DataFrame, texts: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Return ``key`` and ``component`` for every text that has a near-duplicate."""
    candidates = _candidates(sketches, paths)
    edges = _verify_candidates(
        candidates.where("home IS NULL").select("group", "key"), texts, paths
    )
    components = connected_components(edges).toDF("key", "component")
    dense_members = candidates.where("home IS NOT NULL").select("key", "home", "bytes")
    if dense_members.isEmpty():
        return components

    # Size the blocks so that two together are roughly at the small-node limit.
    block_fraction = 2 * F.greatest(
        F.col("bytes") / paths.node_bytes, F.lit(1 / paths.node_texts)
    )
    cluster = F.xxhash64(F.coalesce("component", "key"))
    members = dense_members.join(components, "key", "left").select(
        "key", "home", cluster.alias("cluster"), block_fraction.alias("room")
    )
    texts = _lookup_texts(dense_members, texts)
    cross_cluster_groups = groups_across_clusters(
        materialize(members), texts, paths.threshold, paths.shingle_words
    )
    if cross_cluster_groups.isEmpty():
        return components
    return connected_components(
        _verify_candidates(cross_cluster_groups, texts, paths).union(components)
    ).toDF("key", "component")


@materialized
def _candidates(sketches: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Return ``group`` and ``key`` for bounded-size candidate groups to be verified on their full shingle sets.

    Each text in a dense node gets one extra row with a null group, its ``bytes``, and its largest dense node as ``home``.
    """
    roots = sketches.withColumn(
        "node", F.explode(F.sequence(F.lit(1), F.lit(paths.trees)))
    )
    members = _assign_child_nodes(_explode_coordinates(roots, paths))
    groups = []
    dense_by_level = []
    for level in count(1):
        nodes = members.groupBy("node").agg(
            F.count("*").alias("texts"), F.sum("bytes").alias("bytes")
        )
        is_small = f"texts = 2 OR (texts <= {paths.node_texts} AND bytes <= {paths.node_bytes}) AS is_small"
        nodes = materialize(
            nodes.where("texts > 1").selectExpr("node", "texts", is_small)
        )
        members = materialize(
            join_lookups(
                members, LookupTable(nodes, ["node"]), spread_by=["key"]
            ).where("texts > 1")
        )
        groups.append(
            _find_candidate_groups(
                members.where("is_small").join(sketches.drop("bytes"), "key"), paths
            )
        )
        if nodes.where("NOT is_small").isEmpty():
            break

        large_node_members = materialize(
            _with_consensus_distance(
                members.where("NOT is_small").join(sketches.drop("bytes"), "key")
            )
        )
        large_node_members = _with_centres(
            large_node_members, is_last_level=level >= paths.depth
        )
        dense_by_level.append(
            materialize(large_node_members.where("is_crowd").drop("tokens"))
        )
        groups.append(_pairs_with_centre(dense_by_level[-1], paths))
        members = materialize(
            _assign_child_nodes(
                _explode_coordinates(large_node_members.where("NOT is_crowd"), paths)
            )
        )
        if members.isEmpty():
            break

    group_id = F.unhex(
        F.md5(F.expr("array_join(transform(keys, key -> hex(key)), '')"))
    )
    candidates = (
        stack(groups)
        .distinct()
        .select(group_id.alias("group"), "keys")
        .selectExpr("group", "explode(keys) AS key")
    )
    if not dense_by_level:
        return candidates.selectExpr(
            "*", "bigint(NULL) AS bytes", "bigint(NULL) AS home"
        )
    largest_dense_nodes = (
        stack(dense_by_level)
        .groupBy("key", "bytes")
        .agg(F.max(F.struct("texts", "node"))["node"].alias("home"))
    )
    return candidates.unionByName(largest_dense_nodes, allowMissingColumns=True)


def _explode_coordinates(members: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Explode each member into one row per ``coordinate`` sampled by its node."""
    num_children = F.floor(1 / paths.threshold + _hash_to_uniform("node")).cast("int")
    exploded = members.withColumn(
        "child", F.explode(F.sequence(F.lit(1), num_children))
    )
    return exploded.withColumn(
        "coordinate", F.pmod(F.hash("node", "child"), F.lit(NUM_PERMUTATIONS))
    )


def _assign_child_nodes(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "xxhash64(node, coordinate, tokens[coordinate]) AS node", "key", "bytes"
    )


def _with_consensus_distance(members: DataFrame) -> DataFrame:
    """Add ``distance``, the Hamming distance from each member's signature to its large node's most common tokens.

    ``flaws`` also counts checksum mismatches, so it is 0 only for the base text that the other members are edits of.
    """
    members = materialize(members.select("node", "texts", "key", "bytes", "tokens"))
    sampled_members = members.where(
        _hash_to_uniform("node", "key") * F.col("texts") < _CONSENSUS_SAMPLE_SIZE
    )
    consensus = (
        sampled_members.select(
            "node", F.posexplode("tokens").alias("coordinate", "token")
        )
        .groupBy("node", "coordinate")
        .agg(F.mode("token", deterministic=True).alias("token"))
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("coordinate", "token")))[
                "token"
            ].alias("common")
        )
    )
    return (
        join_lookups(
            members, LookupTable(materialize(consensus), ["node"]), spread_by=["key"]
        )
        .withColumn(
            "differs",
            F.expr(
                "filter(sequence(0, size(tokens) - 1), at -> NOT tokens[at] <=> common[at])"
            ),
        )
        .withColumns(
            {
                "flaws": F.size("differs"),
                "distance": F.size(F.filter("differs", lambda i: i < NUM_PERMUTATIONS)),
            }
        )
        .drop("differs", "common")
    )


def _with_centres(members: DataFrame, is_last_level: bool) -> DataFrame:
    """Add each large node's most representative member as ``centre``, and ``is_crowd`` if it is not split further."""
    centre = F.min(
        F.struct("flaws", F.hash("node", "key").alias("lot"), "distance", "key")
    )
    is_dense = F.lit(is_last_level) | (F.avg("distance") < NUM_PERMUTATIONS / 2)
    nodes = members.groupBy("node").agg(
        centre.alias("centre"), is_dense.alias("is_crowd")
    )
    return join_lookups(
        members, LookupTable(materialize(nodes), ["node"]), spread_by=["key"]
    )


def _pairs_with_centre(members: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Pair each dense node's centre with every other member that could share enough MinHash tokens with it."""
    max_mismatches = NUM_PERMUTATIONS - paths.agreement
    candidates = members.where(
        f"centre.distance <= {max_mismatches} AND distance <= centre.distance + {max_mismatches} AND key != centre.key"
    )
    return candidates.selectExpr("sort_array(array(key, centre.key)) AS keys")


def _find_candidate_groups(members: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Return the ``keys`` of each connected component of matching signatures within each small node."""
    min_matches = paths.agreement

    def compare_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, low_bytes = batch["members"].flatten().flatten()
            sketches = RaggedArray.from_arrow(low_bytes).values.reshape(
                -1, NUM_PERMUTATIONS
            )
            groups = [
                start + group
                for start, end in pairwise(batch["members"].offsets.to_pylist())
                for group in minhash.find_connected_components(
                    minhash.signature_match_matrix(sketches[start:end], min_matches)
                )
            ]
            if groups:
                member_indices = RaggedArray.from_rows(groups)
                yield pa.record_batch(
                    {
                        "keys": pa.ListArray.from_arrays(
                            member_indices.offsets, keys.take(member_indices.values)
                        )
                    }
                )

    sorted_members = F.sort_array(F.collect_list(F.struct("key", "low_bytes"))).alias(
        "members"
    )
    return (
        members.groupBy("node")
        .agg(sorted_members)
        .mapInArrow(compare_signatures, "keys array<binary>")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Verify each candidate group by exact Jaccard similarity and return edges ``(a, b)`` spanning its components."""
    groups = (
        join_lookups(
            candidates,
            LookupTable(_lookup_texts(candidates, texts), ["key"]),
            spread_by=["group"],
        )
        .groupBy("group")
        .agg(
            F.collect_list(F.struct("key", "text")).alias("members"),
            F.sum(F.octet_length("text")).alias("bytes"),
        )
    )
    return map_and_materialize(
        groups, partial(_compare_shingle_sets, paths), "a binary, b binary"
    )


def _lookup_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``key`` and ``text`` for each distinct key in ``df``."""
    distinct_keys = materialize(df.select("key").distinct())
    prefiltered_texts = prefilter_by_batch(
        texts.select("key", "text"), distinct_keys, ["key"]
    )
    return materialize(
        top_per_group(prefiltered_texts, ["key"], ["key"], limit=1)
        .join(distinct_keys, "key", "left_semi")
        .drop("place")
    )


def _hash_to_uniform(*columns: str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**48)) / 2**48


def _compute_sketches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute ``tokens``, the MinHash signature followed by checksums. Small nodes use only the signature's ``low_bytes``."""
    for batch in slice_text_batches(batches):
        shingle_sets = minhash.build_shingle_sets(batch["text"], shingle_words)
        signatures = minhash.compute_signatures(shingle_sets)
        row_offsets = np.arange(len(shingle_sets) + 1)
        tokens = np.hstack([signatures, minhash.compute_checksums(shingle_sets)]).view(
            np.int32
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "row", "key")},
                "bytes": RaggedArray.from_arrow(batch["text"]).sizes,
                "n_shingles": shingle_sets.sizes,
                "tokens": pa.ListArray.from_arrays(
                    row_offsets * (NUM_PERMUTATIONS + NUM_CHECKSUMS), tokens.ravel()
                ),
                "low_bytes": RaggedArray(
                    signatures.astype(np.uint8).ravel(), row_offsets * NUM_PERMUTATIONS
                ).to_arrow(),
            }
        )


def _compare_shingle_sets(
    paths: ChosenPathConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slice_start, slice_end in split_by_size(
            batch["bytes"].to_numpy(), SLICE_BYTES
        ):
            groups = batch["members"][slice_start:slice_end]
            members = pa.RecordBatch.from_struct_array(groups.flatten())
            slices = slice_text_batches([members])
            shingle_sets = RaggedArray.stack(
                [
                    minhash.build_shingle_sets(part["text"], paths.shingle_words)
                    for part in slices
                ]
            )
            edges = [
                (start + component[0], start + dst)
                for start, end in pairwise(
                    groups.offsets.to_numpy() - groups.offsets[0].as_py()
                )
                for component in minhash.find_connected_components(
                    minhash.jaccard_match_matrix(
                        shingle_sets.take(np.arange(start, end)), paths.threshold
                    )
                )
                for dst in component[1:]
            ]
            src, dst = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {"a": members["key"].take(src), "b": members["key"].take(dst)}
            )
