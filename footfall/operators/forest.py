"""Find the root and depth of every node in a forest of parent pointers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.operators.joins import LookupTable, join_lookups
from footfall.scratch import materialize, materialized


@materialized
def find_roots(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return ``(id, parent_id, root_id, depth, root_label)`` for each ``(id, parent_id, label)`` node.

    ``order`` lists additional sort columns that place most nodes near their parents. After sorting,
    each task resolves all pointers within an Arrow batch. Only the few nodes referenced from another
    batch then need distributed pointer doubling, which takes a logarithmic number of joins even for
    very deep trees.
    """
    paths_df = materialize(
        _find_ancestors_within_batches(
            nodes.orderBy(*order).select("id", "parent_id", "label")
        )
    )
    boundary_ids_df = (
        paths_df.where("NOT is_done").selectExpr("ancestor AS id").distinct()
    )
    boundary_paths_df = materialize(paths_df.join(boundary_ids_df, "id", "left_semi"))
    while not boundary_paths_df.where("NOT is_done").isEmpty():
        boundary_paths_df = materialize(
            _jump_pointers(boundary_paths_df, boundary_paths_df)
        )
    return _jump_pointers(paths_df, boundary_paths_df).selectExpr(
        "id", "parent_id", "ancestor AS root_id", "depth", "label AS root_label"
    )


def _jump_pointers(paths_df: DataFrame, ancestor_paths_df: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current ancestor."""
    lookup_df = ancestor_paths_df.selectExpr(
        "id AS ancestor", "struct(ancestor, depth, label, is_done) AS next"
    )
    extended_df = join_lookups(
        paths_df.where("NOT is_done"),
        LookupTable(lookup_df, ["ancestor"]),
        spread_by=["id"],
    ).selectExpr(
        "id",
        "parent_id",
        "next.ancestor",
        "depth + next.depth AS depth",
        "next.label",
        "next.is_done",
    )
    return paths_df.where("is_done").unionByName(extended_df)


def _find_ancestors_within_batches(nodes: DataFrame) -> DataFrame:
    """Find each node's farthest ``ancestor`` using only its batch, and set ``is_done`` if it is a known root."""

    def resolve_ancestors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parent_ids, labels = batch.columns
            parent_idx = pc.index_in(parent_ids, value_set=ids).fill_null(-1).to_numpy()
            ancestor_idx = np.where(parent_idx < 0, np.arange(len(ids)), parent_idx)
            depth = (parent_idx >= 0).astype(np.int64)
            for _ in range(len(ids).bit_length()):
                depth = depth + depth[ancestor_idx]
                ancestor_idx = ancestor_idx[ancestor_idx]
            external_parent_ids = parent_ids.take(ancestor_idx)
            is_done = external_parent_ids.is_null()
            yield pa.RecordBatch.from_pydict(
                {
                    "id": ids,
                    "parent_id": parent_ids,
                    "ancestor": pc.coalesce(
                        external_parent_ids, ids.take(ancestor_idx)
                    ),
                    "depth": depth + ~is_done.to_numpy(zero_copy_only=False),
                    "label": labels.take(ancestor_idx),
                    "is_done": is_done,
                }
            )

    id_type, _, label_type = (dtype for _, dtype in nodes.dtypes)
    return nodes.mapInArrow(
        resolve_ancestors,
        f"id {id_type}, parent_id {id_type}, ancestor {id_type}, depth bigint, label {label_type}, is_done boolean",
    )
