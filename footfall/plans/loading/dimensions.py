"""Insert-only merges of events into the six dimensions. Existing rows and their keys never change.

A *member* is one value of a dimension's natural key. All dimensions go through the same steps, so their
members share one DataFrame: a single join finds the existing members, and only new ones are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.agents import read_rules
from footfall.functions.times import date_key_parts
from footfall.functions.urls import domain_country
from footfall.operators.dedupe import dedupe_by_arrival
from footfall.operators.frames import stack
from footfall.operators.joins import LookupTable, is_large_history, prefilter_by_batch
from footfall.operators.ranking import rank_all
from footfall.plans.decoding.events import with_derived_columns, with_domains_and_times
from footfall.schemas import (
    AGENT_RULES,
    DIM_DATE,
    DIM_DEVICE,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_REFERRER,
    DIM_STORE,
    DIMENSIONS,
    EVENTS,
    TableSpec,
)
from footfall.scratch import materialize
from footfall.session import run_concurrently
from footfall.sources.table import Snapshot, Table
from footfall.sources.warehouse import Dataset, Tables, Warehouse

# Estimated bytes for the surrogate key and row overhead, on top of a member's natural key text.
_BYTES_PER_MEMBER = 16

# Maximum number of new members per dimension to sort and number in a single task.
_MEMBERS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class DimensionMembers:
    """The members of a dimension referenced by a batch of events.

    ``stored_keys`` holds the keys of existing members, and ``new_rows`` the complete rows to insert for new ones.
    """

    dimension: TableSpec
    stored_keys: DataFrame
    new_rows: DataFrame
    new_count: int
    size_in_bytes: int

    @property
    def keys(self) -> LookupTable:
        """The surrogate key lookup for these members. Its size scales with the batch, not the dimension."""
        keys = self.stored_keys
        if self.new_count:
            keys = keys.union(self.new_rows.select(*keys.columns))
        return LookupTable(keys, self.dimension.natural_key, self.size_in_bytes)


def resolve_members(
    events: DataFrame,
    stored: Mapping[TableSpec, DataFrame],
    latest_rows: Mapping[TableSpec, DataFrame] | None = None,
) -> list[DimensionMembers]:
    """Resolve the members referenced by the enriched events against each stored dimension.

    New surrogate keys continue from the maximum existing key, without gaps and in natural key order.
    Assignment is deterministic, so a replayed batch gets the same keys. Keys increase monotonically,
    so only each dimension's ``latest_rows`` are scanned for the maximum when they are provided.
    """
    (matched, member_stats), max_keys = run_concurrently(
        events.sparkSession,
        [
            partial(_stage_members, events, stored),
            partial(_get_max_keys, latest_rows or stored),
        ],
    )

    def resolve_dimension(dimension: TableSpec) -> DimensionMembers:
        new_count, size_in_bytes = member_stats.get(dimension.name, (0, 0))
        new_rows = build_dimension_rows(matched.where("stored_key IS NULL"), dimension)
        if dimension.has_surrogate_key:
            key_expr = (
                f"place + {max_keys.get(dimension.name, 0)} AS {dimension.primary_key}"
            )
            new_rows = _add_row_numbers(
                new_rows, dimension.natural_key, new_count
            ).selectExpr(key_expr, *new_rows.columns)
        existing = matched.where(
            f"dimension = '{dimension.name}' AND stored_key IS NOT NULL"
        )
        stored_keys = existing.selectExpr(
            *dimension.natural_key, f"stored_key AS {dimension.primary_key}"
        )
        return DimensionMembers(
            dimension, stored_keys, new_rows, new_count, size_in_bytes
        )

    return run_concurrently(
        events.sparkSession,
        (partial(resolve_dimension, dimension) for dimension in stored),
    )


def extract_distinct_members(
    events: DataFrame, dimensions: Sequence[TableSpec]
) -> DataFrame:
    """Return one row per member, tagged with its ``dimension`` and with nulls in other dimensions' columns.

    Each IP address takes the ``domain`` of its first event by arrival order.
    """
    member_dfs = []
    grouping_sets = [
        dimension.natural_key
        for dimension in dimensions
        if dimension is not DIM_LOCATION
    ]
    if grouping_sets:
        columns = [name for key in grouping_sets for name in key]
        member_dfs.append(
            events.groupingSets(grouping_sets, *columns).count().drop("count")
        )
    if DIM_LOCATION in dimensions:
        member_dfs.append(
            dedupe_by_arrival(events, "ip", ["domain"]).withColumnRenamed(
                "ip", "ip_address"
            )
        )
    when_clauses = " ".join(
        f"WHEN {spec.natural_key[0]} IS NOT NULL THEN '{spec.name}'"
        for spec in dimensions
    )
    return (
        stack(member_dfs)
        .selectExpr("*", f"CASE {when_clauses} END AS dimension")
        .where("dimension IS NOT NULL")
    )


def build_dimension_rows(members: DataFrame, dimension: TableSpec) -> DataFrame:
    """Build rows for the members of ``dimension``, with every column except the surrogate key."""
    rows = members.where(f"dimension = '{dimension.name}'")
    if dimension is DIM_DATE:
        rows = rows.withColumns(date_key_parts("date_key"))
    elif dimension is DIM_LOCATION:
        rows = rows.withColumns(
            {
                "country_code": domain_country("domain"),
                "country_name": F.expr("string(NULL)"),
            }
        )
    return rows.selectExpr(*list(dimension.columns)[dimension.has_surrogate_key :])


def _get_max_keys(rows_of: Mapping[TableSpec, DataFrame]) -> dict[str, int]:
    key_dfs = (
        df.selectExpr(f"'{spec.name}' AS name", f"{spec.primary_key} AS key")
        for spec, df in rows_of.items()
    )
    return dict(stack(key_dfs).groupBy("name").max("key").collect())


def _stage_members(
    events: DataFrame, stored: Mapping[TableSpec, DataFrame]
) -> tuple[DataFrame, dict[str, list[int]]]:
    """Materialize the matched members and return them with each dimension's new member count and total bytes."""
    matched = materialize(_match_members(events, stored))
    key_columns = (name for dimension in stored for name in dimension.natural_key)
    size_in_bytes = F.sum(
        F.octet_length(F.concat_ws("", *key_columns)) + _BYTES_PER_MEMBER
    )
    member_stats = matched.groupBy("dimension").agg(
        F.expr("count_if(stored_key IS NULL)"), size_in_bytes
    )
    return matched, {name: stats for name, *stats in member_stats.collect()}


def _match_members(
    events: DataFrame, stored: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Look up the ``stored_key`` of each member in the events. Large dimensions are prefiltered by natural key."""
    incoming, stored = extract_distinct_members(events, list(stored)), dict(stored)
    if large_dimensions := [
        dimension for dimension, df in stored.items() if is_large_history(df)
    ]:
        incoming = materialize(incoming)
        for dimension in large_dimensions:
            dimension_members = incoming.where(f"dimension = '{dimension.name}'")
            stored[dimension] = prefilter_by_batch(
                stored[dimension], dimension_members, dimension.natural_key
            )

    # Spark sorts structs slowly, so use a hash as the leading join key.
    key_columns_sql = ", ".join(
        name for dimension in stored for name in dimension.natural_key
    )
    key_exprs = [
        f"xxhash64({key_columns_sql}) AS member_hash",
        f"struct({key_columns_sql}) AS member",
    ]
    join_keys = ["member_hash", "member"]
    existing = stack(
        df.selectExpr(*spec.natural_key, f"{spec.primary_key} AS stored_key")
        for spec, df in stored.items()
    )
    return (
        incoming.selectExpr("*", *key_exprs)
        .join(existing.selectExpr(*key_exprs, "stored_key"), join_keys, "left")
        .drop(*join_keys)
    )


def _add_row_numbers(rows: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Sort the rows and add a 1-based row number, ``place``, using a single task if the row ``count`` is small."""
    if count > _MEMBERS_PER_TASK:
        return rank_all(rows, order).rows()
    return (
        rows.coalesce(1)
        .sortWithinPartitions(*order)
        .selectExpr("*", "monotonically_increasing_id() + 1 AS place")
    )


def merge_dimensions(
    warehouse: Warehouse,
    events: DataFrame,
    dimensions: Sequence[TableSpec] = DIMENSIONS,
) -> list[DimensionMembers]:
    """Insert new members from the enriched events into each dimension and return all referenced members."""
    tables = {dimension: warehouse.table(dimension) for dimension in dimensions}

    def read_table_state(table: Table) -> tuple[Snapshot, DataFrame, DataFrame]:
        snapshot = table.snapshot()
        df = table.read(snapshot)
        return (
            snapshot,
            df,
            df if snapshot.newest() == snapshot else table.read(snapshot.newest()),
        )

    table_states = run_concurrently(
        events.sparkSession,
        (partial(read_table_state, table) for table in tables.values()),
    )
    snapshots, stored, latest_rows = (
        dict(zip(tables, values)) for values in zip(*table_states)
    )

    def append_new_members(members: DimensionMembers) -> DimensionMembers:
        if not members.new_count:
            return members
        table = tables[members.dimension]
        base_snapshot = snapshots[members.dimension]
        table.append(members.new_rows, base_snapshot)
        return replace(members, new_rows=table.read_added_since(base_snapshot))

    resolved = resolve_members(events, stored, latest_rows)
    return run_concurrently(
        events.sparkSession,
        (partial(append_new_members, members) for members in resolved),
    )


def _get_accepted_events(tables: Tables, dimensions: Sequence[TableSpec]) -> DataFrame:
    events = tables[EVENTS.name].where("id IS NOT NULL")
    if DIM_DEVICE in dimensions:
        return with_derived_columns(events, read_rules(tables[AGENT_RULES.name]))
    return with_domains_and_times(events)


def _merge_into_copy(
    spark: SparkSession, data: str, target: str | None, dimension: TableSpec
) -> DataFrame:
    warehouse = Warehouse.copy_of(spark, data, target, [dimension])
    base_snapshot = warehouse.table(dimension).snapshot()
    merge_dimensions(
        warehouse, _get_accepted_events(Dataset(spark, data), [dimension]), [dimension]
    )
    other_columns = [
        name for name in dimension.columns if name not in dimension.natural_key
    ]
    return (
        warehouse.table(dimension)
        .read_marking_new(base_snapshot)
        .select(*dimension.natural_key, *other_columns, "is_new")
    )


def merge_dim_date(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Merge new event hours into a copy of the date dimension and return it."""
    return _merge_into_copy(spark, data, target, DIM_DATE)


def merge_dim_product(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Merge new products into a copy of the product dimension and return it."""
    return _merge_into_copy(spark, data, target, DIM_PRODUCT)


def merge_dim_store(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Merge new stores into a copy of the store dimension and return it."""
    return _merge_into_copy(spark, data, target, DIM_STORE)


def merge_dim_referrer(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Merge new referrer domains into a copy of the referrer dimension and return it."""
    return _merge_into_copy(spark, data, target, DIM_REFERRER)


def merge_dim_device(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Merge new (browser, OS, device type) combinations into a copy of the device dimension and return it."""
    return _merge_into_copy(spark, data, target, DIM_DEVICE)


def merge_dim_location(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Merge new IP addresses and their first-seen domains into a copy of the location dimension and return it."""
    return _merge_into_copy(spark, data, target, DIM_LOCATION)


def assign_surrogate_keys(spark: SparkSession, data: str) -> DataFrame:
    """Return the surrogate keys the next load would assign to new products, IP addresses and referrer domains."""
    tables = Dataset(spark, data)
    stored = {
        dimension: tables[dimension.name]
        for dimension in (DIM_PRODUCT, DIM_LOCATION, DIM_REFERRER)
    }
    return stack(
        members.new_rows.select(
            F.lit(members.dimension.name).alias("table_name"),
            F.col(members.dimension.natural_key[0]).alias("natural_key"),
            F.col(members.dimension.primary_key).alias("surrogate_key"),
        )
        for members in resolve_members(
            _get_accepted_events(tables, list(stored)), stored
        )
    )
