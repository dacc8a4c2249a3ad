"""Directories of named tables: a writable warehouse for loads and a read-only dataset for jobs."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.schemas import DIMENSIONS, FACT, STAR_TABLES, TABLES, TableSpec, to_ddl
from footfall.scratch import new_folder_path
from footfall.sources.files import HadoopPath
from footfall.sources.summaries import IncrementalAggregate
from footfall.sources.table import Folder, Table

Tables = Mapping[str, DataFrame]


class Dataset(Mapping[str, DataFrame]):
    """Read-only mapping of a folder's table names to DataFrames with their declared schemas.

    The folder is either a warehouse or contains one ``NAME.parquet`` per table, so every job supports
    both layouts. Each table is pinned to a snapshot on first access, except a warehouse's fact table,
    which is pinned on construction.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}
        # Loads commit dimensions before facts, so pinning the fact snapshot first preserves referential integrity.
        self._facts = Table(spark, f"{self._folder}/{FACT.name}")
        self._fact_snapshot = self._facts.snapshot()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(TABLES[name])
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return (
            name
            for name in TABLES
            if self._table(name).exists() or self._plain(name).exists()
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def sql(self, statement: str, /, **params: object) -> DataFrame:
        """Run Spark SQL with the tables registered as temporary views, binding ``params`` to ``:name`` markers."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)
        return self._spark.sql(statement, args=params)

    def star_between(self, start_date: date | None, end_date: date | None) -> Tables:
        """Return the star schema with facts filtered to an inclusive event date range. None means unbounded."""
        if start_date is None and end_date is None:
            return self
        bounds = [
            F.lit(day.isoformat()).cast("date")
            for day in (start_date or date.min, end_date or date.max)
        ]
        facts = self[FACT.name]
        if self._fact_snapshot.version:
            facts = self._facts.read(
                self._fact_snapshot, prune=F.col("event_date").between(*bounds)
            )
        facts = facts.where(F.to_date("event_ts").between(*bounds))
        return {FACT.name: facts, **{spec.name: self[spec.name] for spec in DIMENSIONS}}

    def latest_load(self) -> datetime | None:
        """Return the latest fact ingestion time. In a warehouse, the scan stops at the newest non-empty folder."""
        if not self._fact_snapshot.version:
            return self[FACT.name].agg(F.max("ingested_at")).first()[0]
        remaining = self._fact_snapshot
        while (latest := remaining.newest()).folders:
            if (
                loaded_at := self._facts.read(latest)
                .agg(F.max("ingested_at"))
                .first()[0]
            ):
                return loaded_at
            remaining = remaining.only(lambda folder: folder not in latest.folders)
        return None

    def count_facts_into(
        self,
        aggregate: IncrementalAggregate,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Refresh an aggregate over the fact table.

        Plain Parquet has no change tracking, so the aggregate is fully recomputed when the fact row count changes.
        """
        if self._fact_snapshot.version:
            aggregate.catch_up(self._facts, aggregate_fn)
        elif (
            synthetic_revision := self[FACT.name].count() + 1
        ) != aggregate.table.snapshot().source_revision:
            aggregate.table.replace(
                aggregate_fn(self[FACT.name]), source_revision=synthetic_revision
            )

    def folders_of(self, name: str) -> list[Folder]:
        """Return the table's data folders with absolute paths."""
        table = self._table(name)
        if not table.exists():
            if not self._plain(name).exists():
                raise FileNotFoundError(f"no table {name} in {self._folder}")
            return [Folder(self._plain(name).absolute())]
        return [
            dataclasses.replace(
                folder, path=HadoopPath(self._spark, table.path_of(folder)).absolute()
            )
            for folder in table.snapshot().folders
        ]

    def _open(self, spec: TableSpec) -> DataFrame:
        table = self._table(spec.name)
        snapshot = self._fact_snapshot if spec is FACT else table.snapshot()
        if snapshot.version:
            return table.read(snapshot)
        return self._spark.read.schema(to_ddl(spec.columns)).parquet(
            f"{self._folder}/{spec.name}.parquet"
        )

    def _table(self, name: str) -> Table:
        return Table(self._spark, f"{self._folder}/{name}")

    def _plain(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._folder}/{name}.parquet")


class Warehouse:
    """A folder of tables that jobs write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the warehouse at ``root``. Requires a fact table, so a mistyped path cannot create an empty warehouse."""
        if not Table(spark, f"{root}/{FACT.name}").exists():
            raise FileNotFoundError(f"no warehouse at {root}")
        return cls(spark, root)

    @classmethod
    def copy_of(
        cls,
        spark: SparkSession,
        folder: str,
        target: str | None = None,
        tables: Iterable[TableSpec] = STAR_TABLES,
    ) -> Warehouse:
        """Shallow-clone the given tables from ``folder`` into a warehouse. The source is never modified.

        The clone references the existing files instead of copying them, so its cost is independent of data
        size. Compaction removes the dependency on the source. Tables that already exist in ``target`` are kept.
        """
        warehouse = cls(spark, target or new_folder_path(spark, "warehouse"))
        source = Dataset(spark, folder)
        for spec in tables:
            table = Table(spark, f"{warehouse.root}/{spec.name}")
            table.create(spec.columns, source.folders_of(spec.name))
            warehouse._tables[spec.name] = table
        return warehouse

    def table(self, spec: TableSpec) -> Table:
        """Return the table, creating an empty one with the declared schema if it does not exist."""
        if spec.name not in self._tables:
            table = Table(self.spark, f"{self.root}/{spec.name}")
            table.create(spec.columns)
            self._tables[spec.name] = table
        return self._tables[spec.name]

    def read(self) -> Dataset:
        """Return a read-only view of the current tables."""
        return Dataset(self.spark, self.root)
