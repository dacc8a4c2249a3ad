"""Read star schema tables from a database using standard SQL and Spark's JDBC source."""

from __future__ import annotations

import math
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from footfall.schemas import TableSpec

# Maps each connection property to its environment variable. There are no defaults.
_CREDENTIAL_ENV_VARS = {
    "user": "FOOTFALL_DATABASE_USER",
    "password": "FOOTFALL_DATABASE_PASSWORD",
}

# Read timestamps as TIMESTAMP_NTZ. Disable predicate pushdown because some databases ignore case or trailing spaces.
_READ_OPTIONS = {
    "preferTimestampNTZ": "true",
    "pushDownPredicate": "false",
    "fetchsize": "10000",
}


@dataclass(frozen=True)
class JdbcSource:
    """A database source identified by a ``jdbc:`` URL. The JDBC driver JAR must be on Spark's classpath."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    min_rows_per_task: int = 10_000

    @classmethod
    def from_url(cls, url: str) -> JdbcSource:
        """Create a source with credentials from the ``FOOTFALL_DATABASE_*`` environment variables, if set."""
        return cls(
            url,
            {
                name: os.environ[env_var]
                for name, env_var in _CREDENTIAL_ENV_VARS.items()
                if env_var in os.environ
            },
        )

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read a table in parallel, partitioned by primary key range, and cast columns to their declared types."""
        df = self._scan(spark, spec.name, self._key_ranges(spark, spec))
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in spec.columns.items()
            )
        )

    def _key_ranges(self, spark: SparkSession, spec: TableSpec) -> list[str]:
        """Build predicates for evenly sized partitions. Spark's fixed stride is unsuited to string or sparse keys."""
        key = spec.primary_key
        row_count = self._value(spark, f"SELECT count(*) AS row_count FROM {spec.name}")
        num_tasks = min(
            self.max_connections, math.ceil(row_count / self.min_rows_per_task)
        )
        bound_sql = f"SELECT {key} FROM {spec.name} ORDER BY {key} OFFSET {{}} ROWS FETCH FIRST 1 ROWS ONLY"
        bounds = [
            _to_sql_literal(
                self._value(spark, bound_sql.format(row_count * i // num_tasks))
            )
            for i in range(1, num_tasks)
        ]
        lower_predicates = ["1 = 1", *(f"{key} >= {bound}" for bound in bounds)]
        upper_predicates = [*(f"{key} < {bound}" for bound in bounds), "1 = 1"]
        return [
            f"{lower} AND {upper}"
            for lower, upper in zip(lower_predicates, upper_predicates)
        ]

    def _value(self, spark: SparkSession, query: str) -> int | str:
        return self._scan(spark, f"({query}) AS answer").first()[0]

    def _scan(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        return spark.read.jdbc(
            self.url,
            table,
            predicates=predicates,
            properties={**_READ_OPTIONS, **self.properties},
        )


def _to_sql_literal(key: int | str) -> str:
    return "'{}'".format(key.replace("'", "''")) if isinstance(key, str) else str(key)
