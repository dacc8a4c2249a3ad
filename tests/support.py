"""Shared test helpers for writing small Parquet tables, running DuckDB queries and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from footfall.operators.skew import MIN_ROWS_SETTING
from footfall.schemas import (
    AGENT_RULES,
    EVENTS,
    MESSAGES,
    STAGED_FACTS,
    STAR_TABLES,
    TableSpec,
    to_ddl,
)

INPUT_TABLES = (*STAR_TABLES, MESSAGES, EVENTS, STAGED_FACTS, AGENT_RULES)
START = datetime(2025, 3, 20)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<map<string,string>>": pa.list_(pa.map_(pa.string(), pa.string())),
}


def make_large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session that simulates large tables by disabling auto-broadcast and lowering the skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_ROWS_SETTING, "10")
    return session


def sample_folder(scale_factor: str) -> str:
    """The folder of sample tables at that scale. Without ``TEST_DATA_DIR`` the test that asks is skipped."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def to_arrow(columns: Mapping[str, str], rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id string, n bigint"``."""
    columns = dict(column_def.split(" ") for column_def in schema.split(", "))
    return spark.createDataFrame(
        to_arrow(columns, [dict(zip(columns, row)) for row in rows]), schema
    )


def table(spark: SparkSession, spec: TableSpec, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of ``spec``, filling omitted columns with null."""
    return spark.createDataFrame(to_arrow(spec.columns, rows), to_ddl(spec.columns))


def write_tables(data_dir: Path, **rows: Sequence[Mapping]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for spec in INPUT_TABLES:
        write_rows(data_dir / f"{spec.name}.parquet", spec, rows.pop(spec.name, []))
    assert not rows, f"unknown tables {list(rows)}"
    return str(data_dir)


def write_rows(path: Path, spec: TableSpec, rows: Sequence[Mapping]) -> str:
    """Write one Parquet file with the schema of ``spec``. The write is atomic, as streaming file sources require."""
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f".{path.name}")
    pq.write_table(to_arrow(spec.columns, rows), staging_path)
    return str(staging_path.rename(path))


def evaluate(
    spark: SparkSession, dtype: str, values: Sequence[object], expr: Column
) -> list:
    """Evaluate ``expr`` on a ``value`` column holding ``values`` and return the results in input order."""
    df = make_df(
        spark, f"position int, value {dtype}", list(enumerate(values))
    ).repartition(2)
    return [
        result for _, result in rows_of(df.select("position", expr.alias("result")))
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_row(offset: int, **columns: object) -> dict:
    """Build a row whose ``msg_time`` is ``offset`` seconds after ``START``. ``columns`` can override the defaults."""
    return {
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_time": START + timedelta(seconds=offset),
        **columns,
    }


def make_message(offset: int, **fields: object) -> dict:
    return make_row(offset, value=json.dumps(fields).encode())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": "2"}) as connection:
        for spec in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS SELECT * FROM '{data_dir}/{spec.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted by their non-float values."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(
        rows,
        key=lambda row: [
            _sort_key(value) for value in row if not isinstance(value, float)
        ],
    )


def _sort_key(value: object) -> tuple:
    return value is not None, repr(value) if isinstance(value, list | dict) else value


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert list(actual.schema.names) == list(expected.schema.names)
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"first difference: got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)
