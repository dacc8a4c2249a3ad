"""Shared pytest fixtures: the Spark session and test datasets."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from footfall.schemas import DIMENSIONS, FACT
from footfall.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import make_large_scale_session, run_sql, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST to expose results that depend on the session time zone."""
    folder = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={folder}/derby.log",
        "spark.driver.memory": "6g",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("footfall-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def large(spark: SparkSession) -> SparkSession:
    return make_large_scale_session(spark)


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> SparkSession:
    """Run a test twice: with the query plans for small tables and with those for large, skewed tables."""
    return spark if request.param == "small" else make_large_scale_session(spark)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward_but_sound(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables without orphaned fact rows, which would violate foreign key constraints."""
    folder = write_edge_case_tables(tmp_path_factory.mktemp("sound"))
    dimension_by_key = {
        dimension.primary_key: dimension.name for dimension in DIMENSIONS
    }
    has_valid_keys = " AND ".join(
        f"({key} IS NULL OR {key} IN (SELECT {key} FROM {name}))"
        for key, name in dimension_by_key.items()
    )
    pq.write_table(
        run_sql(f"SELECT * FROM {FACT.name} WHERE {has_valid_keys}", folder),
        f"{folder}/{FACT.name}.parquet",
    )
    return folder


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
