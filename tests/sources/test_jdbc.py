"""Test the JDBC source against an embedded in-memory Derby database (bundled with Spark)."""

import uuid
from datetime import datetime

from footfall.schemas import DIM_PRODUCT, FACT
from footfall.sources.jdbc import JdbcSource
from tests.support import assert_same_rows, rows_of, table


def create_derby_table(spec, df):
    """Write ``df`` to a new Derby database and return a ``JdbcSource`` for it.

    Column names are uppercased because Derby converts unquoted identifiers to upper case.
    """
    url = f"jdbc:derby:memory:star{uuid.uuid4().hex};create=true"
    varchar_ddl = ", ".join(
        f"{name.upper()} VARCHAR(200)"
        for name, dtype in spec.columns.items()
        if dtype == "string"
    )
    renamed_df = df.toDF(*map(str.upper, df.columns)).coalesce(1)
    renamed_df.write.option("createTableColumnTypes", varchar_ddl).jdbc(url, spec.name)
    return JdbcSource(url, max_connections=3, min_rows_per_task=1)


def test_partitioned_read_on_string_key_returns_each_row_once(spark):
    defaults = {name: "é" for name, dtype in FACT.columns.items() if dtype == "string"}
    ingested_at = datetime(2025, 3, 20, 2, 30, 0, 120_000)
    ids = ["", "a", "it's", "it''s", "z'", "zz"]
    facts_df = table(
        spark,
        FACT,
        [
            {
                **defaults,
                "view_id": key,
                "product_key": 2**33,
                "ingested_at": ingested_at,
            }
            for key in ids
        ],
    )

    actual_df = create_derby_table(FACT, facts_df).read(spark, FACT)
    assert_same_rows(actual_df, facts_df)
    assert rows_of(actual_df.selectExpr("spark_partition_id()")) == [
        (0,),
        (0,),
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_string_filters_match_exactly_when_database_ignores_trailing_spaces(spark):
    rows = [
        {"product_key": key, "product_id": value}
        for key, value in [(-1, "7"), (2**33, "7 ")]
    ]
    products_df = create_derby_table(DIM_PRODUCT, table(spark, DIM_PRODUCT, rows)).read(
        spark, DIM_PRODUCT
    )
    assert rows_of(products_df.where("product_id = '7'")) == [(-1, "7")]


def test_credentials_are_read_from_environment_and_hidden_from_repr(monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv("FOOTFALL_DATABASE_USER", "reader")
    monkeypatch.setenv("FOOTFALL_DATABASE_PASSWORD", "made-up-secret")
    source = JdbcSource.from_url("jdbc:postgresql://database.test/shop")
    assert source.properties == {"user": "reader", "password": "made-up-secret"}
    assert "made-up-secret" not in repr(source)
