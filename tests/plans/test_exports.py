from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from footfall.plans.exports.compaction import (
    CompactionError,
    compact_facts,
    compact_warehouse,
    require_same_rows,
)
from footfall.plans.exports.plain_tables import publish_star
from footfall.schemas import DIM_STORE, FACT, STAR_TABLES
from footfall.sources.plain import publish
from footfall.sources.warehouse import Dataset, Warehouse
from tests.support import assert_same_rows, make_df, rows_of, table


def test_compaction_preserves_rows_and_enables_date_partition_pruning(
    spark, awkward, tmp_path
):
    warehouse = Warehouse.copy_of(spark, awkward, str(tmp_path))
    compact_warehouse(warehouse)

    for spec in STAR_TABLES:
        assert_same_rows(
            warehouse.read()[spec.name], Dataset(spark, awkward)[spec.name]
        )
        assert not any(
            folder.borrowed for folder in warehouse.table(spec).snapshot().folders
        )
    single_day_df = warehouse.read().star_between(date(2025, 3, 8), date(2025, 3, 8))[
        FACT.name
    ]
    ((file_path,),) = set(rows_of(single_day_df.selectExpr("input_file_name()")))
    assert "/event_date=2025-03-08/" in file_path

    compacted_snapshot = warehouse.table(FACT).snapshot()
    compact_facts(warehouse.table(FACT))
    assert warehouse.table(FACT).snapshot() == compacted_snapshot


def test_rewrite_that_modifies_rows_is_not_committed(spark, tmp_path):
    store_table = Warehouse(spark, tmp_path).table(DIM_STORE)
    store_table.append(table(spark, DIM_STORE, [{"store_key": 1, "store_id": "a "}]))

    def trim_store_ids(df):
        return df.selectExpr("store_key", "trim(store_id) AS store_id")

    with pytest.raises(CompactionError):
        store_table.rewrite(
            store_table.snapshot(), trim_store_ids, validate=require_same_rows
        )
    assert rows_of(store_table.read()) == [(1, "a ")]


def test_validation_detects_value_moved_between_columns(spark):
    with pytest.raises(CompactionError):
        require_same_rows(
            *(
                make_df(spark, "a string, b string", [row])
                for row in [("x", None), (None, "x")]
            )
        )


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_publish_overwrites_previous_output_even_with_empty_input(
    spark, awkward, empty, tmp_path
):
    for data_dir in (awkward, empty):
        publish_star(Dataset(spark, data_dir), str(tmp_path))
    tables = {
        table_dir.name: pq.read_table(list(table_dir.rglob("*.parquet")))
        for table_dir in tmp_path.iterdir()
    }
    assert tables.pop("report_total_events").to_pylist() == [{"total": 0}]
    assert [arrow_table.num_rows for arrow_table in tables.values()] == [0] * 13
    assert tables[FACT.name].column_names == list(FACT.columns)
