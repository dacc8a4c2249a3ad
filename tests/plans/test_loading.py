import pytest

from footfall.functions.agents import AgentRule
from footfall.plans.loading import dimensions
from footfall.plans.loading.dimensions import merge_dim_location
from footfall.plans.quality.audits import check_derived_columns
from footfall.plans.quality.constraints import ConstraintError, validate_star
from footfall.sources.warehouse import Dataset
from tests.support import (
    assert_same_rows,
    make_row,
    make_message,
    rows_of,
    table,
    write_tables,
)

RULES = [AgentRule("browser", "Fox", "Firefox")]

FIRST_BATCH = [
    make_message(
        1,
        id="a",
        ip="1.1",
        product_id="p2",
        current_url="https://shop.de/",
        local_time="2025-03-30 02:30:00",
    ),
    make_message(
        2,
        id="a",
        ip="1.1",
        product_id="p1",
        current_url="https://shop.fr/",
        user_agent="Fox",
    ),
    make_message(
        3,
        id="b",
        ip="1.1",
        store_id="",
        current_url="https://shop.it/",
        referrer_url="https://www.find.test/q",
    ),
    # Intentionally invalid: a truncated payload and a message with no id.
    make_row(4, value=b'{"id":"c","product_id":"never'),
    make_message(5, product_id="never"),
]
# Both messages arrived before the first batch but are loaded after it.
LATE_BATCH = [
    make_message(-2, id="a", product_id="p0"),
    make_message(-1, id="A", ip="1.1", product_id="p1", current_url="https://shop.es/"),
]


def test_distributed_sort_assigns_same_surrogate_keys_as_single_task(
    spark, awkward, monkeypatch
):
    single_task_rows = rows_of(dimensions.assign_surrogate_keys(spark, awkward))
    monkeypatch.setattr(dimensions, "_MEMBERS_PER_TASK", 1)
    assert rows_of(dimensions.assign_surrogate_keys(spark, awkward)) == single_task_rows


def test_dimension_merge_is_idempotent(spark, awkward, tmp_path):
    first_df, second_df = (
        merge_dim_location(spark, awkward, str(tmp_path)) for _ in range(2)
    )
    assert second_df.where("is_new").isEmpty()
    assert_same_rows(first_df.drop("is_new"), second_df.drop("is_new"))


def test_validation_reports_all_constraint_violations(spark, tmp_path):
    products = [{"product_key": key, "product_id": "same"} for key in (1, 2)]
    data_dir = write_tables(
        tmp_path,
        dim_product=products,
        fact_product_view=[{"view_id": "a", "store_key": 9}],
    )
    with pytest.raises(ConstraintError) as exc_info:
        validate_star(Dataset(spark, data_dir))
    duplicate_error, null_error, foreign_key_error = str(exc_info.value).splitlines()[
        1:
    ]
    assert (
        "product_id" in duplicate_error
        and "ingested_at" in null_error
        and "store_key" in foreign_key_error
    )
