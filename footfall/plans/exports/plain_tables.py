"""Publish the star schema and its reports as plain Parquet tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.frames import create_literal_rows, stack, repartition_small_scan
from footfall.plans.loading.star import loader_for_copy
from footfall.plans.quality.constraints import as_key_value, count_facts_per_key
from footfall.plans.reports.dashboard import (
    DEFAULT_COUNTRY,
    DEFAULT_PRODUCT,
    REPORTS,
    TOTAL_EVENTS,
    ReportFilters,
)
from footfall.schemas import DIMENSIONS, FACT, MESSAGES, STAR_TABLES
from footfall.scratch import materialize, new_folder_path
from footfall.session import run_concurrently
from footfall.sources.plain import publish
from footfall.sources.warehouse import Dataset, Tables


def publish_star(
    star: Tables, output_dir: str, filters: ReportFilters = ReportFilters()
) -> Tables:
    """Publish the seven star schema tables and seven reports to one subfolder each, and return them by name.

    Reports are computed from the published tables, so all outputs are consistent even during a concurrent load.
    """

    def publish_all(tables: Tables) -> Tables:
        write_tasks = (
            partial(publish, df, f"{output_dir}/{name}") for name, df in tables.items()
        )
        return dict(
            zip(tables, run_concurrently(star[FACT.name].sparkSession, write_tasks))
        )

    published = publish_all({spec.name: star[spec.name] for spec in STAR_TABLES})
    reports = {report: report.run(published, filters) for report in REPORTS}
    reports[TOTAL_EVENTS] = reports[TOTAL_EVENTS].toDF("total")
    return {
        **published,
        **publish_all({f"report_{report.name}": df for report, df in reports.items()}),
    }


def compute_control_totals(published: Tables) -> DataFrame:
    """Return each published table's ``row_count`` and the number of ``views`` it accounts for."""

    def tag_table_rows(name: str) -> DataFrame:
        return published[name].withColumns(
            {"table_name": F.lit(name), "is_row": F.lit(True)}
        )

    members = stack(
        tag_table_rows(spec.name).select("table_name", "is_row", *as_key_value(spec))
        for spec in DIMENSIONS
    )
    tagged_dfs = [
        tag_table_rows(FACT.name).withColumn("views", F.lit(1)),
        members.join(
            count_facts_per_key(published[FACT.name]), ["key_column", "value"], "left"
        ),
        *(tag_table_rows(f"report_{report.name}") for report in REPORTS),
    ]
    column_renames = dict.fromkeys(["facts", "total"], "views")
    combined = stack(
        df.withColumnsRenamed(column_renames).select("table_name", "is_row", "views")
        for df in tagged_dfs
    )
    return (
        stack(
            [
                combined,
                create_literal_rows(
                    combined.sparkSession,
                    ["table_name"],
                    [[name] for name in published],
                ),
            ]
        )
        .groupBy("table_name")
        .agg(
            F.expr("count(is_row) AS row_count"),
            F.expr("coalesce(sum(views), 0) AS views"),
        )
    )


def publish_plain_tables(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    country: str = DEFAULT_COUNTRY,
    product: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """Publish a star schema copy and its reports before and after loading raw messages; return control totals."""
    loader = loader_for_copy(spark, data)
    output_dir = target or new_folder_path(spark, "published")

    def publish_and_summarize(publication_no: int) -> DataFrame:
        published = publish_star(
            loader.warehouse.read(), output_dir, ReportFilters(country, product)
        )
        return materialize(
            compute_control_totals(published).select(
                F.lit(publication_no).alias("publication"), "*"
            )
        )

    totals_before = publish_and_summarize(1)
    loader.load_messages(repartition_small_scan(Dataset(spark, data)[MESSAGES.name]))
    return totals_before.union(publish_and_summarize(2))
