"""DuckDB reference queries for the expected results of the streaming star schema load."""

from footfall.plans.loading.star_sql import star_load_ctes
from footfall.plans.reports.dashboard_sql import union_reports_sql
from footfall.schemas import STAR_TABLES

STREAM_STAR_LOAD_SQL = f"WITH {star_load_ctes()} SELECT * FROM labelled_facts"
STREAM_LIVE_DASHBOARD_SQL = f"WITH {star_load_ctes()} {union_reports_sql('merged_')}"

STREAM_STAR_TO_DATABASE_SQL = f"WITH {star_load_ctes()} " + " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, count(*) AS database_rows, 0::BIGINT AS differing_rows
        FROM merged_{spec.name}"""
    for spec in STAR_TABLES
)
