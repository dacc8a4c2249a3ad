"""DuckDB reference query for the reconciliation report of a successful database export."""

from footfall.schemas import STAR_TABLES

EXPORT_STAR_TO_DATABASE_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, count(*) AS database_rows,
               0::BIGINT AS added_by_retry, 0::BIGINT AS differing_rows
        FROM {spec.name}""" for spec in STAR_TABLES
)
