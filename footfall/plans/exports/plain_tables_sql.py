"""DuckDB reference query for the control totals published before and after a load."""

from footfall.plans.loading.star_sql import star_load_ctes
from footfall.plans.reports.dashboard import REPORTS
from footfall.plans.reports.dashboard_sql import union_reports_sql
from footfall.schemas import STAR_TABLES


def _control_totals_sql(publication_no: int, prefix: str) -> str:
    table_totals_sql = " UNION ALL ".join(
        f"""SELECT {publication_no} AS publication, '{spec.name}' AS table_name, count(*) AS row_count,
                   (SELECT count(*) FROM {prefix}fact_product_view
                    WHERE {spec.primary_key} IN (SELECT {spec.primary_key} FROM {prefix}{spec.name})) AS views
            FROM {prefix}{spec.name}"""
        for spec in STAR_TABLES
    )
    return f"""{table_totals_sql} UNION ALL
        SELECT {publication_no}, 'report_' || report, count(place), coalesce(sum(views), 0)::BIGINT
        FROM (SELECT unnest({[report.name for report in REPORTS]}) AS report)
        LEFT JOIN ({union_reports_sql(prefix)}) USING (report) GROUP BY report"""


PUBLISH_PLAIN_TABLES_SQL = f"WITH {star_load_ctes()} {_control_totals_sql(1, '')} UNION ALL {_control_totals_sql(2, 'merged_')}"
