"""The seven dashboard reports, run individually or published together as tables."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.frames import stack
from footfall.plans.reports.counting import count_views
from footfall.schemas import DIM_DATE, DIM_LOCATION, DIM_PRODUCT, FACT, to_ddl
from footfall.scratch import new_folder_path
from footfall.session import run_concurrently
from footfall.sources.plain import publish
from footfall.sources.warehouse import Dataset, Tables

# Default dashboard filter values.
DEFAULT_COUNTRY = "DE"
DEFAULT_PRODUCT = "103324"


@dataclass(frozen=True)
class ReportFilters:
    """User-selected filter values. Field names match the columns they filter on."""

    country_code: str = DEFAULT_COUNTRY
    product_id: str = DEFAULT_PRODUCT


@dataclass(frozen=True)
class Report:
    """View counts grouped by ``labels``, optionally filtered on the column named by ``chosen``.

    With a ``limit``, the report returns the top N rows by views, breaking ties by ascending label.
    Otherwise it returns all rows sorted by label.
    """

    name: str
    labels: tuple[str, ...] = ()
    limit: int | None = None
    chosen: str | None = None

    @property
    def counted_by(self) -> tuple[str, ...]:
        return self.labels if self.chosen is None else (self.chosen, *self.labels)

    def rank(self, counts: DataFrame, filters: ReportFilters) -> DataFrame:
        """Apply the report's filter, sort order and limit to view counts grouped by ``counted_by``."""
        if self.chosen is not None:
            counts = counts.where(
                F.col(self.chosen) == F.lit(getattr(filters, self.chosen))
            )
        counts = counts.select(*self.labels, "views")
        label_order = [F.asc_nulls_last(label) for label in self.labels]
        if self.limit is not None:
            return counts.orderBy(F.desc("views"), *label_order).limit(self.limit)
        return counts.orderBy(*label_order) if label_order else counts

    def run(self, star: Tables, filters: ReportFilters = ReportFilters()) -> DataFrame:
        """Run the report on the star schema, prefiltering facts by product key or locations by country if needed."""
        facts = star[FACT.name]
        if self.chosen == "product_id":
            product = star[DIM_PRODUCT.name].where(
                F.col("product_id") == F.lit(filters.product_id)
            )
            facts = facts.where(
                F.col("product_key") == product.select("product_key").scalar()
            )
        elif self.chosen == "country_code":
            locations = star[DIM_LOCATION.name].where(
                F.col("country_code") == F.lit(filters.country_code)
            )
            star = ChainMap({DIM_LOCATION.name: locations}, star)
        return self.rank(count_views(star, self.counted_by, facts), filters)


TOTAL_EVENTS = Report("total_events")
TOP_PRODUCTS = Report("top_products", ("product_id",), limit=10)
TOP_COUNTRIES = Report("top_countries", ("country_code",), limit=10)
TOP_REFERRERS = Report("top_referrers", ("referrer_domain",), limit=5)
STORES_BY_COUNTRY = Report(
    "stores_by_country", ("store_id",), limit=10, chosen="country_code"
)
HOURLY_VIEWS = Report("hourly_views", ("event_hour",), chosen="product_id")
BROWSER_OS = Report("browser_os", ("browser", "os"), limit=10)

REPORTS = (
    TOTAL_EVENTS,
    TOP_PRODUCTS,
    TOP_COUNTRIES,
    TOP_REFERRERS,
    STORES_BY_COUNTRY,
    HOURLY_VIEWS,
    BROWSER_OS,
)


class Dashboard:
    """A folder with one small, plain Parquet table per report, for use by a reporting tool."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def publish(self, build_report: Callable[[Report], DataFrame]) -> None:
        """Overwrite every report table."""

        def overwrite_report(report: Report) -> None:
            publish(build_report(report).coalesce(1), f"{self.folder}/{report.name}")

        run_concurrently(
            self.spark, (partial(overwrite_report, report) for report in REPORTS)
        )

    def rows_of(self, report: Report) -> DataFrame:
        columns = {
            **{label: FACT.columns.get(label, "string") for label in report.labels},
            "views": "bigint",
        }
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.folder}/{report.name}"
        )

    def read(self) -> DataFrame:
        """Union all published reports into one DataFrame with columns report, place, label, sublabel and views."""

        def normalize_report(report: Report) -> DataFrame:
            label_columns: list[Column] = [
                *map(F.col, report.labels),
                F.lit(None),
                F.lit(None),
            ]
            return self.rows_of(report).select(
                F.lit(report.name).alias("report"),
                label_columns[0].cast("string").alias("label"),
                label_columns[1].cast("string").alias("sublabel"),
                "views",
                (-F.col("views") if report.limit else label_columns[0])
                .cast("bigint")
                .alias("first_by"),
            )

        window = Window.partitionBy("report").orderBy(
            F.asc_nulls_last("first_by"), "label", "sublabel"
        )
        rank = F.row_number().over(window).alias("place")
        return stack(map(normalize_report, REPORTS)).select(
            "report", rank, "label", "sublabel", "views"
        )


def report_total_events(spark: SparkSession, data: str) -> DataFrame:
    """Return the total number of loaded events."""
    return TOTAL_EVENTS.run(Dataset(spark, data)).toDF("total")


def report_top_products(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 10 products by views."""
    return TOP_PRODUCTS.run(Dataset(spark, data))


def report_top_countries(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 10 countries by views, attributing each view to the first country seen for its IP address."""
    return TOP_COUNTRIES.run(Dataset(spark, data))


def report_top_referrers(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 5 referrer domains by views."""
    return TOP_REFERRERS.run(Dataset(spark, data))


def report_stores_by_country(
    spark: SparkSession, data: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the top 10 stores by views from the given country."""
    return STORES_BY_COUNTRY.run(
        Dataset(spark, data), ReportFilters(country_code=country)
    )


def report_hourly_views(
    spark: SparkSession, data: str, product: str = DEFAULT_PRODUCT
) -> DataFrame:
    """Return the given product's views by hour of day."""
    return HOURLY_VIEWS.run(Dataset(spark, data), ReportFilters(product_id=product))


def report_browser_os(spark: SparkSession, data: str) -> DataFrame:
    """Return the top 10 browser and operating system combinations by views."""
    return BROWSER_OS.run(Dataset(spark, data))


def dashboard_refresh(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    country: str = DEFAULT_COUNTRY,
    product: str = DEFAULT_PRODUCT,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute all seven reports, over all time or a range of event dates, and publish them as tables."""
    star = Dataset(spark, data).star_between(first_day, last_day)
    dashboard = Dashboard(spark, target or new_folder_path(spark, "dashboard"))
    dashboard.publish(lambda report: report.run(star, ReportFilters(country, product)))
    return dashboard.read()


def dashboard_for_latest_day(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    country: str = DEFAULT_COUNTRY,
    product: str = DEFAULT_PRODUCT,
    days_back: int = 1,
) -> DataFrame:
    """Publish all seven reports for the latest complete day, or for the current partial day if ``days_back=0``.

    The current day is the latest load date rather than the latest event date, because clock skew puts some events
    years in the future. If the target date has no traffic (e.g. after a backfill of old events), fall back to the
    most recent earlier date that does.
    """
    star, report_date = Dataset(spark, data), None
    if loaded_at := star.latest_load():
        target_date = loaded_at.date() - timedelta(days=days_back)
        hours = star[DIM_DATE.name].where(f"date_key <= {target_date:%Y%m%d}23")
        report_date = (
            hours.agg(F.max(F.make_date("year", "month", "day"))).first()[0]
            or target_date
        )
    return dashboard_refresh(
        spark,
        data,
        target,
        country,
        product,
        first_day=report_date,
        last_day=report_date,
    )
