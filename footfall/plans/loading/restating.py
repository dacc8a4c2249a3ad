"""Jobs that restate existing facts: anonymizing old IP addresses and applying new user-agent rules.

Both insert dimension rows before any fact references them and replace each table in a single commit, so the star
schema's constraints always hold and an interrupted job can be rerun. Loads must be paused while these jobs run.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.agents import AgentRule
from footfall.functions.times import timestamp_ntz_literal
from footfall.operators.dedupe import dedupe_by_event_id
from footfall.operators.joins import LookupTable, exclude_existing_keys, join_lookups
from footfall.operators.ranking import rank_all
from footfall.plans.decoding.agents import with_agent_labels
from footfall.plans.loading.dimensions import merge_dimensions
from footfall.plans.reports.dashboard import REPORTS
from footfall.schemas import DIM_DEVICE, DIM_LOCATION, FACT
from footfall.scratch import materialize, scratch_scope
from footfall.session import run_concurrently
from footfall.sources.table import Table
from footfall.sources.warehouse import Tables, Warehouse

logger = logging.getLogger(__name__)

# A site is a location's attributes without the IP address. Using a struct makes comparisons null-safe.
_SITE_STRUCT = "struct(country_code, country_name, domain) AS site"


class RestatementError(RuntimeError):
    """Raised when a restatement would change report results. The existing tables remain in use."""


def anonymize_addresses(warehouse: Warehouse, loaded_before: datetime) -> None:
    """Null out the IP address of facts ingested before ``loaded_before`` and drop unreferenced locations.

    Each affected fact is remapped to a location with the same country and domain but no IP address, so reports do
    not change. This is validated before the facts are replaced. Files previously written by the warehouse are
    superseded but never deleted; a warning is logged for each table that has any. A shallow copy that only
    references its source's files has none.
    """
    fact_table = warehouse.table(FACT)
    location_table = warehouse.table(DIM_LOCATION)
    is_old = F.col("ingested_at") < timestamp_ntz_literal(loaded_before)
    with scratch_scope(warehouse.spark):
        star = warehouse.read()
        facts = star[FACT.name]
        key_mapping = _add_anonymous_locations(
            location_table, facts, facts.where(is_old)
        )
        anonymized = join_lookups(
            facts.where(is_old),
            LookupTable(key_mapping, ["location_key"]),
            spread_by=["view_id"],
        ).withColumns(
            {
                "location_key": F.coalesce("anonymous_key", "location_key"),
                "ip_address": F.expr("string(NULL)"),
            }
        )
        restated = anonymized.select(*FACT.columns).union(
            facts.where(~is_old.eqNullSafe(True))
        )
        used_locations = location_table.read().join(
            restated.select("location_key").distinct(), "location_key", "left_semi"
        )
        used_locations = materialize(used_locations)

        if not (
            key_mapping.isEmpty()
            and facts.where(is_old & F.isnotnull("ip_address")).isEmpty()
        ):
            _validate_reports_unchanged(
                star, {**star, FACT.name: restated, DIM_LOCATION.name: used_locations}
            )
            fact_table.replace(restated)
        if used_locations.count() < location_table.read().count():
            location_table.replace(used_locations)

    for table in (fact_table, location_table):
        if any(not path.endswith(".json") for path in table.unused_paths()):
            logger.warning(
                "%s has superseded folders; `footfall folders --unused` lists them",
                table.path,
            )


def _add_anonymous_locations(
    location_table: Table, facts: DataFrame, old_facts: DataFrame
) -> DataFrame:
    """Ensure each site referenced by ``old_facts`` has a location row with a null IP address.

    Return the mapping from ``location_key`` to ``anonymous_key``.
    """

    def read_anonymous_keys() -> DataFrame:
        anonymous_locations = location_table.read().where("ip_address IS NULL")
        return anonymous_locations.groupBy(F.expr(_SITE_STRUCT)).agg(
            F.min("location_key").alias("anonymous_key")
        )

    locations_with_ip = (
        location_table.read()
        .where("ip_address IS NOT NULL")
        .selectExpr("location_key", _SITE_STRUCT)
    )
    to_anonymize = materialize(
        locations_with_ip.join(
            old_facts.select("location_key").distinct(), "location_key", "left_semi"
        )
    )
    missing_sites = rank_all(
        exclude_existing_keys(
            to_anonymize.select("site").distinct(), read_anonymous_keys(), ["site"]
        ),
        ["site"],
    )
    if missing_sites.summaries:
        existing_keys = (
            location_table.read()
            .select("location_key")
            .union(facts.select("location_key"))
        )
        max_key = existing_keys.agg(F.max("location_key")).first()[0]
        new_locations = missing_sites.rows().selectExpr(
            f"place + {max_key} AS location_key", "site.*"
        )
        location_table.append(
            new_locations.withColumn("ip_address", F.expr("string(NULL)"))
        )
    return materialize(
        join_lookups(
            to_anonymize,
            LookupTable(read_anonymous_keys(), ["site"]),
            spread_by=["location_key"],
        ).drop("site")
    )


def _validate_reports_unchanged(before: Tables, after: Tables) -> None:
    """Raise ``RestatementError`` if any report differs between ``before`` and ``after``.

    No report has more rows than there are hours in a day, so both versions are safe to collect to the driver.
    """
    collect_tasks = (
        report.run(star).collect for star in (before, after) for report in REPORTS
    )
    results = run_concurrently(before[FACT.name].sparkSession, collect_tasks)
    if changed := [
        report.name
        for report, old, new in zip(REPORTS, results, results[len(REPORTS) :])
        if old != new
    ]:
        raise RestatementError(f"these reports would change: {', '.join(changed)}")


def relabel_devices(
    warehouse: Warehouse, events: DataFrame, rules: Iterable[AgentRule]
) -> DataFrame:
    """Update each fact's device by applying ``rules`` to its first event; return the changed ``view_id`` values.

    Facts without a matching event keep their device. The fact table is not rewritten if nothing changes.
    """
    fact_table = warehouse.table(FACT)
    facts = fact_table.read()
    user_agents = dedupe_by_event_id(events, "user_agent").withColumnRenamed(
        "id", "view_id"
    )
    user_agents = materialize(
        user_agents.join(
            facts.selectExpr("view_id", "device_key AS old_key"), "view_id"
        )
    )
    labelled = with_agent_labels(user_agents, rules, spread_by=["view_id"])

    (devices,) = merge_dimensions(warehouse, labelled, [DIM_DEVICE])
    changes = join_lookups(labelled, devices.keys, spread_by=["view_id"]).where(
        "NOT device_key <=> old_key"
    )
    changes = materialize(changes.selectExpr("view_id", "device_key AS new_key"))
    if not changes.isEmpty():
        restated = facts.join(changes, "view_id", "left").withColumn(
            "device_key", F.coalesce("new_key", "device_key")
        )
        fact_table.replace(restated.select(*FACT.columns))
    return changes.select("view_id")


def anonymize_old_addresses(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    cut: datetime = datetime(2025, 3, 3),
) -> DataFrame:
    """Anonymize IP addresses of facts loaded before ``cut`` in a warehouse copy; return fact counts per location."""
    warehouse = Warehouse.copy_of(spark, data, target)
    anonymize_addresses(warehouse, cut)
    star = warehouse.read()
    fact_counts = star[FACT.name].groupBy("location_key")
    fact_counts = fact_counts.agg(
        F.count("*").alias("facts"), F.count("ip_address").alias("facts_with_address")
    )
    columns = [
        "ip_address",
        "country_code",
        "country_name",
        "domain",
        *fact_counts.columns,
    ]
    return star[DIM_LOCATION.name].join(fact_counts, "location_key").select(*columns)
