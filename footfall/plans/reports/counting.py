"""Count facts by dimension attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import LookupTable
from footfall.schemas import FACT, SURROGATE_KEY_DIMENSIONS
from footfall.sources.warehouse import Tables


def count_views(
    star: Tables, group_cols: Sequence[str], facts: DataFrame | None = None
) -> DataFrame:
    """Count ``views`` grouped by ``group_cols``.

    Columns can come from ``facts`` (the full fact table by default) or from a dimension. Facts with no
    value for a requested dimension column are dropped. Spark broadcasts small dimensions. If any is too
    large to broadcast, facts are pre-aggregated by join key, so a popular product or address is joined
    once rather than once per view.
    """
    facts = star[FACT.name] if facts is None else facts
    fact_cols = [name for name in group_cols if name in facts.columns]
    lookups = []
    for dimension in SURROGATE_KEY_DIMENSIONS:
        dimension_cols = [
            name
            for name in group_cols
            if name in dimension.columns and name not in fact_cols
        ]
        if dimension_cols:
            key = dimension.primary_key
            lookups.append(
                LookupTable(
                    star[dimension.name].select(key, *dimension_cols).dropna(), [key]
                )
            )

    counts = facts.withColumn("views", F.lit(1))
    if not all(lookup.fits_broadcast() for lookup in lookups):
        counts = _sum_views(
            counts, [*fact_cols, *(key for lookup in lookups for key in lookup.keys)]
        )
    for lookup in lookups:
        counts = counts.join(lookup.table, list(lookup.keys))
    return _sum_views(counts, group_cols)


def _sum_views(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return counts.groupBy(*group_cols).agg(
        F.coalesce(F.sum("views"), F.lit(0)).alias("views")
    )


def get_dated_facts(star: Tables) -> DataFrame:
    """Return facts with a non-null event timestamp, adding an ``event_date`` column."""
    return (
        star[FACT.name]
        .where("event_ts IS NOT NULL")
        .withColumn("event_date", F.to_date("event_ts"))
    )
