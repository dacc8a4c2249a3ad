"""User agent classification. Cardinality is low, so rules run on distinct agents and the labels are joined back."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.agents import (
    UNKNOWN,
    DEFAULT_LABELS,
    AgentRule,
    first_matching_label,
    batch_rules,
)
from footfall.operators.joins import LookupTable, join_lookups
from footfall.scratch import materialize


def label_agents(agents_df: DataFrame, rules: Iterable[AgentRule]) -> DataFrame:
    """Add non-null ``browser``, ``os`` and ``device_type`` columns to rows with distinct ``user_agent`` values.

    Rules are applied in batches, one pass per batch, so query plan size is bounded for any number of rules.
    """
    labelled_df = agents_df.withColumns(
        {facet: F.when(F.isnull("user_agent"), UNKNOWN) for facet in DEFAULT_LABELS}
    )
    for batch_index, batch in enumerate(batch_rules(rules)):
        label_exprs = {
            facet: F.coalesce(facet, first_matching_label("user_agent", facet, batch))
            for facet in DEFAULT_LABELS
        }
        labelled_df = (
            materialize(labelled_df) if batch_index else labelled_df
        ).withColumns(label_exprs)
    return labelled_df.fillna(DEFAULT_LABELS)


def with_agent_labels(
    df: DataFrame, rules: Iterable[AgentRule], spread_by: Sequence[str]
) -> DataFrame:
    """Join each row to its ``user_agent`` labels, salting hot keys by the ``spread_by`` columns.

    The input is scanned twice; the first scan reads only ``user_agent``.
    """
    labels_df = materialize(
        label_agents(df.select("user_agent").dropna().distinct(), rules)
    )
    labelled_df = join_lookups(
        df, LookupTable(labels_df, ["user_agent"]), spread_by=spread_by
    )
    return labelled_df.fillna(UNKNOWN, list(DEFAULT_LABELS))
