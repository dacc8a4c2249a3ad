"""Unique, not-null and foreign key constraint checks for the star schema.

Parquet does not enforce constraints, so these jobs check each one. Violations are reported as rows with
``passed = false``; only ``validate_star`` raises an error.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.frames import create_literal_rows, stack
from footfall.schemas import DIMENSIONS, FACT, STAGED_FACTS, STAR_TABLES, TableSpec
from footfall.session import run_concurrently
from footfall.sources.warehouse import Dataset, Tables

_FOREIGN_KEYS = [dimension.primary_key for dimension in DIMENSIONS]


class ConstraintError(RuntimeError):
    """Raised when the star schema violates a constraint."""


def _aggregate_by_rule(
    counts: DataFrame, rule_cols: Sequence[str], rules: Iterable[Sequence[str]]
) -> DataFrame:
    """Sum the counts for each rule, identified by ``rule_cols``; rules with no rows get zero counts."""
    agg_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in counts.columns
        if name not in rule_cols
    ]
    return (
        stack([counts, create_literal_rows(counts.sparkSession, rule_cols, rules)])
        .groupBy(*rule_cols)
        .agg(*agg_exprs)
    )


def check_unique_constraints(
    tables: Tables, specs: Sequence[TableSpec] = STAR_TABLES
) -> DataFrame:
    """Return one uniqueness result per primary and natural key. As in SQL, rows with a null in the key are ignored.

    Key values are compared as strings so that all constraints share a single shuffle.
    """

    def select_key_values(rule: tuple[str, str], key: Sequence[str]) -> DataFrame:
        key_string = (
            F.col(key[0]).cast("string") if len(key) == 1 else F.to_json(F.struct(*key))
        )
        return (
            tables[rule[0]]
            .dropna(subset=list(key))
            .select(*map(F.lit, rule), key_string)
            .toDF(*rule_cols, "value")
        )

    rule_cols = ("table_name", "column_names")
    rules = {
        (spec.name, ",".join(key)): key
        for spec in specs
        for key in [(spec.primary_key,), spec.natural_key]
    }
    key_counts = (
        stack(select_key_values(rule, key) for rule, key in rules.items())
        .groupBy(*rule_cols, "value")
        .count()
    )
    counts = key_counts.selectExpr(
        *rule_cols,
        "count AS checked_rows",
        "int(count > 1) AS repeated_values",
        "count - 1 AS surplus_rows",
    )
    return _aggregate_by_rule(counts, rule_cols, rules).withColumn(
        "passed", F.col("surplus_rows") == 0
    )


def check_not_null_constraints(
    tables: Tables, specs: Sequence[TableSpec] = STAR_TABLES
) -> DataFrame:
    """Return one not-null result per column, scanning each table once."""

    def count_nulls(spec: TableSpec) -> DataFrame:
        stats_sql = ", ".join(
            f"struct('{name}' AS column_name, count(*) AS row_count, "
            f"count(*) - count(`{name}`) AS null_rows, {name in spec.required} AS required)"
            for name in spec.columns
        )
        return tables[spec.name].selectExpr(
            f"'{spec.name}' AS table_name", f"array({stats_sql}) AS columns"
        )

    counts = stack(map(count_nulls, specs)).select("table_name", F.inline("columns"))
    return counts.withColumn("passed", F.expr("NOT required OR null_rows = 0"))


def check_foreign_key_constraints(
    tables: Tables, specs: Sequence[TableSpec] = (FACT,)
) -> DataFrame:
    """Return one referential integrity result per foreign key, scanning each fact table once.

    Facts are pre-aggregated by key value, so each value is joined once regardless of skew.
    """
    rule_cols = ("table_name", "key_column")
    facts = stack(
        tables[spec.name].select(F.lit(spec.name).alias("table_name"), *_FOREIGN_KEYS)
        for spec in specs
    )
    dimension_keys = stack(
        tables[dimension.name].select(
            *as_key_value(dimension), F.lit(True).alias("known")
        )
        for dimension in DIMENSIONS
    )
    counts = (
        count_facts_per_key(facts, "table_name")
        .join(dimension_keys, ["key_column", "value"], "left")
        .withColumn("is_orphan", F.isnotnull("value") & F.isnull("known"))
        .selectExpr(
            *rule_cols,
            "if(value IS NULL, facts, 0) AS null_rows",
            "if(known, facts, 0) AS matched_rows",
            "if(is_orphan, facts, 0) AS orphan_rows",
            "int(is_orphan) AS orphan_keys",
        )
    )
    rules = [(spec.name, key) for spec in specs for key in _FOREIGN_KEYS]
    return _aggregate_by_rule(counts, rule_cols, rules).withColumn(
        "passed", F.col("orphan_rows") == 0
    )


def count_facts_per_key(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Count fact rows per foreign key ``(key_column, value)`` pair, also grouping by any ``group_cols``."""
    keys = facts.unpivot(list(group_cols), _FOREIGN_KEYS, "key_column", "value")
    return keys.groupBy(*group_cols, "key_column", "value").agg(
        F.count("*").alias("facts")
    )


def as_key_value(dimension: TableSpec) -> list[Column]:
    """Return a dimension's primary key as ``(key_column, value)`` columns, matching ``count_facts_per_key``."""
    return [
        F.lit(dimension.primary_key).alias("key_column"),
        F.col(dimension.primary_key).alias("value"),
    ]


def summarize_natural_key_usage(star: Tables) -> DataFrame:
    """Return each natural key as a string, with its row count (``copies``) and referencing fact count (``facts``).

    Surrogate keys and load timestamps are excluded, so two star schemas loaded from the same messages
    produce the same summary regardless of batch boundaries, interruptions or replays.
    """

    def select_natural_key(spec: TableSpec, *columns: Column) -> DataFrame:
        natural_key = F.concat_ws(
            "|", *(F.col(name).cast("string") for name in spec.natural_key)
        )
        return star[spec.name].select(
            F.lit(spec.name).alias("table_name"),
            natural_key.alias("natural_key"),
            *columns,
        )

    dimension_keys = stack(
        select_natural_key(dimension, *as_key_value(dimension))
        for dimension in DIMENSIONS
    )
    dimension_keys = dimension_keys.join(
        count_facts_per_key(star[FACT.name]), ["key_column", "value"], "left"
    )
    return (
        stack([dimension_keys, select_natural_key(FACT, F.lit(1).alias("facts"))])
        .groupBy("table_name", "natural_key")
        .agg(F.expr("count(*) AS copies"), F.expr("coalesce(sum(facts), 0) AS facts"))
    )


def validate_star(star: Tables) -> None:
    """Check all star schema constraints and raise ``ConstraintError`` listing any that are violated."""
    checks = [
        check_unique_constraints(star),
        check_not_null_constraints(star),
        check_foreign_key_constraints(star),
    ]
    failures = run_concurrently(
        checks[0].sparkSession, (check.where("NOT passed").collect for check in checks)
    )
    violations = [str(row.asDict()) for rows in failures for row in rows]
    if violations:
        raise ConstraintError("the star breaks these rules:\n" + "\n".join(violations))


def check_unique(spark: SparkSession, data: str) -> DataFrame:
    """Check the primary key and unique constraints of the star schema and staged facts."""
    return check_unique_constraints(Dataset(spark, data), (*STAR_TABLES, STAGED_FACTS))


def check_not_null(spark: SparkSession, data: str) -> DataFrame:
    """Count nulls in every column of the star schema and staged facts, flagging required columns."""
    return check_not_null_constraints(
        Dataset(spark, data), (*STAR_TABLES, STAGED_FACTS)
    )


def check_foreign_keys(spark: SparkSession, data: str) -> DataFrame:
    """Count stored and staged facts with orphaned foreign keys."""
    return check_foreign_key_constraints(Dataset(spark, data), (FACT, STAGED_FACTS))
