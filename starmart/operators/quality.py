"""Named data-quality rules (expectations) that count, never drop.

A rule is a SQL predicate. A row passes when the predicate is TRUE; FALSE and NULL both count as
failed. Counting uses ``count_if`` so a report is one aggregation pass with partial (map-side)
aggregation, and ``observe`` lets the same counts be gathered while a table is being written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def passes(predicate: str) -> Column:
    """TRUE only when the rule holds; a NULL verdict is a failure."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def rule_counts(df: DataFrame, table_name: str, rules: Mapping[str, str]) -> DataFrame:
    """One row per rule: ``table_name, rule, passed, failed`` in a single pass over ``df``."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, predicate in enumerate(rules.values()):
        aggs.append(F.count_if(passes(predicate)).alias(f"__p{i}"))
    counted = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("rule"), F.col(f"__p{i}").alias("passed"),
                     (F.col("__rows") - F.col(f"__p{i}")).alias("failed"))
            for i, name in enumerate(rules)]
    return (counted.select(F.explode(F.array(*rows)).alias("r"))
            .select(F.lit(table_name).alias("table_name"), F.col("r.rule").alias("rule"),
                    F.col("r.passed").cast("bigint").alias("passed"),
                    F.col("r.failed").cast("bigint").alias("failed")))


def observe_rules(df: DataFrame, name: str, rules: Mapping[str, str]) -> tuple[DataFrame, Observation]:
    """Attach rule counters to ``df``; they are filled in by whatever action writes the DataFrame."""
    observation = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(passes(p)).alias(rule) for rule, p in rules.items()]
    return df.observe(observation, *metrics), observation


def failures_by(df: DataFrame, table_name: str, rules: Mapping[str, str], by: str,
                keep_passing: bool = False) -> DataFrame:
    """Per rule and value of ``by``: failing rows and all rows (only groups with a failure unless
    ``keep_passing``)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, predicate in enumerate(rules.values()):
        aggs.append(F.count_if(~passes(predicate)).alias(f"__f{i}"))
    grouped = df.groupBy(by).agg(*aggs)
    rows = [F.struct(F.lit(name).alias("rule"), F.col(f"__f{i}").alias("failed"))
            for i, name in enumerate(rules)]
    exploded = grouped.select(by, "rows", F.explode(F.array(*rows)).alias("r"))
    if not keep_passing:
        exploded = exploded.filter(F.col("r.failed") > 0)
    return (exploded
            .select(F.lit(table_name).alias("table_name"), F.col("r.rule").alias("rule"), F.col(by),
                    F.col("r.failed").cast("bigint").alias("failed"), F.col("rows").cast("bigint").alias("rows")))


def failed_rules(rules: Mapping[str, str]) -> Column:
    """The names of the rules that a row fails, in alphabetical order."""
    return F.array_compact(F.array(*[F.when(~passes(rules[name]), F.lit(name)) for name in sorted(rules)]))
