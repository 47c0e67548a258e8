"""Writing a table while counting its quality rules, and turning the counts into a report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.quality import observe_rules

COUNT_SCHEMA = "table_name string, rule string, passed bigint, failed bigint"


def write_observed(df: DataFrame, path: str, table: str, rules: Mapping[str, str],
                   mode: str = "overwrite") -> list[tuple]:
    """Write ``df`` as Parquet and return ``(table, rule, passed, failed)`` counted during the write."""
    observed, observation = observe_rules(df, table, rules)
    observed.write.mode(mode).parquet(path)
    metrics = observation.get
    rows = int(metrics["rows"])
    return [(table, rule, int(metrics[rule]), rows - int(metrics[rule])) for rule in rules]


def counts_frame(spark: SparkSession, results: list[tuple]) -> DataFrame:
    """The gathered rule counts (one small row per table and rule) as a DataFrame."""
    return spark.createDataFrame(results, COUNT_SCHEMA)
