"""Approximate summaries with fixed memory: distinct counts, quantiles, heavy hitters, samples.

* Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): a few kilobytes per
  group whatever the group's size, exact while the sketch is still in its small coupon mode, and
  mergeable, so partial sketches combine map-side before the shuffle.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna style summary); the value returned is an
  actual input value whose rank error is at most ``n / accuracy``.
* Heavy hitters use a Misra-Gries summary of ``k`` counters per partition, built from Arrow batches;
  summaries are added up across partitions. Every estimate undercounts by at most ``n / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.udf import ship_by_value

ship_by_value(__name__)


def approx_distinct(c: Column | str, lg_config_k: int = 14) -> Column:
    """Estimated distinct count of a column (relative standard error about 0.8% at ``lg_config_k=14``)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def approx_quantiles(df: DataFrame, group: str, value: str, probabilities: tuple, accuracy: int = 10_000) -> DataFrame:
    """One row per group and probability: ``group, q, value``."""
    summary = df.groupBy(group).agg(F.percentile_approx(value, list(probabilities), accuracy).alias("__v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("q"), F.col("__v").alias("value"))
    return summary.select(group, F.explode(pairs).alias("__p")).select(group, "__p.q", "__p.value")


def _misra_gries(batches: Iterator[pd.DataFrame], column: str, k: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="int64")
    rows = 0
    for batch in batches:
        rows += len(batch)
        counts = batch[column].dropna().value_counts()
        counters = counters.add(counts, fill_value=0).astype("int64")
        if len(counters) > k:
            # decrement every counter by the (k+1)-th largest and drop those at or below zero
            cut = counters.nlargest(k + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    out = pd.DataFrame({"item": counters.index.astype(str), "estimate": counters.values.astype("int64"),
                        "rows": 0})
    yield pd.concat([out, pd.DataFrame({"item": [None], "estimate": [0], "rows": [rows]})], ignore_index=True)


def heavy_hitters(df: DataFrame, column: str, support: float, k: int = 1000) -> DataFrame:
    """Values holding at least ``support`` of all rows, with estimated counts, in one pass.

    Every value at or above the threshold is returned; a value is returned only when its estimate,
    which undercounts by at most ``n / (k + 1)``, reaches ``support * n - n / (k + 1)``.
    """
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        lambda it: _misra_gries(it, column, k), "item string, estimate long, rows long")
    merged = summaries.groupBy("item").agg(F.sum("estimate").alias("estimate"), F.sum("rows").alias("rows"))
    n = merged.filter(F.col("item").isNull()).agg(F.sum("rows")).scalar()
    slack = n / F.lit(k + 1)
    return (merged.filter(F.col("item").isNotNull() & (F.col("estimate") >= n * F.lit(support) - slack))
            .select(F.col("item").alias(column), F.col("estimate").alias("lines")))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``; same seed and partitions, same sample."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_stored_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of Parquet files independently with probability ``fraction``; same seed and files, same sample.

    A row is chosen by a hash of its file's name and its place there, so the sample does not depend on how the files are
    split among tasks.
    """
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), 11) / float(1 << 53)
    return df.filter(chance < fraction)
