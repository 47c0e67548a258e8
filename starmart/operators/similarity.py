"""Exact set-similarity self-join (Jaccard) with prefix filtering.

Two sets with Jaccard similarity at least ``t`` must share a token among their first
``|s| - ceil(t * |s|) + 1`` tokens, when every set lists its tokens in one global order. Ordering
tokens from rarest to most common keeps those prefix groups small, so candidate pairs come only from
rare shared tokens instead of from all pairs of a block. Candidates are then verified exactly, so the
result has no false pairs and misses none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import stored


def char_ngrams(text: Column, n: int = 3) -> Column:
    """The distinct character n-grams of a string (empty when it is shorter than ``n``)."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(0)))
    grams = F.transform(F.filter(starts, lambda i: i >= 1), lambda i: F.substring(text, i, n))
    return F.array_distinct(F.when(F.length(text) >= n, grams).otherwise(F.array().cast("array<string>")))


def similar_pairs(items: DataFrame, key: str, block: str, tokens: str, threshold: float) -> DataFrame:
    """Pairs ``key_a < key_b`` in the same ``block`` whose token sets have Jaccard >= ``threshold``."""
    listed = items.filter(F.col(block).isNotNull()).select(key, block, F.explode(tokens).alias("__tok"))
    held_by = F.count(F.lit(1)).over(Window.partitionBy(block, "__tok"))
    by_rarity = F.array_sort(F.collect_set(F.struct("__df", "__tok")))
    ordered = (listed.withColumn("__df", held_by).groupBy(key, block).agg(by_rarity.alias("__t"))
               .select(key, block, F.col("__t.__tok").alias("__set")))
    ordered = stored(ordered, "token_sets")     # read for both sides of the join
    size = F.size("__set")
    # the small offset keeps ceil() from rounding t * |s| up when it is a whole number
    prefix_len = size - F.ceil(F.lit(threshold) * size - F.lit(1e-9)).cast("int") + 1
    prefixes = ordered.select(key, block, "__set",
                              F.explode(F.slice("__set", 1, prefix_len)).alias("__tok"))
    a = prefixes.select(F.col(key).alias("key_a"), F.col(block).alias("__blk"), "__tok", F.col("__set").alias("__sa"))
    b = prefixes.select(F.col(key).alias("key_b"), F.col(block).alias("__blk"), "__tok", F.col("__set").alias("__sb"))
    # Token sets take few stored bytes, which the planner would mistake for a side small enough to gather on the driver.
    cand = (a.join(b.hint("merge"), ["__blk", "__tok"]).filter(F.col("key_a") < F.col("key_b"))
            # size filter: |small| >= t * |large|
            .filter(F.least(F.size("__sa"), F.size("__sb")) >= F.lit(threshold) * F.greatest(F.size("__sa"), F.size("__sb")))
            .select("key_a", "key_b", "__sa", "__sb").dropDuplicates(["key_a", "key_b"]))
    inter = F.size(F.array_intersect("__sa", "__sb"))
    union = F.size("__sa") + F.size("__sb") - inter
    jac = inter / union
    return cand.select("key_a", "key_b", jac.alias("similarity")).filter(F.col("similarity") >= F.lit(threshold))
