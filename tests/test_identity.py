"""Connected components and the similarity join, checked against brute force on built rows."""

import itertools
import random

from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.operators.similarity import char_ngrams, similar_pairs
from starmart.session import ensure_checkpoint_dir, list_dir


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_on_long_chain_and_star(spark):
    # a chain of 40 nodes (worst case for plain label propagation), a star, and a lone pair
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    edges += [("hub", f"s{i}") for i in range(25)]
    edges += [("x", "y"), ("y", "x"), ("x", "x")]
    rng = random.Random(7)
    rng.shuffle(edges)
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_components_leave_only_the_table_that_their_result_reads(spark):
    folder = f"{ensure_checkpoint_dir(spark)}/starmart"
    before = set(list_dir(spark, folder))
    found = connected_components(spark.createDataFrame([(n, n + 1) for n in range(30)], "src int, dst int"))
    left = set(list_dir(spark, folder)) - before
    assert len(left) == 1 and {r.component for r in found.collect()} == {0}
    connected_components(spark.createDataFrame([], "src int, dst int"))
    assert len(set(list_dir(spark, folder)) - before) == 2


def test_similar_pairs_match_brute_force(spark):
    # made-up names for the test: near-identical spellings share a block (birth year here)
    names = ["anna maria lopez", "anna maria lopes", "anna marie lopez", "bob stone", "bob stones",
             "carla  jones", "carla jones", "dave", "dave", "eve", "x", "", "anna maria lopez jr"]
    rows = [(i, i % 3, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "k int, blk int, name string")
    items = df.select("k", "blk", char_ngrams(F.col("name"), 3).alias("g"))
    got = {(r.key_a, r.key_b): round(r.similarity, 9) for r in similar_pairs(items, "k", "blk", "g", 0.8).collect()}

    def grams(s):
        return {s[i:i + 3] for i in range(len(s) - 2)}

    expected = {}
    for (a, ba, na), (b, bb, nb) in itertools.combinations(rows, 2):
        ga, gb = grams(na), grams(nb)
        if ba == bb and ga and gb and len(ga & gb) / len(ga | gb) >= 0.8:
            expected[(min(a, b), max(a, b))] = round(len(ga & gb) / len(ga | gb), 9)
    assert got == expected
    assert expected, "the built rows must contain similar pairs"
