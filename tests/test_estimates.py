"""Fixed-memory estimates checked against exact answers on built rows."""

import random

from pyspark.sql import functions as F

from starmart.operators import sketches
from starmart.operators.ranking import rank_by


def _rows(n=20000, seed=11):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        r = rng.random()
        # one product holds about a third of the rows, some are NULL, the rest spread out
        product = "HOT" if r < 0.33 else (None if r < 0.36 else f"P{int(rng.paretovariate(1.2)) % 400}")
        out.append((i, product, rng.randint(1, 50), float(rng.randint(1, 5000))))
    return out


def test_heavy_hitters_bounds(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "i int, p string, g int, v double").repartition(7)
    got = {r.p: r.lines for r in sketches.heavy_hitters(df, "p", support=0.01, k=200).collect()}
    n = len(rows)
    exact = {}
    for _, p, _, _ in rows:
        if p is not None:
            exact[p] = exact.get(p, 0) + 1
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert exact[p] - 0.005 * n <= est <= exact[p]


def test_distinct_estimates_within_bounds(spark):
    rng = random.Random(5)
    rows = [(g, rng.randint(0, 10 ** 6)) for g in range(4) for _ in range(10 ** (g + 1))]
    rows += [(9, None), (9, 1), (9, 1)]
    df = spark.createDataFrame(rows, "g int, c int")
    got = {r.g: r.n for r in df.groupBy("g").agg(sketches.approx_distinct("c").alias("n")).collect()}
    exact = {}
    for g, c in rows:
        if c is not None:
            exact.setdefault(g, set()).add(c)
    for g, values in exact.items():
        if len(values) < 100:
            assert got[g] == len(values)
        assert abs(got[g] - len(values)) <= 0.05 * len(values)


def test_quantiles_are_values_within_rank_tolerance(spark):
    rows = _rows(5000)
    df = spark.createDataFrame(rows, "i int, p string, g int, v double").withColumn("grp", F.col("g") % 3)
    got = sketches.approx_quantiles(df, "grp", "v", (0.5, 0.9, 0.99)).collect()
    for r in got:
        values = sorted(v for _, _, g, v in rows if g % 3 == r.grp)
        n = len(values)
        assert r.value in values
        first = values.index(r.value) + 1
        last = n - values[::-1].index(r.value)
        assert first - 0.01 * n <= r.q * n <= last + 0.01 * n


def test_sample_is_reproducible_and_about_one_percent(spark):
    df = spark.createDataFrame(_rows(50000), "i int, p string, g int, v double")
    a = sorted(r.i for r in sketches.bernoulli_sample(df, 0.01, 7).collect())
    b = sorted(r.i for r in sketches.bernoulli_sample(df, 0.01, 7).collect())
    assert a == b and len(set(a)) == len(a)
    assert abs(len(a) - 500) <= 4 * 500 ** 0.5 + 1


def test_rank_by_matches_window_rank(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, 1, 2, 2, 3, 5, 8, 8, 8])) for i in range(300)]
    df = spark.createDataFrame(rows, "i int, x int")
    for asc in (True, False):
        got = {r.i: r.rank for r in rank_by(df, "x", ascending=asc, out="rank", partitions=5).collect()}
        values = [x for _, x in rows]

        def worse(a, b):
            # number of rows sorting strictly before value a
            key = (lambda v: (v is not None, v or 0)) if asc else (lambda v: (v is None, -(v or 0)))
            return key(b) < key(a)

        for i, x in rows:
            assert got[i] == 1 + sum(1 for y in values if worse(x, y))
