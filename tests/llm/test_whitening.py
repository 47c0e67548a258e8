"""Exact sums against Python's own integers, and whitened vectors against the definition."""

import math
from fractions import Fraction

import numpy as np
import pytest

from starmart.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string, component string"


@pytest.mark.parametrize("low,high", [(-300, 300), (5, 6), (-2 ** 40, 2 ** 40)])
def test_cross_products_are_exact(low, high):
    rows = np.random.default_rng(1).integers(low, high, (131, 5))
    exact = rows.astype(object)
    sums, products = whitening.cross_products(rows)
    assert sums.tolist() == exact.sum(axis=0).tolist() and products.tolist() == (exact.T @ exact).tolist()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(200, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 0.3).tolist()
    short = [[0.5, 1.0], [1.0, 0.5], [0.25, 0.5]]
    odd = [None, [], [math.nan] + [1.0] * 5, [None] + [1.0] * 5, [math.inf] * 6]
    rows = list(enumerate(vectors + vectors[:30] + [vectors[0]] * 9 + short + odd))
    found = whitening.whiten(spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA)).collect()
    by_id = {}
    for r in found:
        by_id.setdefault(r.vec_id, {})[r.component] = r
    usable = [(i, v) for i, v in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    assert {i: sorted(c) for i, c in by_id.items()} == {i: [1, 2, 3, 4] for i, _ in usable} | {239 + n: [1, 2] for n in range(3)}

    scaled = {i: [math.floor(Fraction(c) * 256) for c in v] for i, v in usable}
    distinct = sorted(set(map(tuple, scaled.values())))
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    covariance = np.cov(np.array(distinct, float).T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    for i, x in scaled.items():
        assert {r.n for r in by_id[i].values()} == {n}
        assert {int(r.deviation) for r in by_id[i].values()} == {sum((n * a - s) ** 2 for a, s in zip(x, sums))}
        for k in range(1, 5):
            plain = (np.array(x) - np.array(sums) / n) @ directions[:, -k] / math.sqrt(values[-k])
            assert abs(by_id[i][k].whitened) == pytest.approx(abs(plain), abs=1e-8)
            assert by_id[i][k].explained == pytest.approx(values[-k] / np.trace(covariance))
            assert by_id[i][k].identity_error < 1e-9
    first = {tuple(x): [by_id[i][k].whitened for k in range(1, 5)] for i, x in scaled.items()}
    assert np.allclose(np.cov(np.array(list(first.values())).T, bias=True), np.eye(4), atol=1e-9)


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "", ""), (1, [1.0, 2.0], "", "")], SCHEMA)
    rows = whitening.whiten(same).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows] == [(1, 1, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0)] * 2
    assert whitening.whiten(same.limit(0)).count() == 0
