"""Vector links and groups against a comparison of every pair."""

import numpy as np
import pytest

from starmart.llm import similar_vectors


def plain_result(rows, threshold):
    good = {n for n, v in enumerate(v for _, v in rows) if v and None not in v and np.isfinite(v).all() and np.any(v)}
    unit = {n: np.array(rows[n][1]) / np.linalg.norm(rows[n][1]) for n in good}
    linked = {n: [m for m in good if m != n and unit[n] @ unit[m] >= threshold] if n in good else [] for n in range(len(rows))}
    component = {n: rows[n][0] for n in linked}
    changed = True
    while changed:
        changed = False
        for n, others in linked.items():
            for m in others:
                if component[m] < component[n]:
                    component[n], changed = component[m], True
    return sorted((rows[n][0], len(linked[n]), component[n], component[n] == rows[n][0]) for n in linked)


@pytest.mark.parametrize("interval,at_once", [(4096, 512), (40, 7)])
def test_links_equal_brute_force(spark, monkeypatch, interval, at_once):
    monkeypatch.setattr(similar_vectors, "INTERVAL", interval)
    monkeypatch.setattr(similar_vectors, "AT_ONCE", at_once)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[n % 12] * rng.uniform(0.5, 2) + rng.normal(size=8) * 0.35).tolist() for n in range(300)]
    vectors += vectors[:20] + [vectors[0]] * 15 + [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7,
                                                   [float("inf")] + [1.0] * 7]
    rows = [(1000 - n, v) for n, v in enumerate(vectors)]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, class string")
    found = similar_vectors.near_duplicate_vectors(table, 0.9)
    assert sorted(tuple(r) for r in found.collect()) == plain_result(rows, 0.9)


def test_spanning_links_connect_the_same():
    rng = np.random.default_rng(1)
    for _ in range(50):
        linked = rng.random((12, 9)) < 0.12

        def groups(pairs):
            label = list(range(21))
            for _ in range(21):
                for i, j in pairs:
                    label[i] = label[12 + j] = min(label[i], label[12 + j])
            return label

        few = list(similar_vectors.spanning_links(linked))
        assert len(few) < 21 and groups(few) == groups(list(zip(*np.nonzero(linked))))


def test_table_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in similar_vectors.near_duplicate_vectors(table).collect()) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert similar_vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_other_lengths_and_extreme_sizes(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [1.0, 2.0, 3.0]), (4, [1.0, 2.0, 3.0]), (5, [1e-200, 2e-200]), (6, [1e300, 2e300]),
            (7, [-1.0, 2.0]), (8, [5e-324, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in similar_vectors.near_duplicate_vectors(table).collect()) == [
        (1, 3, 1, True), (2, 3, 1, False), (3, 1, 3, True), (4, 1, 3, False), (5, 3, 1, False), (6, 3, 1, False), (7, 0, 7, True),
        (8, 0, 8, True)]
