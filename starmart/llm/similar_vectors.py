"""Near-duplicate vectors by an epsilon grid order join.

Vectors of unit length whose cosine reaches ``t`` lie within ``sqrt(2 - 2 t)`` of each other. All vectors are
put in one sequence, sorted by their grid cells of that width on the leading principal dimensions, and cut
into intervals. Only pairs of intervals whose boxes on these dimensions come near enough are joined, each in
a task of its own: the task halves intervals recursively, skips halves that are provably too far apart, and
compares what is left in double precision.

Equal vectors meet once, as one class with a count, so copies never form pairs. A task returns link counts
and just enough links to connect what belongs together, not every pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import stored
from starmart.operators.graph import connected_components
from starmart.udf import ship_by_value

ship_by_value(__name__)

INTERVAL = 4096         # vectors of one interval of the sequence
AT_ONCE = 512           # vectors on either side of one comparison
LEADING = 4             # principal dimensions of the grid
SAMPLE = 10_000         # vectors that the principal dimensions are taken from; they steer speed, not results


def principal_dimensions(sample: np.ndarray, leading: int = LEADING) -> np.ndarray:
    """The directions, as rows, in which the sample varies most."""
    _, directions = np.linalg.eigh(sample.T @ sample - len(sample) * np.outer(sample.mean(0), sample.mean(0)))
    return directions[:, ::-1][:, :leading].T


def spanning_links(linked: np.ndarray):
    """Pairs (row, column) of a boolean matrix that connect just what all its true entries connect."""
    row_new, column_new = linked.any(axis=1), linked.any(axis=0)
    for first in np.flatnonzero(row_new):
        if not row_new[first]:
            continue
        row_new[first], rows = False, np.array([first])
        while len(rows):
            columns = np.flatnonzero(linked[rows].any(axis=0) & column_new)
            if not len(columns):
                break
            yield from zip(rows[linked[np.ix_(rows, columns)].argmax(axis=0)].tolist(), columns.tolist())
            column_new[columns] = False
            found = np.flatnonzero(linked[:, columns].any(axis=1) & row_new)
            yield from zip(found.tolist(), columns[linked[np.ix_(found, columns)].argmax(axis=1)].tolist())
            row_new[found], rows = False, found


class IntervalJoin:
    """Links inside one pair of intervals; ``a`` and ``b`` hold positions in the arrays of all vectors."""

    def __init__(self, vectors: np.ndarray, places: np.ndarray, counts: np.ndarray, threshold: float):
        self._vectors, self._places, self._counts = vectors, places, counts
        self._threshold, self._reach = threshold, math.sqrt(2 - 2 * threshold) + 1e-9
        self.links = np.zeros(len(vectors), np.int64)
        self.edges: list[tuple[int, int]] = []

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join two stretches of the sequence: the same one, or two without a common vector."""
        low, high = self._places[a], self._places[b]
        apart = np.maximum(0, np.maximum(low.min(0) - high.max(0), high.min(0) - low.max(0)))
        if apart @ apart > self._reach ** 2:
            return
        if max(len(a), len(b)) <= AT_ONCE:
            self._compare(a, b)
        elif a is b:
            left, right = a[:len(a) // 2], a[len(a) // 2:]
            self.join(left, left)
            self.join(left, right)
            self.join(right, right)
        elif len(a) >= len(b):
            self.join(a[:len(a) // 2], b)
            self.join(a[len(a) // 2:], b)
        else:
            self.join(a, b[:len(b) // 2])
            self.join(a, b[len(b) // 2:])

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        linked = self._vectors[a] @ self._vectors[b].T >= self._threshold
        if a is b:
            np.fill_diagonal(linked, False)
        if linked.any():
            self.links[a] += linked @ self._counts[b]
            if a is not b:
                self.links[b] += self._counts[a] @ linked
            self.edges += [(a[i], b[j]) for i, j in spanning_links(linked)]


def _join_group(threshold: float, directions: np.ndarray):
    def run(group: pa.Table) -> pa.Table:
        vectors = np.stack(group["vector"].to_numpy()).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        classes, side = group["class"].to_numpy(), group["side"].to_numpy()
        order = np.lexsort((classes, group["place"].to_numpy()))
        work = IntervalJoin(vectors, vectors @ directions.T, group["copies"].to_numpy(), threshold)
        first, second = order[side[order] == 0], order[side[order] == 1]
        work.join(first, second if len(second) else first)
        met = np.flatnonzero(work.links)
        ends = np.array(work.edges, np.int64).reshape(-1, 2)
        return pa.table({
            "class": pa.array(np.concatenate([classes[met], classes[ends[:, 0]]]), pa.int64()),
            "links": pa.array(np.concatenate([work.links[met], np.zeros(len(ends), np.int64)]), pa.int64()),
            "other": pa.array([None] * len(met) + classes[ends[:, 1]].tolist(), pa.int64())})
    return run


def _sequence(classes: DataFrame, directions: np.ndarray, reach: float) -> DataFrame:
    """``classes`` with their place on the leading dimensions and their interval of the epsilon grid order."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    placed = classes.withColumn("__length", length)
    for n, direction in enumerate(directions):
        weights = F.array(*[F.lit(float(w)) for w in direction])
        placed = placed.withColumn(f"p{n}", F.aggregate(F.zip_with("vector", weights, lambda x, w: x * w), F.lit(0.0),
                                                        lambda total, x: total + x) / F.col("__length"))
    cells = [F.floor(F.col(f"p{n}") / reach) for n in range(len(directions))]
    order = [*cells, F.col("p0"), F.col("class")]
    in_order = stored(placed.drop("__length").repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("__at", F.monotonically_increasing_id()), "vector_sequence")
    part = F.shiftright("__at", 33)
    sizes = in_order.groupBy(part.alias("part")).count().orderBy("part").collect()  # a number per partition
    starts, total = [], 0
    for row in sizes:
        starts.append((row["part"], total))
        total += row["count"]
    spark = classes.sparkSession
    starts = spark.createDataFrame(starts, "__part long, __start long")
    place = F.col("__start") + F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    return (in_order.join(F.broadcast(starts), part == F.col("__part")).withColumn("place", place)
            .withColumn("interval", F.floor(F.col("place") / INTERVAL)).drop("__at", "__part", "__start"))


def _near_intervals(sequence: DataFrame, dimensions: int, reach: float) -> DataFrame:
    """Pairs ``first <= second`` of intervals whose boxes come within ``reach`` on every leading dimension."""
    boxes = sequence.groupBy("interval").agg(*[f(f"p{n}").alias(f"{name}{n}") for n in range(dimensions)
                                               for name, f in (("low", F.min), ("high", F.max))])
    wide = F.sequence(F.floor(F.col("low0") / reach), F.floor(F.col("high0") / reach) + 1)
    first = boxes.select("*", F.explode(wide).alias("cell")).alias("a")
    second = boxes.select("*", F.explode(wide).alias("cell")).alias("b")
    near = F.col("a.interval") <= F.col("b.interval")
    for n in range(dimensions):
        near = near & (F.col(f"a.low{n}") <= F.col(f"b.high{n}") + reach) & (F.col(f"b.low{n}") <= F.col(f"a.high{n}") + reach)
    return (first.join(second, (F.col("a.cell") == F.col("b.cell")) & near)
            .select(F.col("a.interval").alias("first"), F.col("b.interval").alias("second")).distinct())


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per row of ``vectors``, linked at a cosine of ``threshold`` or more.

    Null, empty and zero vectors and those with null or non-finite components link with nothing. Vectors of different
    lengths don't link either; each length is joined by itself. Repeated rows are linked copies. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.withColumn("class", F.when(finite & F.exists("vector", lambda x: x != 0), F.xxhash64("vector")))
    found = rows.filter("class IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    named = rows.filter("class IS NOT NULL")
    # divided by their largest component first, very small and very large vectors have a length that doubles can hold
    largest = F.array_max(F.transform("vector", F.abs))
    classes = stored(named.groupBy("class").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"))
                     .withColumn("vector", F.transform("vector", lambda x: x / largest)).withColumn("length", F.size("vector")),
                     "vector_classes")
    for row in classes.select("length").distinct().orderBy("length").collect():  # a number per vector length
        same = classes.filter(F.col("length") == row["length"]).drop("length")
        found = found.unionByName(_linked(named.filter(F.size("vector") == row["length"]).select("id", "class"), same, threshold))
    return found.select(F.col("id").alias(id_col), "n_links", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _linked(members: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    reach = math.sqrt(2 - 2 * threshold) + 1e-9
    chosen = classes.select("class", "vector").orderBy("class").limit(SAMPLE).select("vector").collect()
    sample = np.array([row["vector"] for row in chosen])
    directions = principal_dimensions(sample / np.linalg.norm(sample, axis=1, keepdims=True))
    sequence = _sequence(classes, directions, reach)
    pairs = _near_intervals(sequence, len(directions), reach)
    sides = (pairs.select("*", F.col("first").alias("interval"), F.lit(0).alias("side"))
             .unionByName(pairs.filter("first < second").select("*", F.col("second").alias("interval"), F.lit(1).alias("side"))))
    found = stored(sequence.join(sides, "interval")
                   .select("first", "second", "side", "class", "vector", "copies", "place")
                   .groupBy("first", "second").applyInArrow(_join_group(threshold, directions), "class long, links long, other long"),
                   "vector_links")
    components = connected_components(found.filter("other IS NOT NULL"), "class", "other")
    counts = found.groupBy("class").agg(F.sum("links").alias("links"))
    marked = (classes.drop("vector").join(counts, "class", "left")
              .join(components.withColumnRenamed("node", "class"), "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    least = marked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = marked.join(least, "component").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return members.join(named, "class").select("id", "n_links", "component_id")
