"""Whitening of embeddings from exact covariances.

Vectors are scaled to whole numbers. The cross-products of all dimensions come from bit planes: each dimension is
shifted to start at zero, every bit of it is packed across 64 rows into one word, and the bits that two planes
have in common, weighted by their powers of two, add up to the exact product. Sums over any number of rows
are thus exact in any order, the covariance is centred in whole numbers, and only then does floating point start.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.udf import ship_by_value

ship_by_value(__name__)

SCALE = 256             # steps per unit
ROWS_AT_ONCE = 16_384


def _whole(largest: int):
    """Array type for exact sums up to ``largest``: 64 bits where they suffice, Python's own integers beyond."""
    return np.int64 if largest < 1 << 62 else object


def cross_products(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact column sums and sums of column products of an integer matrix."""
    low = rows.min(axis=0)
    shifted = rows.view(np.uint64) - low.view(np.uint64)
    widths = [max(1, int(top).bit_length()) for top in shifted.max(axis=0)]
    packed = np.zeros((sum(widths), -(-len(rows) // 64) * 8), np.uint8)
    starts = np.cumsum([0, *widths[:-1]])
    for bit in range(max(widths)):
        with_bit = [n for n, width in enumerate(widths) if width > bit]
        ones = (shifted[:, with_bit] >> np.uint64(bit)) & np.uint64(1)
        packed[starts[with_bit] + bit, :-(-len(rows) // 8)] = np.packbits(ones.astype(np.uint8), axis=0).T
    planes = packed.view(np.uint64)
    common = np.zeros((len(planes), len(planes)), np.int64)
    for n, plane in enumerate(planes):
        common[n, n:] = np.bitwise_count(planes[n:] & plane).sum(axis=1, dtype=np.int64)
        common[n:, n] = common[n, n:]
    kind = _whole(4 * len(rows) * max(abs(int(rows.min())), abs(int(rows.max())), 1) ** 2)
    weights = np.array([1 << bit for width in widths for bit in range(width)], object).astype(kind)
    low = low.astype(kind)
    sums = np.add.reduceat(common.diagonal().astype(kind) * weights, starts)
    products = np.add.reduceat(np.add.reduceat(common.astype(kind) * np.outer(weights, weights), starts, axis=0), starts, axis=1)
    crossed = np.outer(low, sums)
    return sums + len(rows) * low, products + crossed + crossed.T + len(rows) * np.outer(low, low)


@dataclass(frozen=True)
class Whitening:
    """Mean and principal components of ``n`` vectors of one length."""

    n: int
    sums: list[int]
    directions: np.ndarray      # columns that project on a component and scale it to variance 1
    explained: np.ndarray       # share of the variance per component
    identity_error: float


def fit(n: int, sums: list[int], products: np.ndarray, components: int) -> Whitening:
    """Components with the largest variance from exact sums; one without any variance projects on 0."""
    sums = np.array(sums, object)
    centred = n * products.astype(object) - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(np.float64)     # whole numbers divide with one rounding
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    varied = values > len(sums) * np.finfo(np.float64).eps * max(values.max(initial=0), 0)
    scaled = np.where(varied, directions / np.sqrt(np.where(varied, values, 1)), 0)
    apart = np.abs(scaled.T @ covariance @ scaled - np.diag(varied.astype(np.float64)))
    total = np.trace(covariance)
    return Whitening(n, sums.tolist(), scaled, np.where(varied, values, 0) / (total or 1), float(apart.max(initial=0)))


def _matrices(column: pa.Array):
    """Indexes and matrix of the rows of each vector length; vectors without entries are left out."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == length)
        yield at, column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _partial_sums(batches):
    totals = {}
    for batch in batches:
        for _, matrix in _matrices(batch.column(0)):
            length = matrix.shape[1]
            for start in range(0, len(matrix), ROWS_AT_ONCE):
                part = np.ascontiguousarray(matrix[start:start + ROWS_AT_ONCE])
                sums, products = cross_products(part)
                new = np.concatenate([[len(part)], sums, products[np.triu_indices(length)]]).astype(object)
                totals[length] = totals[length] + new if length in totals else new
    for length, values in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([length] * len(values), pa.int32()), pa.array(range(len(values)), pa.int32()),
             pa.array(values.tolist(), pa.decimal128(38, 0))], ["length", "place", "value"])


def _fitted(scaled: DataFrame, components: int) -> dict[int, Whitening]:
    """A whitening per vector length. The driver gets one number per pair of dimensions, however many rows there are."""
    sums = (scaled.select("x").distinct().mapInArrow(_partial_sums, "length int, place int, value decimal(38,0)")
            .groupBy("length", "place").agg(F.sum("value").alias("value")).orderBy("length", "place").collect())
    values: dict[int, list[int]] = {}
    for row in sums:
        values.setdefault(row["length"], []).append(int(row["value"]))
    models = {}
    for length, (n, *rest) in values.items():
        products = np.zeros((length, length), object)
        products[np.triu_indices(length)] = rest[length:]
        products.T[np.triu_indices(length)] = rest[length:]
        models[length] = fit(n, rest[:length], products, components)
    return models


def _project(models: dict[int, Whitening]):
    def run(batches):
        for batch in batches:
            for at, rows in _matrices(batch.column(1)):
                model = models[rows.shape[1]]
                size = max(abs(int(rows.min())), abs(int(rows.max())), 1)
                kind = _whole(len(model.sums) * size * max(size, *map(abs, model.sums)))
                exact, sums = rows.astype(kind), np.array(model.sums, object).astype(kind)
                squares, crossed = (exact * exact).sum(axis=1).tolist(), (exact @ sums).tolist()
                fixed = sum(s * s for s in model.sums)
                apart = [model.n * model.n * a - 2 * model.n * b + fixed for a, b in zip(squares, crossed)]
                means = np.array([s / model.n for s in model.sums])
                white = (rows - means) @ model.directions
                count = white.shape[1]
                again = np.repeat(np.arange(len(rows)), count)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at[again])), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                     pa.array(np.full(len(again), model.n)),
                     pa.array([d if d < 10 ** 38 else None for d in apart], pa.decimal128(38, 0)).take(pa.array(again)),
                     pa.array(white.ravel()), pa.array(np.tile(model.explained, len(rows))),
                     pa.array(np.full(len(again), model.identity_error))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` per vector and principal component.

    Entries are rounded down to whole 256ths, counted as ``x``. The components come from all distinct vectors ``x``, ``n`` in
    number, each counted once. ``deviation`` is the squared distance of ``n x`` from their sum, exact, and null
    beyond 38 digits. ``whitened`` has variance 1 over the distinct vectors; a component without variance gives 0.
    Null vectors, vectors without entries and those with null or non-finite entries give no rows. Vectors of
    different lengths are whitened apart, and those shorter than ``components`` have as many components as entries.
    Repeated rows are whitened each. Other columns are ignored.
    """
    entries = F.col("vector")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(finite)
    scaled = rows.select("id", F.transform(entries, lambda c: F.floor(c * SCALE)).alias("x"))
    models = _fitted(scaled, components)
    kind = scaled.schema["id"].dataType.simpleString()
    found = scaled.mapInArrow(_project(models), f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, "
                                                "explained double, identity_error double")
    return found.withColumnRenamed("id", id_col)
