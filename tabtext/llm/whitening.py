"""Whitening of embeddings: decorrelated leading components with unit variance.

Entries are rounded down to whole ``SCALE``-ths.  Mean and covariance are those
of the distinct vectors, so copies do not count twice.  The tasks centre the
vectors and sum their products; the driver gets one matrix of dimension times
dimension and finds its leading eigenvectors: Householder reflections make it
tridiagonal, Sturm counts bisect the eigenvalues, inverse iteration finds the
vectors, those of close eigenvalues kept orthogonal.  The components are then
sent to the tasks that project every vector.

Vectors that are NULL, hold a missing or non-finite entry or one of
``LARGEST`` or more, or whose length is not the most common one, are left out.
Directions without variance have no component, so an empty table, or copies of
one vector, give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.runtime import cut_lineage

SCALE = 256
LARGEST = 2.0**32
CLOSE = 1e-3  # eigenvalues this near, relative to the largest, share a cluster
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """Number and entry sums of the fitted vectors, components as rows, their variances and share of all variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``x``, the entries as whole numbers, of all usable vectors."""
    usable = ~F.exists(vector_col, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))
    x = F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE))
    return vectors.where(usable).select(F.col(id_col).alias("id"), x.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _covariance(fitted: DataFrame, mean: np.ndarray, count: int) -> np.ndarray:
    size = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column(0)) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"])

    cells = fitted.select("x").mapInArrow(products, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "value"))
    covariance = np.zeros((size, size))
    for i, j, value in cells.where("i <= j").groupBy("i", "j").agg(F.sum("value")).collect():
        covariance[i, j] = covariance[j, i] = value / count
    return covariance


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix."""
    rest, off, mirrors = matrix.astype(float), [], []
    diagonal = [rest[0, 0]]
    while len(rest) > 1:
        mirror = rest[1:, 0].copy()
        length = np.copysign(np.linalg.norm(mirror), -mirror[0])
        mirror[0] -= length
        norm = np.linalg.norm(mirror)
        mirror = mirror / norm if norm else mirror
        rest = rest[1:, 1:]
        image = rest @ mirror
        image -= (image @ mirror) * mirror
        rest = rest - 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        off.append(length)
        mirrors.append(mirror)
        diagonal.append(rest[0, 0])
    return np.array(diagonal), np.array(off), mirrors


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, by bisection on Sturm counts."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    squares, wanted = np.append(0, off**2), np.arange(count)
    tiny = np.finfo(float).tiny * max(1, squares.max())
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above, pivot = np.zeros(count, int), np.ones(count)
        for d, square in zip(diagonal, squares):
            pivot = d - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            above += pivot > 0
        low, high = np.where(above > wanted, middle, low), np.where(above > wanted, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, smallest: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges."""
    n = len(diagonal)
    first, second, third, x = diagonal.copy(), np.append(off, 0), np.zeros(n), right.copy()
    for i in range(n - 1):
        below = np.array([off[i], first[i + 1], second[i + 1]])
        if abs(below[0]) > abs(first[i]):
            first[i], second[i], third[i], below = below[0], below[1], below[2], np.array([first[i], second[i], third[i]])
            x[i], x[i + 1] = x[i + 1], x[i]
        ratio = below[0] / (first[i] or smallest)
        first[i + 1], second[i + 1] = below[1] - ratio * second[i], below[2] - ratio * third[i]
        x[i + 1] -= ratio * x[i]
    for i in reversed(range(n)):
        after = (second[i] * x[i + 1] if i + 1 < n else 0) + (third[i] * x[i + 2] if i + 2 < n else 0)
        x[i] = (x[i] - after) / (first[i] if abs(first[i]) > smallest else smallest)
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    diagonal, off, mirrors = tridiagonal(matrix)
    values = leading_values(diagonal, off, min(count, len(diagonal)))
    scale = max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0
    start, found = np.random.default_rng(7), []
    for i, value in enumerate(values):
        cluster = [v for v, other in zip(found, values) if other - value <= CLOSE * scale]
        vector = start.standard_normal(len(diagonal))
        for _ in range(5):
            vector = _solve(diagonal - value, off, vector, EPS * scale)
            for _ in range(2):
                for other in cluster:
                    vector -= (other @ vector) * other
                vector /= np.linalg.norm(vector)
        found.append(vector)
    for vector in found:
        for i in reversed(range(len(mirrors))):
            vector[i + 1 :] -= 2 * (mirrors[i] @ vector[i + 1 :]) * mirrors[i]
    return values, np.array(found)


def fit_whitening(vectors: DataFrame, count: int = 4) -> tuple[Whitening, DataFrame]:
    """The leading ``count`` components of ``whole_vectors``, and the distinct vectors they were fitted on."""
    distinct = cut_lineage(vectors.select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, n = lengths or (0, 0)
    fitted = distinct.where(F.size("x") == size)
    if not size:
        return Whitening(n, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0)), fitted
    totals = fitted.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x")).collect()
    sums = np.array([total for _, total in sorted(map(tuple, totals))], np.int64)
    covariance = _covariance(fitted, sums / n, n)
    values, components = leading_components(covariance, count)
    trace = np.trace(covariance)
    real = values > size * EPS * trace
    return Whitening(n, sums, components[real], values[real], values[real] / (trace or 1)), fitted


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """All columns of ``whole_vectors`` but ``x``, then ``deviation`` and ``whitened`` (one entry a component).

    ``deviation`` is the exact squared distance from the mean, times the square
    of the number of fitted vectors; NULL if it does not fit into 64 bits.
    """
    n, sums, mean = np.int64(model.count), model.sums, model.sums / max(model.count, 1)
    project = (model.components / np.sqrt(model.variances)[:, None]).T
    others = [c for c in vectors.columns if c != "x"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0))
            apart = n * x - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            distance = pa.array((apart * apart).sum(axis=1), mask=~fits)
            whitened = pa.array(list((x - mean) @ project), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], distance, whitened], [*others, "deviation", "whitened"])

    kinds = [f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others]
    usable = vectors.where(F.size("x") == len(sums)) if len(sums) else vectors.limit(0)
    return usable.select("x", *others).mapInArrow(run, ", ".join([*kinds, "deviation bigint, whitened array<double>"]))


def identity_error(fitted: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    k = len(model.variances)
    if not k:
        return 0.0
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    covariances = [F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]
    found = whiten(fitted.select("x"), model).agg(*[c.alias(str(i)) for i, c in enumerate(covariances)]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
