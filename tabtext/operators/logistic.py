"""Several L2 logistic regressions over the same sparse rows, fitted together.

The fits differ in their penalty, in the features they may use and, if rows
arrive over time, in how many of the rows they know.  One pass
over the rows gives the loss and gradient of all of them.  Fits of the same
rows differ little, so one may begin where another ended, with what that one
learned of the curvature: it then takes a few passes instead of a hundred.
Gradients are summed on the executors, piece by piece; the driver receives one
copy of single-precision numbers, of the fits that still go on.

Rows are kept as blocks of NumPy arrays, once by row and once by feature.
Each side is grouped by length and padded with zeros to a power of two, which
turns a product with a dense matrix into a few dense products.
"""

from __future__ import annotations

import pickle
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
# Steps whose values are compared to decide that a fit no longer improves.
MEMORY = 10
# Steps that shape the next direction.
CURVATURE_STEPS = 20


def _grouped(places: np.ndarray, others: np.ndarray, values: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Entries of a sparse matrix by ``places``, in groups of equal padded length: places, others, values."""
    order = np.argsort(places, kind="stable")
    ids, starts, lengths = np.unique(places[order], return_index=True, return_counts=True)
    widths = 1 << np.ceil(np.log2(lengths)).astype(int)
    groups = []
    for width in np.unique(widths):
        chosen = widths == width
        at = starts[chosen, None] + np.arange(width)
        inside = np.arange(width) < lengths[chosen, None]
        entries = order[np.where(inside, at, 0)]
        groups.append((ids[chosen], others[entries], np.where(inside, values[entries], 0).astype("f4")))
    return groups


def _add_product(groups: list[tuple[np.ndarray, ...]], dense: np.ndarray, total: np.ndarray) -> None:
    for ids, others, values in groups:
        total[ids] += np.matmul(values[:, None, :], dense.take(others, axis=0))[:, 0]


def _vector_parts(rows: DataFrame, fit: Column) -> DataFrame:
    vector = F.unwrap_udt(F.col("features"))
    return rows.select(F.col("label").cast("float"), fit.cast("int"), vector["indices"].alias("indices"), vector["values"].alias("values"))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Labels, fit numbers and both groupings of at most ``BLOCK_ROWS`` rows at a time of ``_vector_parts``."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            labels, fits, indices, values = batch.slice(start, BLOCK_ROWS).columns
            lengths = pc.list_value_length(values).to_numpy(zero_copy_only=False)
            places = np.repeat(np.arange(len(lengths), dtype="i4"), lengths)
            # Dense vectors have no indices: their entries are numbered from 0.
            columns = (np.arange(len(places)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype("i4")
            columns[np.repeat(indices.is_valid().to_numpy(zero_copy_only=False), lengths)] = indices.flatten().to_numpy()
            entries = values.flatten().to_numpy()
            yield labels.to_numpy(), fits.to_numpy(), _grouped(places, columns, entries), _grouped(columns, places, entries)


def _packed_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(block, pickle.HIGHEST_PROTOCOL)], pa.binary())})


def minimum(start: np.ndarray, max_iter: int, tolerance: float, steps: Iterable[tuple[np.ndarray, np.ndarray]] = ()):
    """L-BFGS for a smooth convex function: yields points, is sent their value and gradient, returns the best point and its last steps.

    It ends when the last values differ by less than ``tolerance`` times the
    first one.  A step is a move and the change of the gradient along it;
    ``steps`` are those of an earlier search of a similar function.
    """
    point = start
    value, gradient = yield point
    values, steps = deque([value], MEMORY), deque(steps, maxlen=CURVATURE_STEPS)
    enough = tolerance * abs(value)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= max(tolerance * abs(value), 1e-8):
            break
        direction, factors = -gradient, []
        for moved, turned in reversed(steps):
            factors.append(moved @ direction / (moved @ turned))
            direction = direction - factors[-1] * turned
        if steps:
            direction = direction * (steps[-1][0] @ steps[-1][1] / (steps[-1][1] @ steps[-1][1]))
        for (moved, turned), factor in zip(steps, reversed(factors)):
            direction = direction + (factor - turned @ direction / (moved @ turned)) * moved
        slope = gradient @ direction
        length, low, high = 1.0 if steps else 1 / np.linalg.norm(gradient), 0.0, np.inf
        for _ in range(20):
            following = point + length * direction
            new_value, new_gradient = yield following
            if not new_value <= value + 1e-4 * length * slope:
                high = length
            elif new_gradient @ direction < 0.9 * slope:
                low = length
            else:
                break
            length = (low + high) / 2 if high < np.inf else 2 * length
        else:
            break  # rounding errors hide any further descent
        steps.append((following - point, new_gradient - gradient))
        point, value, gradient = following, new_value, new_gradient
        values.append(value)
        if max(values) - value <= enough:
            break
    return point, list(steps)


def _carried(steps: list[tuple[np.ndarray, np.ndarray]], free: np.ndarray, more_penalty: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """``steps`` as a fit with another penalty, of the ``free`` features alone, would have seen them."""
    carried = []
    for moved, turned in steps:
        moved = moved * free
        turned = (turned + more_penalty * np.append(moved[:-1], 0)) * free
        if moved @ turned > 1e-12 * (turned @ turned):
            carried.append((moved, turned))
    return carried


def _pass(blocks: RDD[bytes], fits: list[int], weights: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summed losses, residuals and residuals times features of ``fits``."""
    shared = blocks.context.broadcast((weights.astype("f4"), offsets.astype("f4")))
    parts = blocks.getNumPartitions()

    def partial(part: Iterator[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        weights, offsets = shared.value
        sums, gradients = np.zeros((2, len(offsets))), np.zeros(weights.shape, "f4")
        for labels, firsts, by_row, by_feature in map(pickle.loads, part):
            known = firsts[:, None] <= fits
            margins = np.tile(offsets, (len(labels), 1))
            _add_product(by_row, weights, margins)
            small = np.exp(-np.abs(margins))
            losses = np.maximum(margins, 0) + np.log1p(small) - labels[:, None] * margins
            residuals = np.where(margins > 0, 1, small) / (1 + small) - labels[:, None]
            losses, residuals = losses * known, residuals * known
            sums += losses.sum(axis=0, dtype=float), residuals.sum(axis=0, dtype=float)
            _add_product(by_feature, residuals, gradients)
        yield -1, sums
        yield from enumerate(np.array_split(gradients, parts))

    found = blocks.mapPartitions(partial)
    pieces = dict((found.reduceByKey(np.add, parts) if parts > 1 else found).collect())
    shared.destroy()
    losses, residuals = pieces.pop(-1)
    return losses, residuals, np.concatenate([pieces[i] for i in range(parts)]).astype(float)


@dataclass
class Moments:
    """What each fit knows of its rows: their number, share of ones, and every feature's figures (features x fits)."""

    rows: np.ndarray
    ones: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    nonzero: np.ndarray
    total: np.ndarray


def moments(rows: DataFrame, fits: int) -> Moments:
    """Figures of the rows of every fit: those whose ``first_fit`` is not above its number."""
    stats = Summarizer.metrics("count", "mean", "variance", "numNonZeros", "normL1").summary(F.col("features"))
    groups = {r["first_fit"]: r for r in rows.groupBy("first_fit").agg(stats.alias("s"), F.sum("label").alias("ones")).collect()}
    size = len(next(iter(groups.values()))["s"]["mean"]) if groups else 0
    n, ones, (mean, squares, nonzero, total) = 0, 0.0, np.zeros((4, size))
    found = []
    for fit in range(fits):
        if fit in groups:
            s = groups[fit]["s"]
            more, apart = s["count"], s["mean"].toArray() - mean
            squares = squares + s["variance"].toArray() * (more - 1) + apart**2 * (n * more / (n + more))
            mean = mean + apart * (more / (n + more))
            nonzero, total = nonzero + s["numNonZeros"].toArray(), total + s["normL1"].toArray()
            n, ones = n + more, ones + groups[fit]["ones"]
        found.append((n, ones / max(n, 1), mean, np.sqrt(squares / max(n - 1, 1)), nonzero, total))
    return Moments(*(np.stack(figures, axis=-1) for figures in zip(*found)))


def fit_together(
    rows: DataFrame,
    known: Moments,
    penalties: list[float],
    used: np.ndarray,
    max_iter: int,
    tolerance: float,
    after: list[int | None] | None = None,
    start: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients (features x fits) and intercepts of one regression for every penalty.

    ``rows`` has ``features``, ``label`` and ``first_fit``, the number of the
    first fit that learns from the row, as all later ones do; ``known`` are
    their moments.  ``used`` (features x fits) tells which features a fit may
    use.  As in MLlib, features are standardised for the penalty, the
    intercept is free and constant features get no weight.

    ``after`` names for a fit another one of the same rows, from whose result
    it begins.  ``start`` are coefficients and intercepts, as returned, from
    which the other fits begin.  Both only save passes.
    """
    varied = used & (known.deviation > 0)
    scale = np.divide(1.0, known.deviation, out=np.zeros(varied.shape), where=varied)
    coefficients, intercepts = np.zeros(varied.shape), np.where(known.ones > 0.5, np.inf, -np.inf)
    # Rows of one label alone need no search: nothing speaks for the other.
    searches, points = {}, {}
    followers = {i: [j for j, leader in enumerate(after or []) if leader == i] for i in range(len(penalties))}

    def begin(i: int, point: np.ndarray, steps: Iterable = ()) -> None:
        searches[i] = minimum(point, max_iter, tolerance, steps)
        points[i] = next(searches[i])

    for i in np.flatnonzero((known.ones > 0) & (known.ones < 1)).tolist():
        if after is None or after[i] is None:
            weights, level = np.zeros(len(scale)), np.log(known.ones[i] / (1 - known.ones[i]))
            if start is not None and np.isfinite(start[1][i]):
                weights = np.where(varied[:, i], start[0][:, i] * known.deviation[:, i], 0)
                level = start[1][i] + known.mean[:, i] @ (weights * scale[:, i])
            begin(i, np.append(weights, level))
    packed = _vector_parts(rows, F.col("first_fit")).mapInArrow(_packed_blocks, "block binary")
    blocks = packed.rdd.map(lambda row: bytes(row.block)).persist(StorageLevel.MEMORY_AND_DISK)
    while points:
        going = list(points)
        weights = np.stack([points[i][:-1] * scale[:, i] for i in going], axis=1)
        shift = (known.mean[:, going] * weights).sum(axis=0)
        losses, residuals, gradients = _pass(blocks, going, weights, np.array([points[i][-1] for i in going]) - shift)
        for at, i in enumerate(going):
            free, n = points[i][:-1], known.rows[i]
            slope = scale[:, i] * (gradients[:, at] - known.mean[:, i] * residuals[at]) / n + penalties[i] * free
            value = losses[at] / n + penalties[i] / 2 * free @ free
            try:
                points[i] = searches[i].send((value, np.append(slope, residuals[at] / n)))
            except StopIteration as end:
                best, steps = end.value
                coefficients[:, i] = best[:-1] * scale[:, i]
                intercepts[i] = best[-1] - known.mean[:, i] @ coefficients[:, i]
                del points[i], searches[i]
                for j in followers[i]:
                    allowed = np.append(varied[:, j], True)
                    begin(j, best * allowed, _carried(steps, allowed, penalties[j] - penalties[i]))
    blocks.unpersist()
    return coefficients, intercepts


def outcome_counts(rows: DataFrame, coefficients: np.ndarray, intercepts: np.ndarray, threshold: float) -> np.ndarray:
    """Rows by fit, label and prediction (fits x 2 x 2), predicting 1 when P(1) > ``threshold``.

    If ``rows`` has a column ``only_fit``, each row counts for that fit alone.
    """
    only = F.col("only_fit") if "only_fit" in rows.columns else F.lit(-1)
    shared = rows.sparkSession.sparkContext.broadcast((coefficients, intercepts - np.log(threshold / (1 - threshold))))

    def partial(part: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coefficients, offsets = shared.value
        counts = np.zeros((len(offsets), 2, 2), int)
        for labels, only, by_row, _ in _blocks(part):
            margins = np.tile(offsets, (len(labels), 1))
            _add_product(by_row, coefficients, margins)
            scored = (only[:, None] < 0) | (only[:, None] == np.arange(len(offsets)))
            for label in (0, 1):
                for prediction in (0, 1):
                    chosen = scored & (labels == label)[:, None] & ((margins > 0) == prediction)
                    counts[:, label, prediction] += chosen.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"counts": [counts.ravel().tolist()]})

    found = _vector_parts(rows, only).mapInArrow(partial, "counts array<bigint>").collect()
    return np.array([r["counts"] for r in found], int).reshape(-1, len(intercepts), 2, 2).sum(axis=0)
