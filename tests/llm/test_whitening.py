"""Whitened embeddings against NumPy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tabtext.llm import reports, whitening

SCHEMA = "vec_id long, embedding array<float>, id string, x int"


def _vectors(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("kind", ["full", "equal", "single"])
@pytest.mark.parametrize("size", [1, 2, 9, 40])
def test_components_are_eigenvectors(size, kind):
    base = np.random.default_rng(size).standard_normal((size, size if kind == "full" else 1))
    matrix = np.eye(size) * 3 if kind == "equal" else base @ base.T
    values, vectors = whitening.leading_components(matrix, 4)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:4], abs=1e-12 * abs(matrix).sum())
    assert vectors @ vectors.T == pytest.approx(np.eye(len(vectors)), abs=1e-12)
    assert matrix @ vectors.T == pytest.approx(vectors.T * values, abs=1e-12 * abs(matrix).sum())


def test_whitened_rows_equal_numpy(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = reports.whitened_embeddings(spark, folder).collect()
    table = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()
    x = {r["vec_id"]: np.floor(256 * np.array(r["embedding"], float)).astype(int) for r in table if r["embedding"] and None not in r["embedding"]}
    x = {i: v for i, v in x.items() if np.isfinite(v).all()}
    fitted = np.unique(list(x.values()), axis=0)
    n, mean = len(fitted), fitted.mean(axis=0)
    values, vectors = np.linalg.eigh((fitted - mean).T @ (fitted - mean) / n)
    assert len(rows) == 4 * len(x)
    signs = {}
    for r in rows:
        k = -r["component"]
        want = (x[r["vec_id"]] - mean) @ vectors[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(want * r["whitened"]))
        assert r["whitened"] == pytest.approx(sign * want, abs=1e-8)
        assert r["deviation"] == ((n * x[r["vec_id"]] - fitted.sum(axis=0)) ** 2).sum() and r["n"] == n
        assert r["explained"] == pytest.approx(values[k] / values.sum()) and r["identity_error"] < 1e-9


def test_odd_vectors(spark):
    vectors = [[1.0, 2.0], [1.0, 2.0], [0.5, -1.0], [3.0, 0.25], None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [], [1e30, 0.0]]
    usable = whitening.whole_vectors(_vectors(spark, vectors))
    model, fitted = whitening.fit_whitening(usable)
    rows = whitening.whiten(usable, model).collect()
    assert sorted(r["id"] for r in rows) == [0, 1, 2, 3] and model.count == 3 and len(model.variances) == 2
    assert whitening.identity_error(fitted, model) < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_tables_without_variance(spark, vectors):
    usable = whitening.whole_vectors(_vectors(spark, vectors))
    model, fitted = whitening.fit_whitening(usable)
    assert len(model.variances) == 0 and whitening.identity_error(fitted, model) == 0
    assert whitening.whiten(usable, model).count() == (3 if len(vectors) == 3 else 0)


def test_distances_beyond_64_bits_are_missing(spark):
    usable = whitening.whole_vectors(_vectors(spark, [[2.0**31, 0.0], [0.0, 1.0], [1.0, 0.0]]))
    model, _ = whitening.fit_whitening(usable)
    assert all(r["deviation"] is None for r in whitening.whiten(usable, model).collect())
