"""Regressions fitted together against MLlib's, one by one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabtext.operators import logistic as L
from tabtext.plans.success_model import fit_regression, logistic


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up sparse rows in three partitions: feature 0 decides most labels, feature 6 is large, feature 7 constant."""
    rng = np.random.default_rng(3)
    data = []
    for i in range(900):
        x = np.where(rng.random(8) < 0.3, rng.integers(1, 4, 8), 0).astype(float)
        x[6:] = rng.integers(10**5, 10**6), 5.0
        data.append((Vectors.sparse(8, np.flatnonzero(x), x[x != 0]), float(rng.random() < (0.8 if x[0] else 0.3)), i % 3))
    return spark.createDataFrame(data, ["features", "label", "first_fit"]).repartition(3).cache()


def test_fits_reach_the_models_of_single_fits(rows, monkeypatch):
    passes, one_pass = [], L._pass
    monkeypatch.setattr(L, "_pass", lambda blocks, fits, *rest: passes.append(len(fits)) or one_pass(blocks, fits, *rest))
    penalties = [1e-6, 1e-2, 1e-2]
    used = np.ones((8, 3), bool)
    used[0, 2] = False
    everything = rows.withColumn("first_fit", F.lit(0))
    coefficients, intercepts = L.fit_together(everything, L.moments(everything, 3), penalties, used, 300, 1e-9)
    for i in (0, 1):
        model = logistic(penalties[i]).setTol(1e-9).fit(rows)
        assert coefficients[:, i] == pytest.approx(model.coefficients.toArray(), rel=1e-2, abs=1e-4)
        assert intercepts[i] == pytest.approx(model.intercept, abs=1e-2)
    assert coefficients[0, 2] == 0 and np.all(coefficients[7] == 0)
    # All fits share each pass over the rows.
    assert passes[0] == 3 and len(passes) < sum(passes)


def test_a_fit_learns_only_from_the_rows_it_knows(rows):
    known = L.moments(rows, 3)
    assert known.rows.tolist() == [300, 600, 900]
    coefficients, _ = L.fit_together(rows, known, [1e-2] * 3, np.ones((8, 3), bool), 300, 1e-9)
    for i in range(3):
        model = logistic(1e-2).setTol(1e-9).fit(rows.where(F.col("first_fit") <= i))
        assert coefficients[:, i] == pytest.approx(model.coefficients.toArray(), rel=1e-2, abs=1e-4)


def test_rows_of_one_label_predict_it(rows):
    ones = rows.where("label = 1").withColumn("first_fit", F.lit(0))
    models = L.fit_together(ones, L.moments(ones, 1), [1e-2], np.ones((8, 1), bool), 300, 1e-6)
    counts = L.outcome_counts(rows, *models, 0.3)
    assert counts[0, :, 0].tolist() == [0, 0] and counts.sum() == 900


def test_dense_and_sparse_vectors_count_alike(rows):
    dense = [(Vectors.dense(r["features"].toArray()) if i % 2 else r["features"], r["label"]) for i, r in enumerate(rows.collect())]
    mixed = rows.sparkSession.createDataFrame(dense, ["features", "label"])
    models = np.array([[1.0], [-1.0], [0.5], [0.0], [0.0], [2.0], [1e-6], [-0.2]]), np.array([0.1])
    counts = L.outcome_counts(mixed, *models, 0.3)
    assert counts.tolist() == L.outcome_counts(rows, *models, 0.3).tolist() and counts.min() > 0
    assert L.outcome_counts(rows.limit(0), *models, 0.3).sum() == 0


def test_a_fit_begins_where_another_ended(rows, monkeypatch):
    passes, one_pass = [], L._pass
    monkeypatch.setattr(L, "_pass", lambda blocks, fits, *rest: passes.extend(fits) or one_pass(blocks, fits, *rest))
    everything = rows.withColumn("first_fit", F.lit(0))
    known, penalties, used = L.moments(everything, 3), [1e-6, 1e-5, 1e-2], np.ones((8, 3), bool)
    used[2, 2] = False
    alone = L.fit_together(everything, known, penalties, used, 300, 1e-9)
    separate = [passes.count(i) for i in range(3)]
    passes.clear()
    following = L.fit_together(everything, known, penalties, used, 300, 1e-9, after=[None, 0, 0])
    assert passes.count(1) < separate[1] / 2 and len(passes) < sum(separate)
    passes.clear()
    again = L.fit_together(everything, known, penalties, used, 300, 1e-9, start=alone)
    assert len(passes) < sum(separate)
    for coefficients, intercepts in (following, again):
        assert coefficients == pytest.approx(alone[0], rel=1e-2, abs=1e-4) and intercepts == pytest.approx(alone[1], abs=1e-2)
        assert coefficients[2, 2] == 0


def test_a_model_found_from_a_start_is_the_one_of_mllib(rows, tmp_path):
    expected = logistic(1e-2).setTol(1e-9).fit(rows)
    model = fit_regression(rows, 1e-2, (np.full(8, 0.1), 0.0))
    model.save(str(tmp_path / "model"))
    for found in (model, LogisticRegressionModel.load(str(tmp_path / "model"))):
        assert found.coefficients.toArray() == pytest.approx(expected.coefficients.toArray(), rel=1e-2, abs=1e-3)
        assert found.intercept == pytest.approx(expected.intercept, abs=1e-2)
        assert (found.getThreshold(), found.getMaxIter()) == (0.3, 300)
        assert not found.isSet(found.lowerBoundsOnCoefficients)
    ones = fit_regression(rows.where("label = 1"), 1e-2, (np.zeros(8), np.inf))
    assert ones.transform(rows).where("prediction = 0").count() == 0
