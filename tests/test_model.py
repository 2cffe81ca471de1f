"""Splits, metrics and the success model end to end."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F

from tabtext.operators import evaluation as E
from tabtext.plans import campaign_model as M
from tabtext.plans import success_model
from tabtext.plans.success_model import score


def test_weighted_f1_example(spark):
    conf = spark.createDataFrame(
        [(0.0, 0.0, 3), (0.0, 1.0, 2), (1.0, 0.0, 1), (1.0, 1.0, 6)],
        "final_status double, prediction double, count bigint",
    )
    assert E.weighted_f1(conf).first()["f1"] == pytest.approx(0.744444, abs=1e-6)


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(20000).withColumn("s", E.split_column(F.col("id"), 7, 0.1))
    again = df.repartition(13).withColumn("s2", E.split_column(F.col("id"), 7, 0.1))
    assert again.where("s != s2").count() == 0
    share = df.where("s = 'test'").count() / 20000
    assert abs(share - 0.1) < 4 * (0.09 / 20000) ** 0.5


def test_reloaded_model_gives_the_saved_predictions(spark, sf001):
    run = M.model_run(spark, sf001)
    saved = M.test_predictions(spark, sf001).select("project_id", "probability", "prediction")
    scored = score(os.path.join(run, "model"), spark.read.parquet(os.path.join(run, "cleaned")))
    again = scored.select("project_id", F.round("probability", 9), "prediction")
    # Repeated exports share a project_id, so rows are compared as a set.
    assert saved.select("project_id", F.round("probability", 9), "prediction").distinct().subtract(again).count() == 0


def test_training_tests_the_rows_of_the_split(spark, sf0001, monkeypatch):
    monkeypatch.setattr(success_model, "REG_PARAMS", [1e-2])
    monkeypatch.setattr(success_model, "MIN_DFS", [0.05])
    runs = [M.model_run(spark, sf0001, stop_words=stop, retrain=True) for stop in (True, True, False)]
    tested = [sorted(tuple(r) for r in spark.read.parquet(os.path.join(run, "test_predictions")).select("row_pos", "project_id").collect()) for run in runs]
    assert tested[0] == tested[1] == tested[2]
    split = M.split_train_test(spark, sf0001).where("split = 'test'").collect()
    assert sorted(r["project_id"] for r in split) == sorted(project for _, project in tested[0])


def test_both_models_train_on_one_cleaned_table(spark, sf0001, tmp_path, monkeypatch):
    cleaned, clean_job = [], M.clean_job
    monkeypatch.setattr(M, "clean_job", lambda raw, path, **options: cleaned.append(path) or clean_job(raw, path, **options))
    trained = []
    monkeypatch.setattr(M, "train_job", lambda path, *rest: trained.append(path))
    spark.read.parquet(os.path.join(sf0001, "campaigns.parquet")).write.parquet(str(tmp_path / "campaigns.parquet"))
    runs = [M.model_run(spark, str(tmp_path), stop_words=stop) for stop in (False, True)]
    assert len(cleaned) == 1 and trained == 2 * cleaned and runs[0] != runs[1]
    M.model_run(spark, str(tmp_path), stop_words=True, retrain=True)
    assert len(cleaned) == 2


def test_training_partitions_follow_the_rows_up_to_the_cores():
    assert [success_model.training_partitions(n, cores=12) for n in (0, 20000, 20001, 10**8)] == [1, 1, 2, 12]


def test_fits_run_together_only_while_cores_are_free():
    assert [success_model.concurrent_fits(partitions, cores=8) for partitions in (1, 3, 8, 40)] == [16, 5, 2, 1]


def test_training_stops_when_the_driver_would_hold_too_much(spark):
    # Made-up campaign rows with four terms and three countries.
    rows = [(f"a b w{i % 2}", 1.0, 1.0, 10, "US GB FR".split()[i % 3], "USD", 1.0) for i in range(12)]
    df = spark.createDataFrame(rows, "text string, days_campaign double, hours_prepa double, goal int, country2 string, currency2 string, label double")
    features = success_model.fit_features(df, success_model.ModelSpec(max_terms=4, max_categories=4), 0.5)
    assert sorted(next(s.vocabulary for s in features.stages if hasattr(s, "vocabulary"))) == ["a", "b", "w0", "w1"]
    with pytest.raises(ValueError, match="more than 3 terms"):
        success_model.fit_features(df, success_model.ModelSpec(max_terms=3), 0.5)
    with pytest.raises(ValueError, match="more than 3 values"):
        success_model.fit_features(df, success_model.ModelSpec(max_categories=3), 0.5)


def test_training_follows_the_data(spark, sf0001, tmp_path, monkeypatch):
    # The row counts do not depend on the candidates, so one is enough.
    monkeypatch.setattr(success_model, "REG_PARAMS", [1e-2])
    monkeypatch.setattr(success_model, "MIN_DFS", [55.0])
    spark.conf.set("tabtext.work.dir", str(tmp_path / "work"))
    try:
        raw = spark.read.parquet(os.path.join(sf0001, "campaigns.parquet"))
        table = str(tmp_path / "campaigns.parquet")
        raw.write.parquet(table)
        first = M.train_success_model(spark, str(tmp_path)).first()
        raw.write.mode("append").parquet(table)
        second = M.train_success_model(spark, str(tmp_path)).first()
    finally:
        spark.conf.unset("tabtext.work.dir")
    assert second["train_rows"] + second["test_rows"] == 2 * (first["train_rows"] + first["test_rows"])


def test_logistic_fit_reaches_the_minimum(spark, sf001):
    import numpy as np

    from tabtext.operators import cleaning as C
    from tabtext.plans.success_model import ModelSpec, fit_features, with_label
    from tabtext.sources.files import read_table

    spec = ModelSpec()
    reg = 1e-2
    rows = with_label(C.clean_campaigns(read_table(spark, sf001, "campaigns")), spec)
    coefs = {r["feature"]: r["coefficient"] for r in M.fit_logistic(spark, sf001, min_df=55.0, reg_param=reg).collect()}
    features = fit_features(rows, spec, 55.0)
    data = features.transform(rows).select("features", "label").collect()
    x = np.array([r["features"].toArray() for r in data])
    y = np.array([r["label"] for r in data])
    vocab = next(st.vocabulary for st in features.stages if hasattr(st, "vocabulary"))
    names = list(vocab) + ["#days_campaign", "#hours_prepa", "#goal", "#country_indexed", "#currency_indexed"]
    assert sorted(names) == sorted(n for n in coefs if n != "(intercept)")
    w = np.array([coefs[n] for n in names])
    s = x.std(axis=0, ddof=1)
    live = s > 0
    assert np.all(w[~live] == 0)
    z = x[:, live] / s[live]

    def objective(v, b):
        m = b + z @ v
        return np.mean(np.logaddexp(0, m) - y * m) + reg / 2 * np.sum(v**2)

    v, b = w[live] * s[live], coefs["(intercept)"]
    start = objective(v, b)
    za = np.hstack([z, np.ones((len(y), 1))])
    for _ in range(30):
        p = 0.5 * (1 + np.tanh((b + z @ v) / 2))
        g = np.concatenate([z.T @ (p - y) / len(y) + reg * v, [np.mean(p - y)]])
        h = za.T @ (za * (p * (1 - p))[:, None]) / len(y)
        h[:-1, :-1] += reg * np.eye(len(v))
        step = np.linalg.lstsq(h + 1e-12 * np.eye(len(g)), g, rcond=None)[0]
        t, current = 1.0, objective(v, b)
        while t > 1e-8 and objective(v - t * step[:-1], b - t * step[-1]) > current:
            t /= 2
        if t <= 1e-8:
            break
        v, b = v - t * step[:-1], b - t * step[-1]
    best = objective(v, b)
    assert start - best <= 1e-6 * abs(best)


def test_vocabulary_ignores_singletons_when_min_df_admits_them(spark):
    from tabtext.plans.success_model import ModelSpec, fit_features

    # Made-up campaign rows: "rare" occurs once in the corpus, "x" twice in one row.
    rows = spark.createDataFrame(
        [("a", "common rare x x", 1.0, 1.0, 10, "US", "USD", 1.0), ("b", "common word", 2.0, 2.0, 20, "GB", "GBP", 0.0)],
        "project_id string, text string, days_campaign double, hours_prepa double, goal int, country2 string, currency2 string, label double",
    )
    spec = ModelSpec()
    vocab = next(s.vocabulary for s in fit_features(rows, spec, 1.0).stages if hasattr(s, "vocabulary"))
    assert "rare" not in vocab and "common" in vocab and "x" in vocab
    spec_keep = ModelSpec(remove_singletons=False)
    kept = next(s.vocabulary for s in fit_features(rows, spec_keep, 1.0).stages if hasattr(s, "vocabulary"))
    assert "rare" in kept


def test_split_train_test_is_repeatable_and_near_ten_percent(spark, sf001):
    from collections import Counter

    first = Counter(tuple(r) for r in M.split_train_test(spark, sf001).collect())
    second = Counter(tuple(r) for r in M.split_train_test(spark, sf001).collect())
    assert first == second
    n = sum(first.values())
    test = sum(c for (_, side), c in first.items() if side == "test")
    assert abs(test / n - 0.1) <= 4 * (0.09 / n) ** 0.5
