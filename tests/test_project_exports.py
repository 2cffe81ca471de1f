"""Latest exports per project, the refreshed training table and scores of new exports."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabtext.operators import cleaning as C
from tabtext.plans import project_exports as X
from tabtext.plans.success_model import ModelSpec, fit_features, logistic, with_label
from tests.compare import assert_same

# A made-up campaign record that passes every cleaning rule.
RECORD = {
    "project_id": "kp1", "name": "A", "desc": "b", "goal": "100", "keywords": "a", "disable_communication": "false",
    "country": "US", "currency": "USD", "deadline": "1401000000", "state_changed_at": "1401000001",
    "created_at": "1400000000", "launched_at": "1400100000", "backers_count": "3", "final_status": "1",
}


def _records(spark, *changes):
    rows = [tuple({**RECORD, **c}[n] for n in C.RAW_COLUMNS) for c in changes]
    return spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in C.RAW_COLUMNS))


def _csv(folder, name, *changes):
    os.makedirs(folder, exist_ok=True)
    rows = [",".join({**RECORD, **c}[n] for n in C.RAW_COLUMNS) for c in changes]
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("\n".join([",".join(C.RAW_COLUMNS), *rows]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_exports_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same(X.latest_campaign_exports(spark, tables), tables, X.LATEST_CAMPAIGN_EXPORTS_SQL)


def test_latest_export_of_odd_times(spark):
    raw = _records(
        spark,
        {"state_changed_at": "oops", "name": "z"},
        {"state_changed_at": " 5.9", "name": "b"},
        {"state_changed_at": "5", "name": None},
        {"project_id": "kp2", "state_changed_at": None, "name": "false"},
    )
    got = {r["project_id"]: r["name"] for r in X.latest_exports(raw.union(raw)).collect()}
    assert got == {"kp1": "b", "kp2": None}


def test_refresh_keeps_the_latest_export_and_can_be_repeated(spark, scratch):
    stored, exports = os.path.join(scratch, "raw"), os.path.join(scratch, "exports")
    _records(spark, {}, {"project_id": "kp2"}, {"project_id": "kp3"}).write.parquet(stored)
    later = {"state_changed_at": "1500000000"}
    new = [{**later, "final_status": "0"}, {**later, "project_id": "kp2", "goal": "abc"}, {**later, "project_id": ""}]
    for name in ("first.csv", "again.csv"):
        _csv(exports, name, *new)
        out = [os.path.join(scratch, n) for n in ("table", "staging", "aside")]
        table = X.refresh_job(spark, stored, exports, *out)
        # kp2's latest export has no goal, so the project leaves the table.
        assert sorted((r["project_id"], r["final_status"]) for r in table.collect()) == [("kp1", 0), ("kp3", 1)]
        assert spark.read.parquet(out[2]).where(F.col("project_id").isNull()).count() > 0


def test_running_campaigns_are_scored(spark, scratch):
    spec = ModelSpec()
    rows = with_label(C.clean_campaigns(_records(spark, *[{"goal": str(9 + i), "final_status": str(i % 2)} for i in range(20)])), spec)
    features = fit_features(rows, spec, 5.0)
    model = os.path.join(scratch, "model")
    PipelineModel(stages=[*features.stages, logistic(1e-2).fit(features.transform(rows))]).save(model)
    _csv(os.path.join(scratch, "exports"), "new.csv", {"final_status": "false"}, {"goal": "0"}, {"deadline": "oops"}, {"country": "XX"})
    out = [os.path.join(scratch, n) for n in ("scores", "staging", "aside")]
    scored = X.score_exports_job(spark, os.path.join(scratch, "exports"), model, *out)
    assert sorted((r["record_no"], 0 <= r["probability"] <= 1, r["prediction"] == (r["probability"] > 0.3)) for r in scored.collect()) == [(1, True, True), (4, True, True)]
    assert sorted((r["record_no"], r["reason"]) for r in spark.read.parquet(out[2]).collect()) == [(2, "goal"), (3, "durations")]
