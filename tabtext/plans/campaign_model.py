"""Reports of the campaign success model, each reading the tables and one training run.

The two training jobs clean the data and train anew at every call.  Later
reports (grid metrics, test predictions, confusion matrix, F1, scores) read the
outputs of the session's latest run on the same input files, so they all
describe the same model.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.operators import cleaning as C
from tabtext.operators import evaluation as E
from tabtext.plans.campaign_reports import clean_job
from tabtext.plans.success_model import (
    MIN_DFS,
    REG_PARAMS,
    TEST_SEED,
    ModelSpec,
    fit_logistic_coefficients,
    score,
    train_job,
)
from tabtext.runtime import spread, work_dir
from tabtext.sources.files import read_parquet, read_table, with_row_position, write_parquet


# Folder of the latest run of this session for each variant and state of the input files.
_runs: dict[tuple[str, str, str], str] = {}
# The latest cleaned table of this session for each state of the input files; models trained at the same time share it.
_cleaned: dict[tuple[str, str], str] = {}
_cleaning = threading.Lock()


def _input_state(spark: SparkSession, tables_dir: str) -> str:
    """Changes when a file of the raw table is added, removed or rewritten."""
    meta = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    files = read_table(spark, tables_dir, "campaigns").select(F.xxhash64(*meta).alias("file")).distinct()
    row = files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(20,0)"))).first()
    return f"{os.path.abspath(tables_dir)} {row[0]} {row[1]}"


def model_run(spark: SparkSession, tables_dir: str, stop_words: bool = False, retrain: bool = False) -> str:
    """Folder of a training run on the present data of ``tables_dir``.

    A run of this session is used again if the input files are still the same,
    unless ``retrain`` asks for a new one.  So is its cleaned table, also for
    the other variant.
    """
    variant = "stop-words" if stop_words else "singletons"
    app, state = spark.sparkContext.applicationId, _input_state(spark, tables_dir)
    key = (app, variant, state)
    if retrain or key not in _runs:
        run = work_dir(spark, f"success-model-{variant}")
        with _cleaning:
            if retrain or (app, state) not in _cleaned:
                cleaned = os.path.join(run, "cleaned")
                clean_job(spread(with_row_position(read_table(spark, tables_dir, "campaigns"))), cleaned, keep=["row_pos"])
                _cleaned[app, state] = cleaned
            cleaned = _cleaned[app, state]
        train_job(cleaned, run, spark, ModelSpec(stop_words=stop_words, remove_singletons=not stop_words))
        _runs[key] = run
    return _runs[key]


def train_success_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, tune and save the model; one summary row with validation and test F1."""
    return read_parquet(spark, os.path.join(model_run(spark, tables_dir, retrain=True), "summary"))


def train_success_model_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``train_success_model`` with English stop words removed from the tokens."""
    return read_parquet(spark, os.path.join(model_run(spark, tables_dir, stop_words=True, retrain=True), "summary"))


def grid_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation F1 of every tuning candidate, the chosen one marked."""
    return read_parquet(spark, os.path.join(model_run(spark, tables_dir), "grid_metrics"))


def grid_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidates the tuning run evaluated, by reg_param then min_df."""
    return grid_metrics(spark, tables_dir).select("reg_param", "min_df").orderBy("reg_param", "min_df")


def test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out test rows scored by the tuned model."""
    return read_parquet(spark, os.path.join(model_run(spark, tables_dir), "test_predictions")).drop("row_pos")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows per (final_status, prediction)."""
    return E.confusion_matrix(test_predictions(spark, tables_dir)).orderBy("final_status", "prediction")


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted F1 of the test predictions."""
    return E.weighted_f1(E.confusion_matrix(test_predictions(spark, tables_dir)))


def score_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every cleaned campaign with the saved model and write the scores as Parquet."""
    model = os.path.join(model_run(spark, tables_dir), "model")
    clean = C.clean_campaigns(spread(read_table(spark, tables_dir, "campaigns")))
    out = work_dir(spark, "scored-campaigns")
    return read_parquet(spark, write_parquet(score(model, clean), out))


def fit_logistic(spark: SparkSession, tables_dir: str, min_df: float = 55.0, reg_param: float = 1e-4) -> DataFrame:
    """Coefficients of the regression fitted on every cleaned campaign's features."""
    rows = C.clean_campaigns(spread(read_table(spark, tables_dir, "campaigns")))
    return fit_logistic_coefficients(rows, ModelSpec(), min_df, reg_param)


def split_train_test(spark: SparkSession, tables_dir: str, seed: int = TEST_SEED) -> DataFrame:
    """Every cleaned campaign with its seeded 90/10 ``split``, the one that training uses."""
    raw = spread(with_row_position(read_table(spark, tables_dir, "campaigns")))
    clean = C.clean_campaigns(raw, keep=["row_pos"])
    return clean.select("project_id", E.split_column(F.col("row_pos"), seed, 0.1).alias("split"))


__all__ = [
    "MIN_DFS",
    "REG_PARAMS",
    "confusion_matrix",
    "fit_logistic",
    "grid_candidates",
    "grid_metrics",
    "model_run",
    "score_campaigns",
    "split_train_test",
    "test_predictions",
    "train_success_model",
    "train_success_model_stop_words",
    "weighted_f1",
]
