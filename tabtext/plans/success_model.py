"""Training, tuning, saving and scoring the campaign success classifier.

The model is an MLlib ``PipelineModel`` of built-in stages only: a SQL
tokenizer, optional stop-word removal, term counts, their IDF weights, category
indexes, VectorAssembler and LogisticRegression.  It is saved and loaded with
MLlib's own writers, so batch and streaming scoring use the very same stages.

The driver holds the vocabulary, the category values and the coefficients.
``ModelSpec`` states how many it may hold; training stops with a message rather
than leave out a term that qualifies.

Tuning fits 16 candidates (4 ``reg_param`` x 4 ``min_df``) on 70% of the
training rows and scores weighted F1 on the other 30%, then refits the best
on all training rows.  One pass over the rows counts the terms for every
``min_df``.  A pass over the rows improves several candidates at once, most of
them beginning from the result of a similar one, as does the refit.

Splits are seeded hashes of the column ``row_pos``, the raw record's position,
so training again on the same raw files tests the same rows.  A table without
that column is split by its own row positions.

A run writes its model and reports under one folder: ``model``,
``summary``, ``grid_metrics`` and ``test_predictions``.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.functions.text import TOKENS_SQL
from tabtext.operators import evaluation as E
from tabtext.operators.logistic import fit_together, moments, outcome_counts
from tabtext.operators.tokens import stop_words_remover, token_frequencies
from tabtext.sources.files import read_parquet, with_row_position, write_parquet

REG_PARAMS = [1e-8, 1e-6, 1e-4, 1e-2]
MIN_DFS = [55.0, 75.0, 85.0, 95.0]
THRESHOLD = 0.3
MAX_ITER = 300
TOLERANCE = 1e-6
TEST_SEED = 20170401
VALIDATION_SEED = 20170402
CATEGORY_COLUMNS = ["country2", "currency2"]
# Least training rows per partition: sparse text rows, a few kilobytes each.
ROWS_PER_PARTITION = 20000
NUMERIC_COLUMNS = ["days_campaign", "hours_prepa", "goal"]


@dataclass
class ModelSpec:
    """What the classifier reads, and how many terms and category values the driver may hold."""

    text_col: str = "text"
    label_col: str = "final_status"
    id_col: str = "project_id"
    numeric_cols: list[str] = field(default_factory=lambda: list(NUMERIC_COLUMNS))
    category_cols: list[str] = field(default_factory=lambda: list(CATEGORY_COLUMNS))
    stop_words: bool = False
    remove_singletons: bool = True
    max_terms: int = 1 << 18
    max_categories: int = 1 << 16


def _indexed(column: str) -> str:
    return f"{column.removesuffix('2')}_indexed"


def _collect_bounded(rows: DataFrame, limit: int, message: str) -> list:
    found = rows.limit(limit + 1).collect()
    if len(found) > limit:
        raise ValueError(message)
    return found


def category_values(df: DataFrame, spec: ModelSpec) -> list[list[str]]:
    """The values of each category column by falling frequency, ties by value."""
    pairs = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value")) for i, c in enumerate(spec.category_cols)])
    counts = df.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("place", "value").count()
    message = f"more than {spec.max_categories} values in {', '.join(spec.category_cols)}; group them or raise max_categories"
    found = sorted(_collect_bounded(counts, spec.max_categories, message), key=lambda r: (-r["count"], r["value"]))
    return [[r["value"] for r in found if r["place"] == i] for i in range(len(spec.category_cols))]


def fit_grid_features(df: DataFrame, spec: ModelSpec, min_dfs: list[float]) -> dict[float, PipelineModel]:
    """Fitted feature stages for every ``min_df``, from one count of the terms.

    ``min_df`` is a number of rows, or below 1 a share of them.  Corpus
    singletons never enter a vocabulary when ``remove_singletons`` is set.  If
    no term qualifies, the text's features are one constant zero, so the other
    features and the intercept carry the model.
    """
    n = df.count()
    least = {m: m if m >= 1 else m * n for m in min_dfs}
    stages = [SQLTransformer(statement=f"SELECT *, {TOKENS_SQL.format(col=spec.text_col)} AS tokens FROM __THIS__")]
    if spec.stop_words:
        stages.append(stop_words_remover("tokens", "tokens_kept"))
    tokens = "tokens_kept" if spec.stop_words else "tokens"
    terms = token_frequencies(PipelineModel(stages=stages).transform(df.select(spec.text_col)), tokens)
    terms = terms.where((F.col("documents") >= min(least.values())) & (F.col("occurrences") > int(spec.remove_singletons)))
    message = f"more than {spec.max_terms} terms are in at least {min(min_dfs):g} rows; raise min_df (below 1 it is a share of the rows) or max_terms"
    found = sorted(_collect_bounded(terms, spec.max_terms, message), key=lambda r: (-r["documents"], r["token"]))

    last, inputs = [], ["tfidf", *spec.numeric_cols]
    if spec.category_cols:
        names = [_indexed(c) for c in spec.category_cols]
        last.append(StringIndexerModel.from_arrays_of_labels(category_values(df, spec), spec.category_cols, names, handleInvalid="keep"))
        inputs += names
    last.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error"))

    def text_features(enough: float) -> list:
        kept = [r for r in found if r["documents"] >= enough]
        if not kept:
            return [SQLTransformer(statement="SELECT *, 0.0D AS tfidf FROM __THIS__")]
        weights = Vectors.dense([math.log((n + 1) / (r["documents"] + 1)) for r in kept])
        return [
            CountVectorizerModel.from_vocabulary([r["token"] for r in kept], inputCol=tokens, outputCol="tf"),
            ElementwiseProduct(scalingVec=weights, inputCol="tf", outputCol="tfidf"),
        ]

    return {m: PipelineModel(stages=[*stages, *text_features(enough), *last]) for m, enough in least.items()}


def vocabulary_of(features: PipelineModel) -> list[str]:
    """The terms that fitted feature stages count, none if no term qualified."""
    return next((stage.vocabulary for stage in features.stages if hasattr(stage, "vocabulary")), [])


def fit_features(df: DataFrame, spec: ModelSpec, min_df: float) -> PipelineModel:
    """Fitted feature stages for one ``min_df``."""
    return fit_grid_features(df, spec, [min_df])[min_df]


def logistic(reg_param: float, threshold: float = THRESHOLD) -> LogisticRegression:
    """L2 logistic regression with intercept and standardised features, predicting 1 when P(1) > threshold."""
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=MAX_ITER,
        tol=TOLERANCE,
        fitIntercept=True,
        standardization=True,
        threshold=threshold,
        family="binomial",
    )


def with_label(df: DataFrame, spec: ModelSpec) -> DataFrame:
    return df.withColumn("label", F.col(spec.label_col).cast("double"))


def positive_probability(df: DataFrame) -> DataFrame:
    """Add ``p1``: the model's probability of class 1."""
    return df.withColumn("p1", vector_to_array(F.col("probability")).getItem(1))


def fit_regression(rows: DataFrame, reg_param: float, start: tuple[np.ndarray, float] | None = None) -> LogisticRegressionModel:
    """MLlib's model of ``logistic(reg_param)``, found from the coefficients and intercept of ``start``.

    MLlib itself always begins at zero.  It gets the coefficients found here as
    bounds, so that one pass over the rows gives its model.
    """
    estimator = logistic(reg_param)
    rows = rows.select("features", "label", F.lit(0).alias("first_fit")).persist(StorageLevel.MEMORY_AND_DISK)
    known = moments(rows, 1)
    if 0 < known.ones[0] < 1:
        begin = start and (start[0][:, None], np.array([start[1]]))
        coefficients, intercepts = fit_together(rows, known, [reg_param], np.ones(known.mean.shape, bool), MAX_ITER, TOLERANCE, start=begin)
        weights, intercept = Matrices.dense(1, len(coefficients), coefficients[:, 0].tolist()), Vectors.dense(intercepts)
        estimator.setLowerBoundsOnCoefficients(weights).setUpperBoundsOnCoefficients(weights)
        estimator.setLowerBoundsOnIntercepts(intercept).setUpperBoundsOnIntercepts(intercept).setMaxIter(0)
    model = estimator.fit(rows)
    rows.unpersist()
    for side in ("lower", "upper"):
        for values in ("Coefficients", "Intercepts"):
            model.clear(model.getParam(f"{side}BoundsOn{values}"))
    model.set(model.maxIter, MAX_ITER)
    return model


def _tune(fit_rows: DataFrame, valid_rows: DataFrame, spec: ModelSpec, reg_params, min_dfs):
    """Validation F1 of every (reg_param, min_df) candidate, and the best one's coefficients by term and its other ones.

    Vocabularies start with their most frequent terms, so each one is the
    beginning of the widest, whose features serve every candidate.  The first
    fit has the widest vocabulary and the least penalty.  From its result begin
    those of least penalty on the other vocabularies, and those of the largest
    one, which differ from all others; the rest begin from their vocabulary's.
    """
    features = fit_grid_features(fit_rows, spec, min_dfs)
    terms = {m: len(vocabulary_of(stages)) for m, stages in features.items()}
    widest = max(terms, key=terms.get)
    candidates = [(float(r), float(m)) for m in features for r in reg_params]
    least, largest = float(min(reg_params)), float(max(reg_params))
    leaders = {m: candidates.index((least, m)) for _, m in candidates}
    first = leaders[float(widest)]
    after = [first if i == leaders[m] or r == largest else leaders[m] for i, (r, m) in enumerate(candidates)]
    after[first] = None
    place = np.arange(max(terms[widest], 1) + len(spec.numeric_cols) + len(spec.category_cols))[:, None]
    used = (place < [terms[m] for _, m in candidates]) | (place >= max(terms[widest], 1))
    fit_set, valid_set = (features[widest].transform(rows).select("features", "label") for rows in (fit_rows, valid_rows))
    fit_set = fit_set.withColumn("first_fit", F.lit(0)).persist(StorageLevel.MEMORY_AND_DISK)
    penalties = [r for r, _ in candidates]
    models = fit_together(fit_set, moments(fit_set, len(candidates)), penalties, used, MAX_ITER, TOLERANCE, after)
    fit_set.unpersist()
    scores = E.f1_of_counts(outcome_counts(valid_set, *models, THRESHOLD))
    best = int(np.argmax(scores))  # first of the grid order among ties
    coefficients, intercept = models[0][:, best], models[1][best]
    by_term = dict(zip(vocabulary_of(features[widest]), coefficients.tolist()))
    others = coefficients[max(terms[widest], 1) :]
    return [(r, m, float(f1)) for (r, m), f1 in zip(candidates, scores)], (by_term, others, intercept)


def training_partitions(n_rows: int, cores: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions for the training rows: one for every ``rows_per_partition``, at most one per core.

    In every step of a fit each partition sends a gradient as long as the
    vocabulary.  More partitions than cores would add to that traffic without
    making a step faster; their rows are read block by block, not at once.
    """
    return max(1, min(cores, -(-n_rows // rows_per_partition)))


def concurrent_fits(partitions: int, cores: int) -> int:
    """How many fits of so many partitions run together: about two tasks for every core, at least one fit."""
    return max(1, 2 * cores // partitions)


def train_job(
    cleaned_path: str,
    run_path: str,
    spark: SparkSession,
    spec: ModelSpec | None = None,
    reg_params: list[float] | None = None,
    min_dfs: list[float] | None = None,
    test_seed: int = TEST_SEED,
    validation_seed: int = VALIDATION_SEED,
    report=print,
) -> DataFrame:
    """Train, tune and save the classifier from a cleaned Parquet table.

    Writes ``model`` (replacing earlier output), ``grid_metrics``,
    ``test_predictions`` and ``summary`` under ``run_path`` and returns the
    one-row summary: chosen ``reg_param`` and ``min_df``, their
    ``validation_f1``, ``test_f1`` and the train and test row counts.
    The test F1 and the confusion matrix (at most one line per label and
    prediction pair) go to ``report``.
    """
    spec = spec or ModelSpec()
    reg_params = reg_params or REG_PARAMS
    min_dfs = min_dfs or MIN_DFS
    table = read_parquet(spark, cleaned_path)
    rows = with_label(table if "row_pos" in table.columns else with_row_position(table), spec)
    rows = rows.withColumn("split", E.split_column(F.col("row_pos"), test_seed, 0.1))
    rows = rows.withColumn("fold", E.split_column(F.col("row_pos"), validation_seed, 0.3, ("fit", "validation")))
    parts = training_partitions(table.count(), spark.sparkContext.defaultParallelism)
    rows = rows.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")

    results, (by_term, others, intercept) = _tune(
        train.where(F.col("fold") == "fit"),
        train.where(F.col("fold") == "validation"),
        spec,
        reg_params,
        min_dfs,
    )
    best = max(results, key=lambda r: r[2])  # first of the grid order among ties
    grid = spark.createDataFrame(
        [(r, m, f, (r, m, f) == best) for r, m, f in results],
        "reg_param double, min_df double, validation_f1 double, best boolean",
    )
    write_parquet(grid, os.path.join(run_path, "grid_metrics"))

    features = fit_features(train, spec, best[1])
    begin = np.array([by_term.get(term, 0.0) for term in vocabulary_of(features)] or [0.0])
    lr_model = fit_regression(features.transform(train), best[0], (np.append(begin, others), intercept))
    model = PipelineModel(stages=list(features.stages) + [lr_model])
    model.write().overwrite().save(os.path.join(run_path, "model"))

    scored = positive_probability(model.transform(test))
    predictions = scored.select(
        spec.id_col,
        F.col("label").alias(spec.label_col),
        F.col("p1").alias("probability"),
        F.col("prediction").cast("double"),
        "row_pos",
    )
    write_parquet(predictions, os.path.join(run_path, "test_predictions"))
    saved = read_parquet(spark, os.path.join(run_path, "test_predictions"))
    confusion = E.confusion_matrix(saved, spec.label_col, "prediction")
    test_f1 = E.f1_value(saved, spec.label_col, "prediction")
    lines = [f"test weighted F1 {test_f1:.6f} (reg_param {best[0]:g}, min_df {best[1]:g}, validation F1 {best[2]:.6f})"]
    for row in confusion.orderBy(spec.label_col, "prediction").collect():
        lines.append(f"  {spec.label_col}={row[0]:g} prediction={row[1]:g} rows={row[2]}")
    report("\n".join(lines))  # at once, as another model may be trained at the same time
    counts = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    summary = spark.createDataFrame(
        [(best[0], best[1], best[2], test_f1, int(counts.get("train", 0)), int(counts.get("test", 0)))],
        "reg_param double, min_df double, validation_f1 double, test_f1 double, train_rows bigint, test_rows bigint",
    )
    write_parquet(summary, os.path.join(run_path, "summary"))
    rows.unpersist()
    return read_parquet(spark, os.path.join(run_path, "summary"))


def score(model_path: str, rows: DataFrame, *id_cols: str) -> DataFrame:
    """Score rows with a saved model: ``id_cols`` (``project_id``), ``probability`` of class 1 and ``prediction``."""
    model = PipelineModel.load(model_path)
    scored = positive_probability(model.transform(rows))
    return scored.select(*(id_cols or ["project_id"]), F.col("p1").alias("probability"), F.col("prediction").cast("double"))


def fit_logistic_coefficients(rows: DataFrame, spec: ModelSpec, min_df: float, reg_param: float) -> DataFrame:
    """Fit features and the regression on all ``rows``; one row per feature name plus ``(intercept)``.

    Feature names are the vocabulary terms followed by ``#`` and the numeric
    and category column names, in the order of the assembled vector.  The
    driver holds one coefficient for each, at most ``max_terms`` and a few.
    """
    spark = rows.sparkSession
    labelled = with_label(rows, spec)
    features = fit_features(labelled, spec, min_df)
    model = logistic(reg_param).fit(features.transform(labelled))
    names = list(vocabulary_of(features)) + [f"#{c}" for c in [*spec.numeric_cols, *map(_indexed, spec.category_cols)]]
    coefs = model.coefficients.toArray().tolist()
    data = list(zip(names, coefs)) + [("(intercept)", float(model.intercept))]
    return spark.createDataFrame(data, "feature string, coefficient double")
