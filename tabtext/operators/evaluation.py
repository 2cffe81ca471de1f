"""Splits and classification metrics as DataFrame operations.

Splits hash a seed with a stable row identity, so a row's side never changes
when the data is recomputed after an executor loss or partitioned
differently, and no rows are sampled or dropped.  Metrics are aggregates
over predictions; the confusion matrix has at most one row per
(label, prediction) pair, so everything after it is tiny.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(1 << 31)


def uniform(key: Column, seed: int) -> Column:
    """A pseudo-random number in [0, 1) determined by ``seed`` and the row ``key``."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 31)) / F.lit(_SCALE)


def split_column(key: Column, seed: int, test_fraction: float = 0.1, names: tuple[str, str] = ("train", "test")) -> Column:
    """``names[1]`` for about ``test_fraction`` of rows, ``names[0]`` for the rest."""
    return F.when(uniform(key, seed) < F.lit(test_fraction), F.lit(names[1])).otherwise(F.lit(names[0]))


def confusion_matrix(predictions: DataFrame, label: str = "final_status", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return predictions.groupBy(
        F.col(label).cast("double").alias(label), F.col(prediction).cast("double").alias(prediction)
    ).agg(F.count(F.lit(1)).alias("count"))


def weighted_f1(confusion: DataFrame, label: str = "final_status", prediction: str = "prediction") -> DataFrame:
    """Support-weighted F1 over the classes present as labels (one row, ``f1``)."""
    actual = confusion.groupBy(F.col(label).alias("cls")).agg(
        F.sum("count").alias("actual"),
        F.sum(F.when(F.col(label) == F.col(prediction), F.col("count")).otherwise(0)).alias("tp"),
    )
    predicted = confusion.groupBy(F.col(prediction).alias("cls")).agg(F.sum("count").alias("predicted"))
    per_class = actual.join(predicted, "cls", "left")
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.col("tp") / F.col("actual")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    scored = per_class.select(F.col("actual"), f1.alias("f1_c"))
    return scored.agg(
        (F.sum(F.col("actual") * F.col("f1_c")) / F.sum("actual")).cast("double").alias("f1")
    )


def f1_value(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Weighted F1 of ``predictions`` as a number (one small aggregate job)."""
    row = weighted_f1(confusion_matrix(predictions, label, prediction), label, prediction).first()
    return float(row["f1"]) if row and row["f1"] is not None else 0.0


def f1_of_counts(counts: np.ndarray) -> np.ndarray:
    """Weighted F1 of each model from its rows by label and prediction (models x 2 x 2)."""
    actual, predicted = counts.sum(axis=2), counts.sum(axis=1)
    right = np.diagonal(counts, axis1=1, axis2=2)
    return (actual * 2 * right / np.maximum(actual + predicted, 1)).sum(axis=1) / np.maximum(actual.sum(axis=1), 1)
