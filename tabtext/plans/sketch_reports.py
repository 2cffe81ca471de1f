"""Bounded-memory estimates over the word corpus and the cleaned campaign goals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtext.operators import cleaning as C
from tabtext.operators import sketches as S
from tabtext.operators import words as W
from tabtext.runtime import spread
from tabtext.sources.files import read_table

# Quantiles reported for the funding goal.
GOAL_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words of ``text_lines``."""
    return S.approx_distinct(W.words(spread(read_table(spark, tables_dir, "text_lines"))), "word")


def approx_word_counts(spark: SparkSession, tables_dir: str, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Words that may make up ``support`` of all words, with counts from mergeable summaries."""
    return S.frequent_values(W.words(spread(read_table(spark, tables_dir, "text_lines"))), "word", support, error)


def approx_goal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the goal over the cleaned campaigns (rank error 1e-4)."""
    clean = C.clean_campaigns(spread(read_table(spark, tables_dir, "campaigns")))
    return S.approx_quantiles(clean, "goal", GOAL_QUANTILES)
