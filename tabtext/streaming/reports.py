"""Streaming jobs run over the tables folder: each table file is a landing file of the stream.

Each function starts the stream with fresh checkpoint and output folders,
processes everything available, and returns the job's final result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabtext.plans.campaign_model import model_run
from tabtext.plans.campaign_reports import CLEAN_CAMPAIGNS_SQL, COUNTRY_CURRENCY_PAIRS_SQL
from tabtext.plans.project_reports import PROJECTS_SQL
from tabtext.plans.word_reports import WORD_COUNT_SQL
from tabtext.runtime import work_dir
from tabtext.sources.files import read_parquet, read_table
from tabtext.streaming import jobs as J

# Final results of the streams equal these batch statements over the whole tables.
STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL
STREAM_CLEAN_CAMPAIGNS_SQL = CLEAN_CAMPAIGNS_SQL
STREAM_COUNTRY_CURRENCY_PAIRS_SQL = COUNTRY_CURRENCY_PAIRS_SQL
STREAM_TRAINING_TABLE_SQL = PROJECTS_SQL
STREAM_CLASS_BALANCE_SQL = (
    "SELECT final_status, count(*)::BIGINT AS count FROM (" + CLEAN_CAMPAIGNS_SQL + ") GROUP BY final_status"
)


def _source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table as a stream of its Parquet files, one file or a folder of part files."""
    schema = read_table(spark, tables_dir, name).schema
    # In braces the name is a pattern; a stream takes single files only by pattern.
    return J.read_stream(spark, os.path.join(tables_dir, f"{{{name}.parquet}}"), schema)


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return os.path.join(base, "checkpoint"), os.path.join(base, "out")


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts over ``text_lines`` as a stream; the final counts."""
    checkpoint, out = _folders(spark, "stream-word-count")
    J.running_aggregate(J.word_counts(_source(spark, tables_dir, "text_lines")), checkpoint, out).awaitTermination()
    return J.current_result(spark, out, ["word"])


def stream_clean_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned campaign records appended as they arrive; the written table."""
    checkpoint, out = _folders(spark, "stream-clean-campaigns")
    J.append_parquet(J.cleaned(_source(spark, tables_dir, "campaigns")), checkpoint, out).awaitTermination()
    return read_parquet(spark, out)


def stream_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running rows per valid label of the cleaned records; the final counts."""
    checkpoint, out = _folders(spark, "stream-class-balance")
    J.running_aggregate(J.label_counts(_source(spark, tables_dir, "campaigns")), checkpoint, out).awaitTermination()
    return J.current_result(spark, out, ["final_status"])


def stream_country_currency_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running rows per repaired (country2, currency2) pair; the final counts."""
    checkpoint, out = _folders(spark, "stream-country-currency")
    J.running_aggregate(J.pair_counts(_source(spark, tables_dir, "campaigns")), checkpoint, out).awaitTermination()
    return J.current_result(spark, out, ["country2", "currency2"])


def stream_score_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving campaigns cleaned and scored by the saved success model; the written scores."""
    model = os.path.join(model_run(spark, tables_dir), "model")
    checkpoint, out = _folders(spark, "stream-score-campaigns")
    J.append_parquet(J.scored(_source(spark, tables_dir, "campaigns"), model), checkpoint, out).awaitTermination()
    return read_parquet(spark, out)


def stream_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table over campaign exports that arrive as a stream, late and repeated ones included."""
    checkpoint, out = _folders(spark, "stream-training-table")
    J.keep_training_table(_source(spark, tables_dir, "campaigns"), checkpoint, out).awaitTermination()
    return J.current_training_table(spark, out)
