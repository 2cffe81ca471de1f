"""Streaming word counts, cleaning, label balance, country/currency pairs, scoring and the training table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabtext.operators import cleaning as C
from tabtext.operators import words as W
from tabtext.plans.project_exports import latest_exports
from tabtext.plans.success_model import positive_probability
from tabtext.sources.batch_log import SNAPSHOT_EVERY, append_batch, read_log

BATCH_COLUMN = "batch_id"


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _latest_values(log: DataFrame, value: str) -> DataFrame:
    """The row of the highest batch for every group; all columns but ``value`` and the batch are its key."""
    keys = [c for c in log.columns if c not in (value, BATCH_COLUMN)]
    latest = log.groupBy(*keys).agg(F.max_by(value, BATCH_COLUMN).alias(value), F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return latest.select(log.columns)


def running_aggregate(
    counts: DataFrame, checkpoint: str, out: str, available_now: bool = True, value: str = "count", snapshot_every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    """Run a streaming aggregate, publishing the groups each batch changed to the result log ``out``."""

    def write(batch: DataFrame, number: int) -> None:
        numbered = batch.withColumn(BATCH_COLUMN, F.lit(number).cast("long"))
        append_batch(numbered, out, number, lambda log: _latest_values(log, value), snapshot_every)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_result(spark: SparkSession, out: str, keys: list[str], value: str = "count") -> DataFrame:
    """Latest value of every group in a result log."""
    return _latest_values(read_log(spark, out), value).select(*keys, value)


def append_parquet(df: DataFrame, checkpoint: str, out: str, available_now: bool = True) -> StreamingQuery:
    """Append a stateless stream to a Parquet folder with the exactly-once file sink."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)


def word_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Running counts of every word of a stream of lines."""
    return W.word_count(lines, value_col)


def cleaned(raw: DataFrame) -> DataFrame:
    """Each arriving raw campaign record cleaned alone (rows that fail a rule give nothing)."""
    return C.clean_campaigns(raw)


def label_counts(raw: DataFrame) -> DataFrame:
    """Running rows per final_status of the cleaned records."""
    return C.clean_campaigns(raw).groupBy("final_status").agg(F.count(F.lit(1)).alias("count"))


def pair_counts(raw: DataFrame) -> DataFrame:
    """Running rows per repaired (country2, currency2) pair of all raw records."""
    typed = C.repair_fields(C.mark_missing(raw))
    return typed.groupBy("country2", "currency2").agg(F.count(F.lit(1)).alias("count"))


def scored(raw: DataFrame, model_path: str) -> DataFrame:
    """Cleaned records scored by a saved model, loaded once when the stream is defined."""
    model = PipelineModel.load(model_path)
    out = positive_probability(model.transform(C.clean_campaigns(raw)))
    return out.select("project_id", F.col("p1").alias("probability"), F.col("prediction").cast("double"))


def keep_training_table(
    raw: DataFrame, checkpoint: str, out: str, available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    """Log the latest export of every project in each batch of raw records, however late they arrive."""

    def write(batch: DataFrame, number: int) -> None:
        append_batch(latest_exports(batch), out, number, latest_exports, snapshot_every)

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_training_table(spark: SparkSession, out: str) -> DataFrame:
    """The cleaned training table over all batches so far, one row per project."""
    return C.clean_campaigns(latest_exports(read_log(spark, out)))
