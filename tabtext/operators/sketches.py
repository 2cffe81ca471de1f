"""Bounded-memory estimates: distinct words, frequent words, quantiles.

* Distinct values: HyperLogLog++ (``approx_count_distinct``), a fixed-size
  register array per task merged in the aggregate.
* Frequent values: Spark's frequent-items sketch, a fixed number of counters
  per task.  Sketches are merged in groups first, so no task reads those of
  all partitions.
* Quantiles: Greenwald-Khanna summaries (``percentile_approx``) with a
  chosen rank accuracy; returned values are always values of the column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups in which the sketches of map tasks are merged before the final merge.
SKETCH_GROUPS = 64


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row: the HyperLogLog++ estimate of distinct ``col`` values (``distinct_<col>s``)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(f"distinct_{col}s"))


def frequent_values(df: DataFrame, col: str, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Values whose share of all ``col`` values may reach ``support``, with estimated counts.

    With ``T`` values in all: every value with count at least ``support * T``
    is reported; a reported value has count at least ``(support - error) * T``;
    every estimate is within ``error * T`` of the exact count.  ``col`` must
    not be null.
    """
    slack = error / 2
    # An estimate is off by at most 3.5 / slots of all values; a sketch fills three quarters of its slots.
    items = math.ceil(0.75 * 3.5 / slack)
    most = math.ceil(1 / (support - error))
    groups = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("_group")).agg(
        F.expr(f"approx_top_k_accumulate(`{col}`, {items})").alias("sketch"), F.count(F.lit(1)).alias("rows")
    )
    merged = groups.agg(F.expr(f"approx_top_k_combine(sketch, {items})").alias("sketch"), F.sum("rows").alias("total"))
    found = merged.where("total > 0").select("total", F.expr(f"inline(approx_top_k_estimate(sketch, {most}))"))
    kept = found.where(F.col("count") >= (support - slack) * F.col("total"))
    return kept.select(F.col("item").alias(col), F.col("count").cast("bigint"))


def approx_quantiles(df: DataFrame, col: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """One row per ``q``: a value of ``col`` whose rank is within ``1 / accuracy`` of ``q``."""
    values = F.percentile_approx(col, [float(q) for q in qs], accuracy)
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), values.alias("v"))
    return df.agg(pairs.alias("p")).select(F.inline("p")).select(
        F.col("q"), F.col("v").cast(df.schema[col].dataType).alias(col)
    )
