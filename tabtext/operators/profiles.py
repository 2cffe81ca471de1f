"""Table profiles: shape, numeric summaries, value and pair frequencies.

Every profile is one aggregate: Spark computes a partial result in each map
task and merges them, so a profile of a 100 TB table moves only one row per
task (shape, summaries) or one row per group and task (frequencies).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (bigint) and ``columns`` (int)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "columns", F.lit(len(df.columns)).cast("int")
    )


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: non-null ``count``, ``mean``, sample ``stddev``, ``min``, ``max``.

    A single aggregate computes all statistics; the result is then turned
    into one typed row per column.
    """
    stats = []
    for c in columns:
        stats += [
            F.count(c).alias(f"{c}__count"),
            F.avg(c).cast("double").alias(f"{c}__mean"),
            F.stddev_samp(c).cast("double").alias(f"{c}__stddev"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    wide = df.agg(*stats)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def value_counts(df: DataFrame, columns: list[str], order: list[Column] | None = None) -> DataFrame:
    """Rows per distinct value (tuple) of ``columns``, NULL being a group of its own.

    Sorted by count descending, then the values ascending with NULLs last,
    so the report has a total order.
    """
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("count"))
    order = order or [F.desc("count")] + [F.col(c).asc_nulls_last() for c in columns]
    return counts.orderBy(*order)


def counts_by_reason(df: DataFrame, reason: Column, reasons: list[str]) -> DataFrame:
    """Rows per reason, every reason present (0 when none), in the order of ``reasons``."""
    wide = df.agg(
        *[F.count(F.when(reason == F.lit(r), F.lit(1))).alias(f"r{i}") for i, r in enumerate(reasons)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(r).alias("reason"), F.col(f"r{i}").cast("bigint").alias("rows"))
            for i, r in enumerate(reasons)
        ]
    )
    return wide.select(F.inline(rows))
