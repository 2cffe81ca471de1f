"""Ordering operators that stay distributed.

``top_k`` is planned as ``TakeOrderedAndProject``: each partition keeps its
best k rows and only those reach the final merge.  ``top_k_per_group`` is a
``row_number`` filter, which Spark plans with a partial ``WindowGroupLimit``
before the shuffle, so even a group holding a third of all rows sends at most
k rows per map partition.  ``global_rank`` numbers every row of a total order
without funnelling the data through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabtext.runtime import cut_lineage


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order`` (give a total order for repeatable output)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered 1..k in ``rank_col``."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n under a total ``order``, as a distributed job.

    The rows are range-partitioned and sorted (a distributed sort), tagged
    with their partition and position, and saved to the checkpoint folder so
    the sampled range bounds cannot change on recomputation.  A table of
    per-partition row counts -- one row per partition, so its size is bounded
    by the partition count -- gives each partition its offset.
    """
    sorted_rows = df.orderBy(*order)
    tagged = cut_lineage(
        sorted_rows.withColumn("_part", F.spark_partition_id()).withColumn(
            "_pos", F.monotonically_increasing_id()
        )
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_pos", "_offset")
    )
