"""Joins of rows with their groups when a few groups may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.runtime import cut_lineage


def join_groups(rows: DataFrame, groups: DataFrame, on: str, size_col: str = "size", largest: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per value of ``on`` and its number of rows.

    The ``largest`` groups are broadcast, so their rows stay where they are.
    Every other group holds less than one part in ``largest`` of all rows, and
    its rows are shuffled.  ``groups`` is read twice and should be saved.
    """
    hot = cut_lineage(groups.orderBy(F.desc(size_col), on).limit(largest))
    others = rows.join(F.broadcast(hot.select(on)), on, "left_anti").join(groups, on)
    return rows.join(F.broadcast(hot), on).unionByName(others)
