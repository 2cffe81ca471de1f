"""Checks and repairs over the physical lines of CSV export files.

Input is one row per physical line: ``file_name``, ``line_no``, ``line``.
A file delivered twice carries each line twice; every operator here treats
``(file_name, line_no)`` as the line's identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.functions.text import repair_quotes


def header_check(lines: DataFrame, expected: list[str]) -> DataFrame:
    """Compare the header (line 1, split at commas) of every file with ``expected``.

    One row per file: ``header`` in file order, ``missing`` expected names
    absent from it (expected order), ``extra`` names not expected (header
    order), ``ok`` when nothing is missing, and ``lines``, the number of
    distinct line numbers.  One aggregate per file, so a file of any size
    costs one partial row per task.
    """
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_first"),
        F.count_distinct("line_no").alias("lines"),
    )
    want = F.array(*[F.lit(c) for c in expected])
    header = F.split(F.coalesce(F.col("_first"), F.lit("")), ",", -1)
    checked = per_file.withColumn("header", header)
    missing = F.filter(want, lambda c: ~F.array_contains(F.col("header"), c))
    extra = F.filter(F.col("header"), lambda c: ~F.array_contains(want, c))
    return checked.select(
        "file_name",
        "header",
        missing.alias("missing"),
        extra.alias("extra"),
        (F.size(missing) == 0).alias("ok"),
        F.col("lines").cast("bigint"),
    )


def repaired_quote_lines(lines: DataFrame) -> DataFrame:
    """Each line once, with ``replaced``: every run of two or more ``"`` turned into one space."""
    unique = lines.dropDuplicates(["file_name", "line_no"])
    return unique.select("file_name", "line_no", "line", repair_quotes(F.col("line")).alias("replaced"))
