"""File readers and writers.

All readers take paths as arguments and return lazy DataFrames; Catalyst
prunes columns and pushes filters into the Parquet scans.  Writers replace
earlier output, as the cleaning and scoring jobs require.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Marker an export writes for a missing value.  ``False`` is not it.
MISSING_MARKER = "false"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept in ``folder`` as ``<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet from a file, a folder of part files or a glob such as ``dir/*.parquet``."""
    return spark.read.parquet(path)


def with_row_position(df: DataFrame, name: str = "row_pos") -> DataFrame:
    """Add a stable 64-bit row identity from the Parquet scan's file path and row index.

    The value is the same every time the scan is recomputed and does not
    depend on how the data is later partitioned, so seeded splits and joins
    keyed on it survive executor loss.  ``df`` must be a direct Parquet scan
    (possibly with narrow operations on top).
    """
    return df.withColumn(
        name, F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    )


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row per line of the text files at ``path``, blank lines included (``value``)."""
    df = spark.read.text(path)
    if with_file:
        df = df.withColumn("file_name", F.col("_metadata.file_path"))
    return df


def read_csv_strings(
    spark: SparkSession,
    path: str,
    header: bool = True,
    null_value: str = MISSING_MARKER,
    quote_escape: str = '"',
    multi_line: bool = True,
    schema: str | None = None,
) -> DataFrame:
    """Read header CSV with every column as text and ``null_value`` read as NULL.

    ``quote_escape='"'`` reads doubled quotes inside quoted fields and
    ``multi_line`` keeps quoted line breaks inside their field.  An unquoted
    empty field is NULL, a quoted empty one is ``""``; short records are
    padded with NULLs and long ones cut.  Types are never inferred.
    """
    reader = (
        spark.read.option("header", header)
        .option("nullValue", null_value)
        .option("escape", quote_escape)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("inferSchema", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as unpartitioned Parquet, replacing earlier output; returns ``path``."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str, header: bool = False) -> str:
    """Write ``df`` as CSV (headerless by default), replacing earlier output.

    Values are written exactly: no whitespace is trimmed, quotes inside
    values are doubled, and empty strings are quoted so they read back as
    ``""`` rather than NULL.
    """
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
