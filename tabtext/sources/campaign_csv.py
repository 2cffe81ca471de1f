"""Reading folders of raw campaign CSV exports whose headers differ from file to file.

Exports name their columns in a header line, but not all files agree: some
permute the columns after ``project_id``, drop one, or add another.  Spark's
CSV reader takes one schema for all files, so every file is read with a wide
all-text schema and no header; the first record of each file is its header,
and each wanted column is picked from the position its own header gives it.

The first lines come from one pass over the files as plain text.  Then the CSV
text is parsed once, and the wanted columns are staged as Parquet.  A multi-line
CSV file is read whole by one task, so its records carry consecutive
``monotonically_increasing_id`` values in file order; the lowest of a file, found
in the staged table, numbers its records.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.runtime import cut_lineage, join_small, work_dir
from tabtext.sources.files import MISSING_MARKER, read_parquet, write_parquet

# Plain and compressed exports, whatever the case of the extension.
EXPORT_FILES = "*.[cC][sS][vV]*"


def _fixed_path(root: str) -> str:
    """The folder part of ``root`` before its first glob pattern, without scheme and host."""
    match = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(/.*)$", root)
    path = (match.group(2) if match else os.path.abspath(root)).rstrip("/") + "/"
    pattern = re.search(r"[*?\[{]", path)
    return path[: path.rindex("/", 0, pattern.start()) + 1] if pattern else path


def _relative_name(file_path: Column, root: str) -> Column:
    """The decoded file path below ``root``, or the whole path if it lies elsewhere."""
    path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    folder = _fixed_path(root)
    at = F.instr(path, folder)
    return F.when(at > 0, F.substring(path, at + len(folder), F.length(path))).otherwise(path)


def _headers(spark: SparkSession, root: str, glob: str) -> tuple[DataFrame, str]:
    """``_path`` and ``header`` (names in order) of every file, and a schema as wide as the widest."""
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(root)
    starts = lines.where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != "")).select(
        F.col("_metadata.file_path").alias("_path"), F.monotonically_increasing_id().alias("id"), "value"
    )
    first = cut_lineage(starts.groupBy("_path").agg(F.min_by("value", "id").alias("line")))
    width = first.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
    schema = ", ".join(f"_c{i} string" for i in range(width))
    names = F.from_csv(F.ltrim("line", F.lit("\ufeff")), F.lit(schema), {"escape": '"', "maxColumns": str(max(20480, width))})
    return first.select("_path", F.array(*[names[f"_c{i}"] for i in range(width)]).alias("header")), schema


def read_campaign_exports(
    spark: SparkSession,
    root: str,
    columns: list[str],
    glob: str = EXPORT_FILES,
    null_value: str = MISSING_MARKER,
    staging_path: str | None = None,
) -> DataFrame:
    """Raw campaign records from a folder of CSV exports, columns matched by header name.

    Output: ``file_name``, ``record_no`` and one text column per name in
    ``columns``.  ``file_name`` is the path relative to ``root``, or to its part
    before the first glob pattern.  ``record_no`` counts records from 1, not
    physical lines, and no blank ones; the header is none.  A column absent from
    a file's header is NULL for its records; header columns not in ``columns``
    are dropped; short records are padded with NULL and long ones cut.
    ``null_value`` and unquoted empty fields are NULL.

    The records replace what is at ``staging_path``, by default a new folder, and
    the result reads them from there.
    """
    headers, schema = _headers(spark, root, glob)
    raw = (
        spark.read.schema(schema)
        .option("header", False)
        .option("nullValue", null_value)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("maxColumns", max(20480, schema.count(",") + 1))
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .csv(root)
    )
    fields = F.array(*[F.col(c) for c in raw.columns])
    records = raw.select(F.col("_metadata.file_path").alias("_path"), F.monotonically_increasing_id().alias("_id"), fields.alias("fields"))

    def field(name: str) -> Column:
        place = F.array_position("header", F.lit(name)).cast("int")
        return F.when(place > 0, F.try_element_at("fields", place)).alias(name)

    picked = join_small(records, headers, "_path").select("_path", "_id", *map(field, columns))
    staged = read_parquet(spark, write_parquet(picked, staging_path or work_dir(spark, "csv-records")))
    firsts = cut_lineage(staged.groupBy("_path").agg(F.min("_id").alias("_first")))
    return (
        join_small(staged, firsts, "_path")
        .where("_id > _first")
        .select(_relative_name(F.col("_path"), root).alias("file_name"), (F.col("_id") - F.col("_first")).alias("record_no"), *columns)
    )
