"""Jobs over folders of raw campaign CSV exports and over their physical lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtext.operators import cleaning as C
from tabtext.operators.csv_exports import header_check, repaired_quote_lines
from tabtext.plans.campaign_reports import clean_job
from tabtext.runtime import work_dir
from tabtext.sources.campaign_csv import EXPORT_FILES, read_campaign_exports
from tabtext.sources.files import read_table, write_csv

CSV_HEADER_CHECK_SQL = """
WITH f AS (
  SELECT file_name, max(CASE WHEN line_no = 1 THEN line END) AS first_line,
         count(DISTINCT line_no)::BIGINT AS lines
  FROM campaign_csv_lines GROUP BY file_name
), h AS (
  SELECT file_name, string_split(coalesce(first_line, ''), ',') AS header, lines FROM f
), e AS (
  SELECT ['""" + "', '".join(C.RAW_COLUMNS) + """'] AS want
)
SELECT file_name, header,
       list_filter(want, lambda c: NOT list_contains(header, c)) AS missing,
       list_filter(header, lambda c: NOT list_contains(want, c)) AS extra,
       len(list_filter(want, lambda c: NOT list_contains(header, c))) = 0 AS ok,
       lines
FROM h, e
"""

REPAIR_CSV_QUOTES_SQL = """
SELECT DISTINCT file_name, line_no, line, regexp_replace(line, '"{2,}', ' ', 'g') AS replaced
FROM campaign_csv_lines
"""


def parse_exports(spark: SparkSession, root: str, glob: str = EXPORT_FILES, staging_path: str | None = None) -> DataFrame:
    """Raw campaign records (``file_name``, ``record_no`` and the 14 raw columns) from a CSV folder."""
    return read_campaign_exports(spark, root, C.RAW_COLUMNS, glob, staging_path=staging_path)


def clean_exports_job(
    spark: SparkSession, root: str, output_path: str, staging_path: str, reports_path: str
) -> DataFrame:
    """Read a folder of CSV exports and write the cleaned training table as Parquet.

    The text is parsed once, to ``staging_path``: a multi-line CSV can only be
    read whole, file by file, so the profiles and the cleaning read that
    columnar copy.
    """
    records = parse_exports(spark, root, staging_path=staging_path).select(*C.RAW_COLUMNS)
    return clean_job(records, output_path, reports_path)["clean_campaigns"]


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header validation of every export file in the ``campaign_csv_lines`` table."""
    return header_check(read_table(spark, tables_dir, "campaign_csv_lines"), C.RAW_COLUMNS)


def repair_csv_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote-repaired export lines, written as headerless CSV (``line``, ``replaced``)."""
    repaired = repaired_quote_lines(read_table(spark, tables_dir, "campaign_csv_lines"))
    out = work_dir(spark, "repair_csv_quotes")
    write_csv(repaired.select("line", "replaced"), out)
    return repaired
