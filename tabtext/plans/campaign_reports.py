"""Reports and the cleaning job over raw campaign records.

The raw records are the ``campaigns`` table: 14 text columns exactly as
exported.  ``clean_job`` is the batch job that turns them into the training
table and writes it as Parquet, with its profiles beside it; the other
functions are the individual reports, each reading the table from a folder.

Profiles are separate aggregates rather than one cached copy of the input:
each reads only the columns it needs from the columnar scan, which at scale
costs far less than materialising the whole raw table.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view
``campaigns``; ``_RAW`` holds the shared cleaning rules as SQL.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.operators import cleaning as C
from tabtext.operators import profiles as P
from tabtext.runtime import spread, work_dir
from tabtext.sources.files import read_parquet, read_table, write_parquet


def _int_sql(x: str) -> str:
    t = f"trim({x})"
    whole = f"regexp_replace({t}, '\\.[0-9]*$', '')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN "
        f"CASE WHEN regexp_full_match({whole}, '[+-]?') THEN 0 ELSE TRY_CAST({whole} AS {{T}}) END END"
    )


def int_sql(x: str, kind: str) -> str:
    """DuckDB expression for the whole number held as text in ``x``."""
    return _int_sql(x).replace("{T}", kind)


def epoch_sql(x: str) -> str:
    """DuckDB expression for the epoch seconds held as text in ``x``."""
    v = _int_sql(x).replace("{T}", "BIGINT")
    return f"CASE WHEN ({v}) BETWEEN -62135596800 AND 253402300799 THEN ({v}) END"


def _text_sql(s: str) -> str:
    return f"strftime(make_timestamp(({s}) * 1000000), '%Y-%m-%d %H:%M:%S')"


_MARKED = ",\n    ".join(
    f'NULLIF("{c}", \'false\') AS "{c}"' for c in C.RAW_COLUMNS
)

# Raw records with the missing marker applied and every derived column, unfiltered.
_RAW = f"""
WITH marked AS (
  SELECT {_MARKED}
  FROM campaigns
), typed AS (
  SELECT *,
    {_int_sql('goal').replace('{T}', 'INTEGER')} AS goal_i,
    {_int_sql('backers_count').replace('{T}', 'INTEGER')} AS backers_i,
    {_int_sql('final_status').replace('{T}', 'INTEGER')} AS status_i,
    {epoch_sql('deadline')} AS d_s,
    {epoch_sql('launched_at')} AS l_s,
    {epoch_sql('created_at')} AS c_s
  FROM marked
), derived AS (
  SELECT *,
    CAST(floor(d_s / 86400.0) - floor(l_s / 86400.0) AS INTEGER) AS days_campaign,
    CAST(CASE WHEN l_s - c_s >= 0 THEN ((l_s - c_s) * 5 + 9) // 18
              ELSE -(((c_s - l_s) * 5 + 9) // 18) END AS DOUBLE) / 1000 AS hours_prepa,
    {_text_sql('d_s')} AS deadline2,
    {_text_sql('l_s')} AS launched_at2,
    {_text_sql('c_s')} AS created_at2,
    coalesce(country, currency) AS country2,
    CASE WHEN length(currency) = 3 THEN currency END AS currency2,
    lower(name) AS name_l, lower("desc") AS desc_l, lower(keywords) AS keywords_l,
    concat_ws(' ', lower(name), lower("desc"), lower(keywords)) AS text
  FROM typed
)"""

_CLEAN_SELECT = """
SELECT project_id, name_l AS name, desc_l AS "desc", goal_i AS goal, keywords_l AS keywords,
       status_i AS final_status, country2, currency2, deadline2, launched_at2, created_at2,
       days_campaign, hours_prepa, text
FROM derived
WHERE hours_prepa >= 0 AND days_campaign >= 0 AND goal_i > 0 AND status_i IN (0, 1)
"""

# The cleaned training table as a DuckDB query (used by other modules' SQL).
CLEAN_CAMPAIGNS_SQL = _RAW + _CLEAN_SELECT

CAMPAIGN_NUMBERS_SQL = _RAW + """
SELECT project_id, goal_i AS goal, backers_i AS backers_count, status_i AS final_status FROM derived
"""

CAMPAIGN_DATES_SQL = _RAW + """
SELECT project_id, deadline2, launched_at2, created_at2 FROM derived
"""

CAMPAIGN_DURATIONS_SQL = _RAW + """
SELECT project_id, days_campaign, hours_prepa FROM derived
"""

REPAIR_COUNTRY_CURRENCY_SQL = _RAW + """
SELECT project_id, country2, currency2 FROM derived
"""

CAMPAIGN_TEXT_SQL = _RAW + """
SELECT project_id, name_l AS name, desc_l AS "desc", keywords_l AS keywords, text FROM derived
"""

FILL_MISSING_DURATIONS_SQL = _RAW + """
SELECT project_id, coalesce(goal_i, -1) AS goal, coalesce(days_campaign, -1) AS days_campaign,
       coalesce(hours_prepa, -1.0) AS hours_prepa
FROM derived
"""

RAW_TABLE_SHAPE_SQL = """
SELECT count(*)::BIGINT AS rows, 14::INTEGER AS columns FROM campaigns
"""

DESCRIBE_CAMPAIGN_NUMBERS_SQL = _RAW + """
SELECT * FROM (
  SELECT 'goal' AS "column", count(goal_i)::BIGINT AS count, avg(goal_i)::DOUBLE AS mean,
         stddev_samp(goal_i)::DOUBLE AS stddev, min(goal_i) AS min, max(goal_i) AS max FROM derived
  UNION ALL
  SELECT 'backers_count', count(backers_i)::BIGINT, avg(backers_i)::DOUBLE, stddev_samp(backers_i)::DOUBLE,
         min(backers_i), max(backers_i) FROM derived
  UNION ALL
  SELECT 'final_status', count(status_i)::BIGINT, avg(status_i)::DOUBLE, stddev_samp(status_i)::DOUBLE,
         min(status_i), max(status_i) FROM derived
)
"""

DISABLE_COMMUNICATION_COUNTS_SQL = _RAW + """
SELECT disable_communication, count(*)::BIGINT AS count FROM derived
GROUP BY disable_communication ORDER BY count DESC, disable_communication NULLS LAST
"""

CURRENCY_COUNTS_WHERE_COUNTRY_MISSING_SQL = _RAW + """
SELECT currency, count(*)::BIGINT AS count FROM derived WHERE country IS NULL
GROUP BY currency ORDER BY count DESC, currency NULLS LAST
"""

COUNTRY_CURRENCY_PAIRS_SQL = _RAW + """
SELECT country2, currency2, count(*)::BIGINT AS count FROM derived
GROUP BY country2, currency2 ORDER BY count DESC, country2 NULLS LAST, currency2 NULLS LAST
"""

CLASS_BALANCE_SQL = _RAW + """
SELECT status_i AS final_status, count(*)::BIGINT AS count FROM derived
WHERE hours_prepa >= 0 AND days_campaign >= 0 AND goal_i > 0
GROUP BY status_i ORDER BY count DESC, final_status NULLS LAST
"""

HOURS_PREPA_COUNTS_SQL = _RAW + """
SELECT hours_prepa, count(*)::BIGINT AS count FROM derived
WHERE hours_prepa >= 0 AND days_campaign >= 0
GROUP BY hours_prepa ORDER BY count DESC, hours_prepa
"""

CLEANED_TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS rows, 14::INTEGER AS columns FROM (" + CLEAN_CAMPAIGNS_SQL + ")"

REJECTED_CAMPAIGN_COUNTS_SQL = _RAW + """
, reasons AS (
  SELECT CASE WHEN NOT coalesce(hours_prepa >= 0 AND days_campaign >= 0, false) THEN 'durations'
              WHEN NOT coalesce(goal_i > 0, false) THEN 'goal'
              WHEN NOT coalesce(status_i IN (0, 1), false) THEN 'label'
              ELSE 'kept' END AS reason
  FROM derived
)
SELECT r.reason, count(x.reason)::BIGINT AS rows
FROM (VALUES ('durations'), ('goal'), ('label'), ('kept')) r(reason)
LEFT JOIN reasons x ON x.reason = r.reason
GROUP BY r.reason
"""


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "campaigns"))


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.typed_campaigns(_raw(spark, tables_dir))


def profile_reports(raw: DataFrame) -> dict[str, DataFrame]:
    """The cleaning job's profiles of the raw records, as lazy DataFrames."""
    marked = C.mark_missing(raw)
    typed = C.typed_campaigns(raw)
    screened = C.keep_positive_goal(C.keep_valid_durations(typed))
    return {
        "raw_table_shape": P.table_shape(raw),
        "describe_campaign_numbers": P.describe_numeric(C.cast_numbers(marked), C.NUMBER_COLUMNS),
        "disable_communication_counts": P.value_counts(marked, ["disable_communication"]),
        "currency_counts_where_country_missing": P.value_counts(
            marked.where(F.col("country").isNull()), ["currency"]
        ),
        "country_currency_pairs": P.value_counts(C.repair_fields(marked), ["country2", "currency2"]),
        "class_balance": P.value_counts(screened, ["final_status"]),
    }


def clean_job(
    raw: DataFrame, output_path: str, reports_path: str | None = None, keep: list[str] | None = None
) -> dict[str, DataFrame]:
    """Profile raw campaign records, clean them, and write the training table as Parquet.

    ``keep`` names further columns for the training table, such as ``row_pos``,
    by which training splits its rows.

    ``output_path`` is replaced.  When ``reports_path`` is given each
    profile is written there as a small Parquet table named after it.
    Returns the profiles (reloaded when written) and the cleaned table
    under ``"clean_campaigns"``.  The outputs are independent, so they are
    written as concurrent Spark jobs.
    """
    spark = raw.sparkSession
    reports = profile_reports(raw)
    outputs = {"clean_campaigns": (C.clean_campaigns(raw, keep), output_path)}
    if reports_path:
        outputs.update({name: (df, os.path.join(reports_path, name)) for name, df in reports.items()})
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        written = dict(zip(outputs, pool.map(lambda item: write_parquet(*item), outputs.values())))
    for name, path in written.items():
        reports[name] = read_parquet(spark, path)
    return reports


def clean_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning job on the ``campaigns`` table and return the written training table."""
    out = work_dir(spark, "clean_campaigns")
    return clean_job(_raw(spark, tables_dir), os.path.join(out, "table"), os.path.join(out, "reports"))[
        "clean_campaigns"
    ]


def campaign_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient integer casts of goal, backers_count and final_status for every raw row."""
    marked = C.cast_numbers(C.mark_missing(_raw(spark, tables_dir)))
    return marked.select("project_id", *C.NUMBER_COLUMNS)


def campaign_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC date-time text of the deadline, launch and creation of every raw row."""
    return C.derive_dates(C.parse_epochs(C.mark_missing(_raw(spark, tables_dir)))).select(
        "project_id", "deadline2", "launched_at2", "created_at2"
    )


def campaign_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign days and preparation hours of every raw row, unfiltered."""
    return C.derive_durations(C.parse_epochs(C.mark_missing(_raw(spark, tables_dir)))).select(
        "project_id", "days_campaign", "hours_prepa"
    )


def repair_country_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired country2 and currency2 of every raw row."""
    return C.repair_fields(C.mark_missing(_raw(spark, tables_dir))).select(
        "project_id", "country2", "currency2"
    )


def campaign_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased name, desc, keywords and their join ``text`` for every raw row."""
    return C.derive_text(C.mark_missing(_raw(spark, tables_dir))).select(
        "project_id", *C.TEXT_COLUMNS, "text"
    )


def fill_missing_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """goal, days_campaign and hours_prepa of every raw row with missing values as -1."""
    typed = _typed(spark, tables_dir).select("project_id", "goal", "days_campaign", "hours_prepa")
    return C.fill_missing(typed)


def raw_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the raw records."""
    return P.table_shape(_raw(spark, tables_dir))


def describe_campaign_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the leniently cast numbers."""
    return profile_reports(_raw(spark, tables_dir))["describe_campaign_numbers"]


def disable_communication_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per disable_communication value, missing as one group."""
    return profile_reports(_raw(spark, tables_dir))["disable_communication_counts"]


def currency_counts_where_country_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw currency among records without a country."""
    return profile_reports(_raw(spark, tables_dir))["currency_counts_where_country_missing"]


def country_currency_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per repaired (country2, currency2) pair over all raw records."""
    return profile_reports(_raw(spark, tables_dir))["country_currency_pairs"]


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per final_status after the duration and goal rules, invalid labels included."""
    return profile_reports(_raw(spark, tables_dir))["class_balance"]


def hours_prepa_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per preparation time among records with valid durations."""
    kept = C.keep_valid_durations(_typed(spark, tables_dir))
    return P.value_counts(kept, ["hours_prepa"])


def cleaned_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the cleaned training table."""
    return P.table_shape(C.clean_campaigns(_raw(spark, tables_dir)))


def rejected_campaign_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records by the first cleaning rule they fail, and those kept."""
    typed = _typed(spark, tables_dir)
    return P.counts_by_reason(typed, C.rejection_reason(typed), C.REJECTION_REASONS)
