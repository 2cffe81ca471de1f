"""Success rates of cleaned campaigns by country and by funding-goal size.

Both are single aggregates over the cleaned training rows (partial in every
map task), reported with a total order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.operators import cleaning as C
from tabtext.plans.campaign_reports import CLEAN_CAMPAIGNS_SQL
from tabtext.runtime import spread
from tabtext.sources.files import read_table

SUCCESS_RATE_BY_COUNTRY_SQL = """
SELECT country2, count(*)::BIGINT AS campaigns, sum(final_status)::BIGINT AS successes,
       sum(final_status)::DOUBLE / count(*) AS success_rate
FROM (""" + CLEAN_CAMPAIGNS_SQL + """)
GROUP BY country2 ORDER BY campaigns DESC, country2 NULLS LAST
"""

SUCCESS_RATE_BY_GOAL_BAND_SQL = """
SELECT (length(goal::VARCHAR) - 1)::INTEGER AS goal_digits_minus_one,
       count(*)::BIGINT AS campaigns, sum(final_status)::BIGINT AS successes,
       sum(final_status)::DOUBLE / count(*) AS success_rate
FROM (""" + CLEAN_CAMPAIGNS_SQL + """)
GROUP BY 1 ORDER BY 1
"""


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_campaigns(spread(read_table(spark, tables_dir, "campaigns")))


def _rates(df: DataFrame, key) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("final_status").cast("bigint").alias("successes"),
        (F.sum("final_status") / F.count(F.lit(1))).cast("double").alias("success_rate"),
    )


def success_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned campaigns, successes and success rate per repaired country (missing as a group)."""
    rates = _rates(_clean(spark, tables_dir), F.col("country2"))
    return rates.orderBy(F.desc("campaigns"), F.col("country2").asc_nulls_last())


def success_rate_by_goal_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success rate per order of magnitude of the goal (number of digits minus one; goals are positive)."""
    band = (F.length(F.col("goal").cast("string")) - 1).cast("int").alias("goal_digits_minus_one")
    return _rates(_clean(spark, tables_dir), band).orderBy("goal_digits_minus_one")
