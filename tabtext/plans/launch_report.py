"""Launches per day and country, kept up to date as new exports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.functions.numbers import utc_day
from tabtext.plans.project_exports import latest_exports
from tabtext.plans.project_reports import PROJECTS_SQL, passing_projects
from tabtext.sources.batch_log import append_batch, next_batch, read_log
from tabtext.sources.files import read_parquet, write_parquet

LAUNCH_REPORT_SQL = f"""
SELECT launched_at2[:10]::DATE AS launch_day, country2, count(*)::BIGINT AS campaigns,
       sum(final_status)::BIGINT AS successes, sum(goal)::BIGINT AS goal_total
FROM ({PROJECTS_SQL}) GROUP BY ALL
"""


def launches(raw: DataFrame) -> DataFrame:
    """Projects, successes and money sought per launch day and country; each project counts by its latest export."""
    day = F.date_from_unix_date(utc_day(F.col("launched_at")).cast("int")).alias("launch_day")
    return passing_projects(raw).groupBy(day, "country2").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("final_status").alias("successes"), F.sum("goal").alias("goal_total")
    )


def refresh_launch_report_job(exports: DataFrame, store_path: str, report_path: str) -> DataFrame:
    """Add new raw ``exports`` to the store and rewrite the report.

    The store keeps the latest export of every project, so earlier exports are
    never read again, and delivering one twice changes nothing.  Exports may
    arrive in any order.
    """
    spark = exports.sparkSession
    append_batch(latest_exports(exports), store_path, next_batch(spark, store_path), latest_exports)
    return read_parquet(spark, write_parquet(launches(read_log(spark, store_path)), report_path))
