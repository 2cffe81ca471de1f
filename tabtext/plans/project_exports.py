"""Jobs over repeated exports of the same projects: latest records, refreshed training table, new scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.functions.numbers import epoch_seconds
from tabtext.operators import cleaning as C
from tabtext.plans.campaign_reports import epoch_sql
from tabtext.plans.csv_exports import parse_exports
from tabtext.plans.success_model import score
from tabtext.runtime import spread
from tabtext.sources.files import read_parquet, read_table, write_parquet

_VALUES = [c for c in C.RAW_COLUMNS if c != "project_id"]

LATEST_CAMPAIGN_EXPORTS_SQL = (
    "WITH m AS (SELECT project_id, "
    + ", ".join(f"NULLIF(\"{c}\", 'false') AS \"{c}\"" for c in _VALUES)
    + " FROM campaigns), r AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY "
    + epoch_sql("state_changed_at")
    + " DESC NULLS LAST, "
    + ", ".join(f'"{c}" DESC NULLS LAST' for c in _VALUES)
    + ") AS place FROM m) SELECT "
    + ", ".join(f'"{c}"' for c in C.RAW_COLUMNS)
    + " FROM r WHERE place = 1"
)


def latest_exports(raw: DataFrame) -> DataFrame:
    """One raw record per ``project_id``: the one with the latest ``state_changed_at``.

    Unreadable times count as earliest.  Among records of the same time the
    greatest by its columns in order stays, so every run gives the same rows.
    The maximum is taken in the map tasks first; a project exported very often
    is no hot key.
    """
    marked = C.mark_missing(raw.select(*C.RAW_COLUMNS), keep=("project_id",))
    record = F.struct(epoch_seconds(F.col("state_changed_at")).alias("_seconds"), *_VALUES)
    latest = marked.groupBy("project_id").agg(F.max(record).alias("_record"))
    return latest.select("project_id", *[F.col("_record")[c].alias(c) for c in _VALUES])


def latest_campaign_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest export of every project."""
    return latest_exports(spread(read_table(spark, tables_dir, "campaigns")))


def refresh_job(
    spark: SparkSession, records_path: str, exports_root: str, output_path: str, staging_path: str, set_aside_path: str
) -> DataFrame:
    """Merge a folder of CSV exports into stored raw records and rewrite the cleaned training table.

    Each project keeps its latest export; the cleaning rules apply only then.
    Records without a ``project_id`` go to ``set_aside_path``.
    """
    exports = parse_exports(spark, exports_root, staging_path=staging_path)
    stored = read_parquet(spark, records_path)
    records = stored.select(*C.RAW_COLUMNS).unionByName(exports.select(*C.RAW_COLUMNS))
    write_parquet(records.where(F.col("project_id").isNull()), set_aside_path)
    latest = latest_exports(records.where(F.col("project_id").isNotNull()))
    return read_parquet(spark, write_parquet(C.clean_campaigns(latest), output_path))


def score_exports_job(
    spark: SparkSession, exports_root: str, model_path: str, output_path: str, staging_path: str, set_aside_path: str
) -> DataFrame:
    """Predict success for every campaign of a folder of CSV exports with a saved model.

    Records that fail the duration or goal rule go to ``set_aside_path`` with
    the ``reason``.  ``final_status`` plays no part, since a running campaign
    has no outcome yet.
    """
    staged = parse_exports(spark, exports_root, staging_path=staging_path)
    typed = C.typed_campaigns(staged.withColumn("final_status", F.lit("0")))
    checked = typed.withColumn("reason", C.rejection_reason(typed))
    keys = ["file_name", "record_no", "project_id"]
    write_parquet(checked.where("reason != 'kept'").select(*keys, "reason"), set_aside_path)
    return read_parquet(spark, write_parquet(score(model_path, checked.where("reason = 'kept'"), *keys), output_path))
