"""Session-level helpers shared by operators and jobs.

Operators never create sessions or change session settings.  The two places
that need a folder -- lineage cuts with ``DataFrame.checkpoint`` and job
outputs such as saved models -- read it from the session: the checkpoint
folder the cluster names in ``spark.checkpoint.dir``.  Only a local-mode
session without that setting gets a private temporary folder, which is what
tests and notebooks on one machine need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_DIR_CONF = "tabtext.work.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabtext-checkpoint-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for job outputs, under ``tabtext.work.dir`` or the checkpoint folder.

    With ``fresh`` a new unique sub-folder is returned, so runs never overwrite
    each other; without it the same path is returned for the same name.
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = os.path.join(checkpoint_dir(spark), "tabtext-work")
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return os.path.join(base, leaf)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used where a result must not be recomputed differently (ids assigned by
    position, sampled range bounds) and where a long plan would otherwise be
    re-run by several actions.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add or replace ``columns``, each evaluated once per row however often it is used later.

    The optimizer copies the expression of an ordinary column into the filters
    and columns that use it.  A generator's output is not copied, so heavy
    parsing runs once and filters on its results stay above it.
    """
    order = [*df.columns, *(c for c in columns if c not in df.columns)]
    kept = [c for c in df.columns if c not in columns]
    row = F.struct(*[expression.alias(name) for name, expression in columns.items()])
    return df.select(*kept, F.inline(F.array(row))).select(*order)


def estimated_bytes(df: DataFrame, columns: list[str]) -> int:
    """Measured size of the string/number payload of ``columns`` (one small aggregate job)."""
    parts = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in columns]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    row = df.agg(F.sum(total + F.lit(16)).alias("b")).first()
    return int(row["b"] or 0)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: list[str] | str,
    how: str = "inner",
    max_broadcast_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its measured size allows.

    The size is measured, not guessed, so a side that grows with the data
    falls back to a shuffled join (where adaptive execution can still split
    skewed partitions) instead of exhausting executor memory.
    """
    keys = [on] if isinstance(on, str) else list(on)
    size = estimated_bytes(small, small.columns)
    right = F.broadcast(small) if size <= max_broadcast_bytes else small
    return big.join(right, on=keys, how=how)


def local_path(path: str) -> str:
    """The file-system path of a ``file:`` URI (or ``path`` unchanged), for Python-side file access."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cluster's cores when that at least quadruples the partitions.

    A file with a single row group is read by one task, which would then do
    all the narrow, CPU-heavy work (casts, regexes, tokenising) alone.  A scan
    that already occupies over a quarter of the cores is returned unchanged:
    there a shuffle of the whole table costs more than it gains.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 4 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores)
