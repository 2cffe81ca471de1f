"""A table kept as a log of batches, with a snapshot from time to time.

Every batch is written to a folder of its own, named by its number, so writing
a batch again after a failure replaces it.  Every so many batches a snapshot
merges all of them.  Readers take the last complete snapshot and the complete
batches after it: a bounded number of folders, however long the log runs, and
never a batch that is still being written.  Older folders stay on disk.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_EVERY = 20
_FOLDER = re.compile(r"(batch|snapshot)-(\d+)")


def _complete(spark: SparkSession, out: str) -> dict[str, set[int]]:
    """Numbers of the batches and snapshots whose files are all written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(out)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found: dict[str, set[int]] = {"batch": set(), "snapshot": set()}
    for status in files.listStatus(folder) if files.exists(folder) else []:
        match = _FOLDER.fullmatch(status.getPath().getName())
        if match and files.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found[match[1]].add(int(match[2]))
    return found


def next_batch(spark: SparkSession, out: str) -> int:
    """The number after the last complete batch."""
    return max(_complete(spark, out)["batch"], default=-1) + 1


def log_folders(spark: SparkSession, out: str, before: int | None = None) -> list[str]:
    """The folders that hold the present table, leaving out snapshots from number ``before`` on."""
    found = _complete(spark, out)
    start = max((i for i in found["snapshot"] if before is None or i < before), default=-1)
    names = [f"snapshot-{start}"] * (start >= 0) + [f"batch-{i}" for i in sorted(found["batch"]) if i > start]
    return [os.path.join(out, name) for name in names]


def read_log(spark: SparkSession, out: str) -> DataFrame:
    """The rows of the last snapshot and of all batches since; merge them to get the present table."""
    return spark.read.parquet(*log_folders(spark, out))


def append_batch(
    batch: DataFrame, out: str, number: int, merge: Callable[[DataFrame], DataFrame], snapshot_every: int = SNAPSHOT_EVERY
) -> None:
    """Write batch ``number``, and a snapshot after every ``snapshot_every`` batches.

    ``merge`` turns the rows of several batches into those that still count,
    with the same columns; merging merged rows again must give the same table.
    """
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(os.path.join(out, f"batch-{number}"))
    if (number + 1) % snapshot_every == 0:
        rows = spark.read.parquet(*log_folders(spark, out, before=number))
        merge(rows).write.mode("overwrite").parquet(os.path.join(out, f"snapshot-{number}"))
