"""Session helpers: spreading under-partitioned scans, size-checked joins, lineage cuts."""

from __future__ import annotations

from tabtext.runtime import cut_lineage, join_small, spread


def test_spread_only_when_under_partitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    many = spark.range(1000).repartition(cores * 2)
    assert spread(many) is many
    one = spark.range(1000).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores


def test_join_small_broadcasts_only_below_the_limit(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    planned = join_small(big, small, "k", max_broadcast_bytes=1 << 20)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in planned.lower()
    unplanned = join_small(big, small, "k", max_broadcast_bytes=1)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in unplanned.lower()


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100)
    assert sorted(r[0] for r in cut_lineage(df).collect()) == list(range(100))
