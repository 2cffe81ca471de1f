"""The launch report over exports that arrive in several runs."""

from __future__ import annotations

import os

from tabtext.plans.launch_report import LAUNCH_REPORT_SQL, refresh_launch_report_job
from tests.compare import assert_same


def test_runs_in_any_order_equal_one_run(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    parts = spark.read.parquet(os.path.join(odd, "campaigns.parquet")).randomSplit([1.0, 1.0, 1.0], seed=3)
    store, report = os.path.join(scratch, "store"), os.path.join(scratch, "report")
    for part in (parts[2], parts[0], parts[2], parts[1]):  # one delivery arrives twice
        found = refresh_launch_report_job(part, store, report)
    assert_same(found, odd, LAUNCH_REPORT_SQL)
