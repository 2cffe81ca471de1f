"""Streaming jobs: multi-batch arrival, restart without loss or repeats, equality with batch."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabtext.operators import cleaning as C
from tabtext.plans import campaign_reports, word_reports
from tabtext.sources.batch_log import append_batch, log_folders, next_batch, read_log
from tabtext.streaming import jobs as J
from tabtext.streaming import reports as R
from tests.compare import assert_same


def _land(table_path, folder, parts, start=0, stop=None):
    """Split a table into ``parts`` files; write files ``start..stop`` into ``folder``."""
    t = pq.read_table(table_path)
    n = t.num_rows
    os.makedirs(folder, exist_ok=True)
    for i in range(parts)[start:stop]:
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(t.slice(lo, hi - lo), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_word_count_survives_restart(spark, sf001, scratch):
    table = os.path.join(sf001, "text_lines.parquet")
    land, ckpt, out = (os.path.join(scratch, x) for x in ("land", "ckpt", "out"))
    schema = spark.read.parquet(table).schema
    _land(table, land, 6, 0, 3)
    J.running_aggregate(J.word_counts(J.read_stream(spark, land, schema, max_files_per_trigger=1)), ckpt, out).awaitTermination()
    _land(table, land, 6, 3, 6)
    J.running_aggregate(J.word_counts(J.read_stream(spark, land, schema, max_files_per_trigger=2)), ckpt, out).awaitTermination()
    got = {r["word"]: r["count"] for r in J.current_result(spark, out, ["word"]).collect()}
    want = {r["word"]: r["count"] for r in word_reports.word_count(spark, sf001).collect()}
    assert got == want


def test_clean_stream_equals_batch(spark, sf001, scratch):
    table = os.path.join(sf001, "campaigns.parquet")
    land, ckpt, out = (os.path.join(scratch, x) for x in ("land", "ckpt", "out"))
    schema = spark.read.parquet(table).schema
    _land(table, land, 5, 0, 2)
    J.append_parquet(J.cleaned(J.read_stream(spark, land, schema, max_files_per_trigger=1)), ckpt, out).awaitTermination()
    _land(table, land, 5, 2, 5)
    J.append_parquet(J.cleaned(J.read_stream(spark, land, schema, max_files_per_trigger=1)), ckpt, out).awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(out).select(*C.CLEAN_COLUMNS).collect())
    want = Counter(tuple(r) for r in C.clean_campaigns(spark.read.parquet(table)).collect())
    assert got == want


def test_table_streams_match_batch_reports(spark, sf001):
    pairs = {(r[0], r[1]): r[2] for r in R.stream_country_currency_pairs(spark, sf001).collect()}
    want = {(r[0], r[1]): r[2] for r in campaign_reports.country_currency_pairs(spark, sf001).collect()}
    assert pairs == want
    labels = {r["final_status"]: r["count"] for r in R.stream_class_balance(spark, sf001).collect()}
    clean = C.clean_campaigns(spark.read.parquet(os.path.join(sf001, "campaigns.parquet")))
    assert labels == {r["final_status"]: r["count"] for r in clean.groupBy("final_status").count().collect()}


def test_stream_scores_equal_batch_scores(spark, sf001):
    from tabtext.plans import campaign_model

    streamed = Counter(tuple(r) for r in R.stream_score_campaigns(spark, sf001).collect())
    batch = Counter(tuple(r) for r in campaign_model.score_campaigns(spark, sf001).collect())
    assert streamed == batch and sum(batch.values()) > 0


def test_streams_read_a_table_of_several_part_files(spark, sf0001, tmp_path):
    for name in ("text_lines", "campaigns"):
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for stream in (R.stream_word_count, R.stream_clean_campaigns, R.stream_class_balance, R.stream_country_currency_pairs):
        got, want = stream(spark, str(tmp_path)), stream(spark, sf0001)
        assert got.count() == want.count() and got.exceptAll(want.select(got.columns)).count() == 0


def test_late_and_repeated_exports_in_a_stream(spark, sf0001, scratch):
    table = os.path.join(sf0001, "campaigns.parquet")
    land, ckpt, out = (os.path.join(scratch, x) for x in ("land", "ckpt", "out"))
    schema = spark.read.parquet(table).schema
    for stop in (3, 6):
        _land(table, land, 6, stop - 3, stop)
        stream = J.read_stream(spark, land, schema, max_files_per_trigger=1)
        J.keep_training_table(stream, ckpt, out, snapshot_every=4).awaitTermination()
    assert_same(J.current_training_table(spark, out), sf0001, R.STREAM_TRAINING_TABLE_SQL)
    assert_same(R.stream_training_table(spark, sf0001), sf0001, R.STREAM_TRAINING_TABLE_SQL)


def test_a_log_of_many_batches_opens_few_folders(spark, scratch):
    def merge(rows):
        return rows.groupBy("key").agg(F.max("value").alias("value"))

    for number in [*range(11), 10, 7]:  # a repeated batch replaces itself
        batch = spark.createDataFrame([(number % 3, number), (number + 100, 0)], "key long, value long")
        append_batch(batch, scratch, number, merge, snapshot_every=4)
    assert [os.path.basename(f) for f in log_folders(spark, scratch)] == ["snapshot-7", "batch-8", "batch-9", "batch-10"]
    found = {r["key"]: r["value"] for r in merge(read_log(spark, scratch)).collect()}
    assert found == {0: 9, 1: 10, 2: 8} | {i + 100: 0 for i in range(11)} and next_batch(spark, scratch) == 11
