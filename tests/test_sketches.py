"""Sketches against exact answers computed from the same tables."""

from __future__ import annotations

from tabtext.operators import sketches as S
from tabtext.plans import sketch_reports as R
from tabtext.plans import word_reports
from tabtext.plans.campaign_reports import CLEAN_CAMPAIGNS_SQL
from tests.compare import duck_rows


def test_distinct_words_within_five_percent(spark, sf001):
    est = R.approx_distinct_words(spark, sf001).first()["distinct_words"]
    exact = word_reports.distinct_word_count(spark, sf001).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_words_meet_the_bounds(spark, sf001):
    exact = {r["word"]: r["count"] for r in word_reports.word_count(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["count"] for r in R.approx_word_counts(spark, sf001).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
    for w, c in got.items():
        assert exact[w] >= 0.0005 * total
        assert abs(exact[w] - c) <= 0.0001 * total


def test_frequent_values_tiny_counters(spark):
    # Made-up stream: one value dominates, the rest are distinct.
    rows = [("hot",)] * 500 + [(f"v{i}",) for i in range(500)]
    df = spark.createDataFrame(rows, "word string").repartition(4)
    got = {r["word"]: r["count"] for r in S.frequent_values(df, "word", support=0.1, error=0.02).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 500) <= 0.01 * 1000


def test_goal_quantiles_rank_error(spark, sf001):
    _, rows = duck_rows(sf001, "SELECT goal FROM (" + CLEAN_CAMPAIGNS_SQL + ") ORDER BY goal")
    goals = [r[0] for r in rows]
    n = len(goals)
    got = R.approx_goal_quantiles(spark, sf001).orderBy("q").collect()
    assert [r["q"] for r in got] == R.GOAL_QUANTILES
    prev = None
    for r in got:
        ranks = [i + 1 for i, g in enumerate(goals) if g == r["goal"]]
        assert ranks and any(abs(k / n - r["q"]) <= 0.001 + 1 / n for k in ranks)
        assert prev is None or r["goal"] >= prev
        prev = r["goal"]
