"""Word counting: Java split rules, folding, per-file reports, ranks, heads."""

from __future__ import annotations

import os

import pytest

from tabtext.operators import words as W
from tabtext.plans import word_reports as R
from tests.compare import assert_same

# Lines from the word-count rules: double spaces, padding, an empty and an all-space line.
SAMPLE = ["The cat  the", " a b  ", "", "   ", "cat,"]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_exact_counts_follow_java_split(spark):
    got = {r["word"]: r["count"] for r in W.word_count(_lines(spark, SAMPLE)).collect()}
    assert got == {"": 3, "The": 1, "the": 1, "cat": 1, "cat,": 1, "a": 1, "b": 1}


def test_folded_counts_merge_case(spark):
    got = {r["word"]: r["count"] for r in W.word_count(_lines(spark, SAMPLE), fold=True).collect()}
    assert got == {"": 3, "the": 2, "cat": 1, "cat,": 1, "a": 1, "b": 1}


def test_tabs_do_not_split_and_positions(spark):
    df = spark.createDataFrame([("f", 1, "a\tb  c "), ("f", 2, "  ")], "file_name string, line_no bigint, value string")
    rows = [tuple(r) for r in W.line_words(df, keep=["file_name", "line_no"]).collect()]
    assert rows == [("f", 1, 1, "a\tb"), ("f", 1, 2, ""), ("f", 1, 3, "c")]


def test_document_lines(spark):
    docs = spark.createDataFrame([("a b\r\nc\rd\n\n",), ("x\n",)], "text string")
    got = [r["value"] for r in W.split_lines(docs).collect()]
    assert got == ["a b", "c", "d", "", "x"]


def test_totals_count_empty_word_and_lines(spark):
    row = W.corpus_totals(_lines(spark, SAMPLE)).first()
    assert (row["distinct_words"], row["total_words"], row["lines"]) == (7, 9, 5)


def test_tasks_count_a_bounded_number_of_lines_per_file(spark, monkeypatch):
    monkeypatch.setattr(R, "LINES_PER_TASK", 10)
    lines = spark.range(100).selectExpr("concat('f', id % 3) AS file_name", "id AS line_no", "'a b a' AS value").coalesce(1)
    counts = R.counts_per_file(lines)
    assert "REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in counts.collect()) == [
        ("f0", "a", 68), ("f0", "b", 34), ("f1", "a", 66), ("f1", "b", 33), ("f2", "a", 66), ("f2", "b", 33)
    ]


def test_global_rank_is_total_order(spark):
    counts = spark.createDataFrame(
        [(f"w{i:03d}", i % 7) for i in range(300)], "word string, count bigint"
    ).repartition(5)
    ranked = W.ranked_word_counts(counts).orderBy("rank").collect()
    expected = sorted([(f"w{i:03d}", i % 7) for i in range(300)], key=lambda t: (-t[1], t[0]))
    assert [(r["word"], r["count"]) for r in ranked] == expected
    assert [r["rank"] for r in ranked] == list(range(1, 301))


@pytest.mark.parametrize(
    "query, sql, ordered",
    [
        (R.word_count, R.WORD_COUNT_SQL, False),
        (R.word_count_folded, R.WORD_COUNT_FOLDED_SQL, False),
        (R.top_words, R.TOP_WORDS_SQL, False),
        (R.top_words_folded, R.TOP_WORDS_FOLDED_SQL, False),
        (R.word_count_per_file, R.WORD_COUNT_PER_FILE_SQL, False),
        (R.top_words_per_file, R.TOP_WORDS_PER_FILE_SQL, False),
        (R.ranked_word_counts, R.RANKED_WORD_COUNTS_SQL, False),
        (R.line_words, R.LINE_WORDS_SQL, False),
        (R.distinct_word_count, R.DISTINCT_WORD_COUNT_SQL, False),
        (R.head_lines, R.HEAD_LINES_SQL, True),
        (R.top_words_documents, R.TOP_WORDS_DOCUMENTS_SQL, False),
    ],
)
def test_reports_match_sql(spark, sf001, query, sql, ordered):
    assert_same(query(spark, sf001), sf001, sql, ordered=ordered)


def test_reports_match_sql_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert_same(R.word_count(spark, odd), odd, R.WORD_COUNT_SQL)
    assert_same(R.head_lines(spark, odd), odd, R.HEAD_LINES_SQL, ordered=True)


def test_top_words_job_reads_text_files(spark, scratch):
    path = os.path.join(scratch, "corpus")
    os.makedirs(path)
    with open(os.path.join(path, "a.txt"), "w") as fh:
        fh.write("\n".join(SAMPLE) + "\n")
    got = [tuple(r) for r in R.top_words_job(spark, path, k=3).collect()]
    assert got == [("", 3), ("The", 1), ("a", 1)]


def test_top_words_plan_is_partial_aggregate_and_top_k(spark, sf001):
    plan = R.top_words(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def _java_split(line: str) -> list[str]:
    """Reference behaviour of Java's String.split(" "), written out plainly."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_word_count_equals_brute_force_on_generated_lines(spark):
    import random
    from collections import Counter

    rng = random.Random(7)
    pieces = ["a", "A", "b", "", " ", "  ", "\t", "x\ty", "\u00e9", "e\u0301", "\U0001f600", "cat,", "The"]
    lines = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(400)]
    lines += ["", " ", "   ", " lead", "trail  ", "\t"]
    want = Counter(w for line in lines for w in _java_split(line))
    got = {r["word"]: r["count"] for r in W.word_count(_lines(spark, lines)).collect()}
    assert got == dict(want)
    folded = {r["word"]: r["count"] for r in W.word_count(_lines(spark, lines), fold=True).collect()}
    assert sum(folded.values()) == sum(want.values())
