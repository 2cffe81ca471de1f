"""Tokens, stop words, singletons, frequencies, vocabularies, IDF, TF-IDF, indexes."""

from __future__ import annotations

import os

import pytest

from tabtext.operators import features as FE
from tabtext.operators import tokens as T
from tabtext.plans import text_features as X
from tests.compare import assert_same


def _lists(spark, lists):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lists)], "id int, tokens array<string>")


def test_tokenize_ascii_word_runs(spark):
    df = spark.createDataFrame([("Café-crème, it's A_1!",), ("",)], "text string")
    assert [r["tokens"] for r in T.tokenize(df).collect()] == [["caf", "cr", "me", "it", "s", "a_1"], []]


def test_stop_words_keep_order_and_repeats(spark):
    out = T.remove_stop_words(_lists(spark, [["The", "cat", "cat", "a"]])).first()["tokens"]
    assert out == ["cat", "cat"]


def test_singletons_and_their_removal(spark):
    df = _lists(spark, [["x", "y", "x"], ["z"], []])
    assert sorted(r["token"] for r in T.singleton_tokens(df).collect()) == ["y", "z"]
    got = {r["id"]: r["tokens"] for r in T.remove_singletons(df).collect()}
    assert got == {0: ["x", "x"], 1: [], 2: []}


def test_singleton_removal_leaves_duplicate_rows_alone(spark):
    df = _lists(spark, [["a", "b"], ["a", "b"], ["a", "c", "d", "c"]])
    got = {r["id"]: r["tokens"] for r in T.remove_singletons(df).collect()}
    assert got == {0: ["a", "b"], 1: ["a", "b"], 2: ["a", "c", "c"]}


def test_term_frequencies_within_rows(spark):
    df = _lists(spark, [["z", "z", "z", "a"], ["a", "m", "b"], ["a", "b", "m"], []])
    freqs = {r["token"]: (r["occurrences"], r["documents"]) for r in T.token_frequencies(df).collect()}
    assert freqs == {"z": (3, 1), "a": (3, 3), "m": (2, 2), "b": (2, 2)}


def test_vocabulary_idf_example(spark):
    df = _lists(spark, [["z", "z", "z", "a"], ["a", "m", "b"], ["a", "b", "m"]])
    freqs = T.token_frequencies(df)
    assert sorted(r["term"] for r in FE.vocabulary(freqs, 2).collect()) == ["a", "b", "m"]
    idf = {r["term"]: r["idf"] for r in FE.idf_weights(FE.vocabulary(freqs, 1), 3).collect()}
    assert idf["a"] == pytest.approx(0.0)
    assert idf["z"] == pytest.approx(0.693147, abs=1e-6)
    assert idf["b"] == pytest.approx(0.287682, abs=1e-6) and idf["m"] == pytest.approx(0.287682, abs=1e-6)


def test_vocabulary_cap_keeps_most_frequent(spark):
    df = _lists(spark, [["a", "a", "a", "b", "b", "c"], ["a", "b", "c"]])
    vocab = FE.vocabulary(T.token_frequencies(df), 1, max_size=2)
    assert sorted(r["term"] for r in vocab.collect()) == ["a", "b"]


def test_category_indexes_example(spark):
    df = spark.createDataFrame([("US",), ("US",), ("GB",), ("DE",), (None,)], "country2 string")
    got = {r["value"]: r["idx"] for r in FE.category_indexes(df, ["country2"]).collect()}
    assert got == {"US": 0.0, "DE": 1.0, "GB": 2.0, None: 3.0}


def test_singleton_removal_sends_no_list_to_driver(spark):
    df = _lists(spark, [["x", "y"], ["x"]])
    plan = T.remove_singletons(df)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "query, sql",
    [
        (X.tokenize_campaigns, X.TOKENIZE_CAMPAIGNS_SQL),
        (X.remove_stop_words, X.REMOVE_STOP_WORDS_SQL),
        (X.singleton_tokens, X.SINGLETON_TOKENS_SQL),
        (X.remove_singletons, X.REMOVE_SINGLETONS_SQL),
        (X.remove_stop_and_singletons, X.REMOVE_STOP_AND_SINGLETONS_SQL),
        (X.token_frequencies, X.TOKEN_FREQUENCIES_SQL),
        (X.vocabulary, X.VOCABULARY_SQL),
        (X.vocabulary_sizes_by_min_df, X.VOCABULARY_SIZES_BY_MIN_DF_SQL),
        (X.term_counts, X.TERM_COUNTS_SQL),
        (X.idf_weights, X.IDF_WEIGHTS_SQL),
        (X.tf_idf, X.TF_IDF_SQL),
        (X.index_categories, X.INDEX_CATEGORIES_SQL),
        (X.assemble_features, X.ASSEMBLE_FEATURES_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, query, sql, folder):
    tables = os.path.join(data_root, folder)
    assert_same(query(spark, tables), tables, sql)


def test_vocabularies_cap_each_min_df(spark):
    df = _lists(spark, [["a", "a", "a", "b", "b", "c"], ["a", "b", "c"], ["c", "d"], ["d"]])
    vocabs = FE.vocabularies(T.token_frequencies(df), [1.0, 2.0], max_size=2)
    got = {}
    for r in vocabs.collect():
        got.setdefault(r["min_df"], set()).add(r["term"])
    assert got == {1.0: {"a", "b"}, 2.0: {"a", "b"}}
    sizes = {r["min_df"]: r["terms"] for r in FE.vocabulary_sizes(vocabs, [1.0, 2.0, 9.0]).collect()}
    assert sizes == {1.0: 2, 2.0: 2, 9.0: 0}


def test_category_indexes_rank_without_one_task_per_column(spark):
    from tabtext.operators.features import category_indexes

    rows = [("b", None), ("b", None), ("a", None), ("c", None), (None, None)]
    indexes = category_indexes(spark.createDataFrame(rows, "x string, y string"), ["x", "y"])
    found = {(r["column"], r["value"]): r["idx"] for r in indexes.collect()}
    assert found == {("x", "b"): 0, ("x", "a"): 1, ("x", "c"): 2, ("x", None): 3, ("y", None): 0}
    assert "row_number" not in indexes._jdf.queryExecution().toString()
