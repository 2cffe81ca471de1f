"""The corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row int, kept boolean, tokens string"


def _prose(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(200))


def _write(spark, folder, texts):
    """A documents table whose extra columns have names that the operators use themselves."""
    rows = [(i, t, "aa" if i % 2 else None, None, len(t) if t else None, "x", None, False, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_each_stage_acts_on_what_the_last_one_kept(spark, tmp_path):
    base = _prose(1)
    # The address is made up for the test.
    texts = [None, "", "12 34 !", base, base.replace(" ", " \n", 1), base + " more", _prose(2) + " a@mail.example", "x" * 60_000]
    folder = _write(spark, tmp_path, texts)
    docs = spark.read.parquet(folder + "/documents.parquet")
    left = {"language": {3, 4, 5, 6, 7}, "exact copies": {3, 5, 6, 7}, "near copies": {3, 6, 7}, "personal data": {3, 6, 7}, "packing": {3, 6, 7}}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder)
        assert {r["doc_id"] for r in after.select("doc_id").collect()} == left[name]
        if name != "packing":
            assert after.dtypes == docs.dtypes
        if name == "personal data":
            masked = after.where("doc_id = 6").first()
            assert masked["text"].endswith(" <EMAIL>") and masked["n_chars"] == len(masked["text"])
            assert after.where("doc_id = 3").first()["text"] == base
        docs = after
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == left["packing"]


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, tmp_path, [])).count() == 0
