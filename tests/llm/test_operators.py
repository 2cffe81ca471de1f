"""The document operators against plain Python versions, on small rows with odd cases."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabtext.llm import (
    exact_dedup,
    language_id,
    language_model,
    licenses,
    near_dedup,
    packing,
    personal_data,
    pieces,
    quality_model,
    quality_rules,
    reports,
)
from tabtext.llm.text_arrays import Texts
from tests.compare import assert_same

SCHEMA = "doc_id long, text string, kept int, id string, row string"
WORDS = "the of and tion ering house green letter over quick river stone paper cloud".split()


def _docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, "x", None) for i, t in enumerate(texts)], SCHEMA)


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


ODD = [None, "", " ", "\n\t", "a", "日本語 🙂", "x" * 50_000, "the " * 20_000, _prose(1, 60), _prose(1, 60), "É è\x00\x01"]


def test_exact_copies_match_sql(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert_same(reports.exact_copies(spark, folder), folder, reports.EXACT_COPIES_SQL)


def test_exact_copies_of_odd_rows(spark):
    docs = _docs(spark, [*ODD, "a  b", "a\tb", "a b"]).union(_docs(spark, ["q"]))  # id 0 twice
    docs = docs.union(docs.limit(0)).union(spark.createDataFrame([(None, "a b", 1, "", "")], SCHEMA))
    rows = exact_dedup.exact_groups(docs).collect()
    ab = [r for r in rows if r["group_size"] == 4]
    assert len(ab) == 4 and {r["keep_id"] for r in ab} == {11} and sum(r["kept"] for r in ab) == 1
    stay = exact_dedup.drop_exact_copies(docs)
    assert stay.columns == docs.columns
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in stay.collect()]
    assert len(texts) == len(set(texts)) == sum(r["kept"] for r in rows)


def test_full_filter_changes_nothing(spark):
    docs = _docs(spark, [str(i // 2) for i in range(3000)])
    rows = exact_dedup.exact_groups(docs, bits_per_row=1, max_filter_bytes=1).collect()
    assert len(rows) == 3000 and all(r["keep_id"] == r["doc_id"] // 2 * 2 and r["group_size"] == 2 for r in rows)


def _components(sets, threshold):
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("node_limit", [1500, 12])
def test_near_copies_match_all_pairs(spark, node_limit):
    rng = random.Random(3)
    texts = list(ODD)
    for family in range(12):
        words = _prose(100 + family, 150).split()
        for _ in range(40 if family == 0 else 4):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(*[words[k:] for k in range(5)])) if len(words) >= 5 else {tuple(words)} if words else set()
    want = _components(sets, 85)
    docs = _docs(spark, texts)
    rows = near_dedup.near_groups(docs, threshold=85, node_limit=node_limit, max_depth=3).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), want[i]) for i in sets}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    if node_limit > 100:
        docs = docs.withColumn("__row", F.lit(1)).withColumn("__kept", F.lit(False))
        stay = near_dedup.drop_near_copies(docs, threshold=85)
        assert stay.columns == docs.columns and sorted(r["doc_id"] for r in stay.collect()) == sorted(set(want.values()))


def test_copies_that_resemble_only_their_original(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words)]
    for copy in range(3000):
        own = list(words)
        for place in rng.sample(range(2, 298, 6), 4):  # 0.87 like the original, mostly under 0.85 like each other
            own[place] = f"c{copy}x{place}"
        texts.append(" ".join(own))
    rows = near_dedup.near_groups(_docs(spark, texts), threshold=85, node_limit=200).collect()
    assert len(rows) == 3001 and {r["component_id"] for r in rows} == {0}


def test_large_family_below_the_threshold(spark):
    # Made-up copies of one short text, each with another word replaced: alike, but none is linked.
    rng = random.Random(9)
    words = [f"w{i}" for i in range(40)]
    texts = []
    for copy in range(5000):
        own = list(words)
        own[rng.randrange(4, 36)] = f"c{copy}"
        texts.append(" ".join(own))
    linked = [f"{texts[i]} and more" for i in (7, 4000)]  # two longer copies reach the threshold with one text each
    start = time.monotonic()
    rows = near_dedup.near_groups(_docs(spark, [*texts, *linked]), threshold=85).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == {5000, 5001} and time.monotonic() - start < 120


def test_groups_inside_larger_ones_are_left_out(spark):
    groups = {1: "abc", 2: "ab", 3: "cd", 4: "abc", 5: "bd"}
    rows = [(node, key.encode(), len(keys)) for node, keys in groups.items() for key in keys]
    left = near_dedup._largest_groups(spark.createDataFrame(rows, "node long, key binary, size long")).collect()
    assert sorted({r["node"] for r in left}) == [3, 4, 5] and len(left) == 7


def test_language_of_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    held = reports.document_language(spark, folder).join(truth, "doc_id").where("held_out")
    assert held.where("lang_pred = lang").count() >= 0.98 * held.count()


def test_language_of_odd_rows(spark):
    docs = _docs(spark, ODD).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    model = language_id.train_filters(docs)
    rows = {r["doc_id"]: r for r in language_id.predict_language(docs, model).collect()}
    assert len(rows) == len(ODD) and all(rows[i]["lang_pred"] == "und" for i in range(4)) and rows[5]["lang_pred"] != "und"
    assert language_id.keep_known_languages(docs, model).count() == len(ODD) - 4
    unlabelled = language_id.train_filters(docs.withColumn("lang", F.lit(None).cast("string")))
    assert language_id.keep_known_languages(docs, unlabelled).count() == len(ODD) - 4


def test_long_texts_in_no_known_language_are_dropped(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.train_filters(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1 AND text RLIKE '[A-Za-z]'")
    assert language_id.keep_known_languages(held_out, model).count() == held_out.count()
    rng = random.Random(4)
    codes = " ".join("".join(rng.choice("bcdfghjkqvwxz0123456789") for _ in range(9)) for _ in range(80))  # made-up codes
    assert [r["text"] for r in language_id.keep_known_languages(_docs(spark, [codes, codes[:50], "!" * 500]), model).collect()] == [codes[:50]]


def test_quality_of_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    held = reports.document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    good = np.array([r["score"] for r in held if r["quality"] == 1])
    bad = np.array([r["score"] for r in held if r["quality"] == 0])
    assert (good[:, None] > bad).mean() > 0.98


def test_quality_score_ignores_neighbours(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(ODD))], "doc_id long, quality int")
    docs = _docs(spark, ODD)
    network = quality_model.train_quality(docs, labels)
    together = {r["doc_id"]: r["score"] for r in quality_model.score_quality(docs, network).collect()}
    alone = quality_model.score_quality(docs.where("doc_id = 8"), network).first()
    assert all(0 <= s <= 1 for s in together.values()) and abs(alone["score"] - together[8]) < 1e-6
    assert together[0] == together[1]


# Addresses and numbers below are made up for the test.
PRIVATE = [
    "write to a.b@mail.example.org or c@d.e.f. now",
    "x@y.z@w.v a@b@c.d",
    "hosts 10.0.0.255, 10.0.0.256 and 1.2.3.4.5.6.7.8",
    "card 4539 1488 0343 6467 and 4539 1488 0343 6468",
    "+1 (988) 555-2485 or +12 34",
    "account GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33",
    "ssn 123-45-6789",
    "part 123-45-6789",
    "1 " * 9000,
    "a@b.c " * 3000,
]


def test_personal_data_spans(spark):
    rows = {r["doc_id"]: r["found"] for r in personal_data.find_personal_data(_docs(spark, [*PRIVATE, None])).select("doc_id", personal_data.span_list(F.col("spans")).alias("found")).collect()}
    assert rows[0] == "email:9:29,email:33:40"
    assert rows[1] == "email:0:5,email:12:17"
    assert rows[2] == "ip:6:16,ip:33:40,ip:41:48"
    assert rows[3] == "card:5:24"
    assert rows[4] == "phone:0:17"
    assert rows[5] == "iban:8:35"
    assert rows[6] == "ssn:4:15" and rows[7] == rows[8] == rows[10] == ""
    assert rows[9] == ",".join(f"email:{6 * i}:{6 * i + 5}" for i in range(3000))


def test_account_numbers_before_capitals(spark):
    # Made-up sentences around the published example numbers.
    texts = ["DE89 3704 0044 0532 0130 00 Deutsche Bank", "GB82 WEST 1234 5698 7654 32 BIC WESTGB2L", "pay NO93 8601 1117 947 A"]
    masked = personal_data.mask_personal_data(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in masked] == ["<IBAN> Deutsche Bank", "<IBAN> BIC WESTGB2L", "pay <IBAN> A"]


def test_context_of_lists_and_after_a_number(spark):
    # The numbers are made up for the test.
    numbers = [f"{i}-45-6789" for i in range(100, 700) if i != 666]
    far = "word " * 20
    texts = ["ssn " + ", ".join(numbers), "123-45-6789 (SSN)", f"ssn {far}123-45-6789 {far}ssn", "SSN 123-45-6789 and 234-56-7890"]
    docs = _docs(spark, texts)
    masked = [r["text"] for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == ["ssn " + ", ".join(["<SSN>"] * len(numbers)), "<SSN> (SSN)", texts[2], "SSN <SSN> and <SSN>"]
    found = personal_data.find_personal_data(docs).orderBy("doc_id").collect()
    assert [len(r["spans"]) for r in found] == [len(numbers), 1, 0, 2]


def test_masking_keeps_rows_and_other_text(spark):
    masked = personal_data.mask_personal_data(_docs(spark, [PRIVATE[0], PRIVATE[3], None, "plain"]))
    assert [r["text"] for r in masked.orderBy("doc_id").collect()] == [
        "write to <EMAIL> or <EMAIL>. now",
        "card <CARD> and 4539 1488 0343 6468",
        None,
        "plain",
    ]


def test_pieces_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = pieces.read_vocabulary(path)
    coder = pieces.PieceCoder(vocabulary)
    rng = random.Random(5)
    texts = [t or "" for t in ODD] + ["".join(rng.choices("ab the#  \nénß1.▁", k=40)) for _ in range(300)]
    for text in texts:
        assert coder.encode(text) == library.encode(text)
        assert coder.decode(coder.encode(text)) == library.decode(library.encode(text))
    rows = pieces.encode_pieces(_docs(spark, texts[:20]), vocabulary).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == dict(enumerate(map(library.encode, texts[:20])))


def test_packed_pieces_rebuild_every_document(spark):
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*ODD, "don't we'll, 's", "3.14 ab12 İI ΣΑΣ", "<|endoftext|> a", *[_prose(i, 40) for i in range(40)]]
    with open(path, encoding="utf-8") as file:
        tokenized = packing.tokenize(_docs(spark, texts).repartition(5), file.read(), end_id=1)
    rows = packing.pack(tokenized, length=64).collect()
    found, filled = {}, Counter()
    for r in sorted(rows, key=lambda r: (r["id"], r["start"])):
        found.setdefault(r["id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        filled[r["sequence_id"]] += r["length"]
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert sorted(filled) == list(range(len(filled))) and all(filled[i] == 64 for i in range(len(filled) - 1))


def test_language_model_scores(spark):
    docs = _docs(spark, [*ODD, *[_prose(i, 80) for i in range(60)], "zqxj " * 40])
    # So small a table of frequent tokens sends most counts through the join.
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") < 60, frequent=3).collect()}
    full = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") < 60).collect()}
    assert len(rows) == docs.count() and rows[0]["n_tokens"] == 1 and -4 < rows[0]["score"] < 0
    for i, row in rows.items():
        assert row["n_known"] == full[i]["n_known"] and row["base_score"] == pytest.approx(full[i]["base_score"])
    prose, junk = rows[65], rows[len(rows) - 1]
    assert junk["n_known"] == 1 and prose["score"] / len(_prose(54, 80)) > junk["score"] / 200


def test_mixing_model_grows_with_the_corpus(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").where("length(text) > 200")
    held_out, learned = docs.where("crc32(text) % 5 = 0"), docs.where("crc32(text) % 5 <> 0")
    texts = language_model._ended(Texts.of(held_out.toArrow()["text"].combine_chunks()))
    bits = []
    for part in (learned.where("crc32(text) % 10 = 1"), learned):
        tokens = language_model.token_counts(part).agg(F.sum("count")).first()[0]
        model = language_model.train_mixing(part, tokens)
        bits.append(-language_model._predict(texts, model).sum() / np.log(2) / len(texts.data))
    assert bits[1] < bits[0] - 0.02 and bits[1] < 3
    assert language_model.model_size(10**9) > language_model.model_size(10**8) > language_model.model_size(10**6)


def test_gate_learns_from_every_bit(spark):
    start = np.full((2, 256), language_model.START_WEIGHT / language_model.STEPS, np.float32)
    model = language_model.MixingModel(np.full((2, 1 << 12), 10, np.int8), start)
    gate = language_model.fit_gate(_docs(spark, ["a"]).select("text"), model)
    # All eight nodes on the way to each of the text's two bytes, its letter and its end.
    nodes = {(256 | byte) >> shift for byte in (ord("a"), language_model.END_BYTE) for shift in range(1, 9)}
    assert set(np.flatnonzero((gate != start).any(axis=0))) == nodes


def test_equal_bytes_after_equal_contexts_are_computed_once(monkeypatch):
    looked_up, slot = [], language_model._slot
    monkeypatch.setattr(language_model, "_slot", lambda context, *rest: looked_up.append(len(context)) or slot(context, *rest))
    data = np.frombuffer(b"one two " * 500, np.uint8)
    texts, counters = Texts(data, np.array([0, 1600, len(data)])), np.zeros((2, 2 << 12), np.uint32)
    language_model._count(texts, counters, 12)
    assert counters.sum(axis=1).tolist() == [8 * len(data)] * 2
    model = language_model.MixingModel(np.full((2, 1 << 12), 10, np.int8), np.full((2, 256), 0.04, np.float32))
    assert (language_model._predict(texts, model) < 0).all()
    # Eight places that repeat, and the first two of a text.
    assert max(looked_up) == 10


def test_chances_of_the_next_byte_add_up(spark):
    model = language_model.train_mixing(_docs(spark, [_prose(i, 80) for i in range(20)]).select("text"), 1600)
    data = np.array([[*b"the ", last] for last in range(256)], np.uint8).reshape(-1)
    whole = language_model._predict(Texts(data, np.arange(257) * 5), model)
    start = language_model._predict(Texts(data[:4], np.array([0, 4])), model)
    assert np.exp(whole - start).sum() == pytest.approx(1, abs=1e-4)


def test_licenses_and_their_places(spark):
    texts = [
        "x Released under the MIT License. mit, license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Licensed under CC BY-NC 4.0.",
        "general public",
        "license",
        None,
    ]
    rows = licenses.find_licenses(_docs(spark, texts)).orderBy("doc_id").collect()
    assert tuple(rows[0])[1:7] == (8, 2, 4, 6, "mit", "mit,mit-notice")
    assert rows[1]["labels"] == "mit-grant" and rows[1]["first_word"] is None
    assert rows[2]["labels"] == "cc-by-nc-4.0-notice" and [r["labels"] for r in rows[3:]] == ["", "", ""]


def test_every_licence_of_a_text_is_found(spark):
    wordings = {label: wording for label, (wording, _) in licenses.NOTICES.items()}
    grants = [wordings[x] for x in ("mit-grant", "bsd-grant", "gpl-grant")]
    texts = [". ".join(wordings.values()), *[". ".join([*grants, w]) for w in wordings.values()]]
    rows = licenses.find_licenses(_docs(spark, texts)).orderBy("doc_id").collect()
    assert set(wordings) <= set(rows[0]["labels"].split(","))
    for label, row in zip(wordings, rows[1:]):
        assert {label, "mit-grant", "bsd-grant", "gpl-grant"} <= set(row["labels"].split(","))


def test_quality_measures(spark):
    passage = "one two three four five six seven eight"
    texts = [f"{passage} nine {passage}", "a\nb\na\n\n\n#", None, "", "w " * 30, *ODD]
    rows = quality_rules.apply_rules(quality_rules.measures(_docs(spark, texts))).orderBy("doc_id").collect()
    assert (rows[0]["n_words"], rows[0]["n_repeat_words"]) == (17, 16)
    assert (rows[1]["n_dup_lines"], rows[1]["n_symbols"], rows[1]["word_chars"]) == (1, 1, 4)
    assert rows[2]["n_words"] == rows[3]["n_words"] == 0 and not rows[2]["kept"]
    assert rows[4]["n_repeat_words"] == 30 and "repeat_word_ratio" in rows[4]["failed_rules"]


def test_stop_words_are_asked_only_of_listed_languages(spark):
    text = " ".join(f"parola{i} breve{i}" for i in range(20))
    docs = spark.createDataFrame([(0, text, "it"), (1, text, "en"), (2, text, None)], "doc_id long, text string, lang string")
    rows = quality_rules.apply_rules(quality_rules.measures(docs, lang_col="lang")).orderBy("doc_id").collect()
    assert [r["failed_rules"] for r in rows] == [[], ["stop_word_ratio"], ["stop_word_ratio"]]


def test_empty_tables(spark):
    docs = _docs(spark, ["a"]).limit(0).withColumn("lang", F.lit("aa"))
    assert exact_dedup.exact_groups(docs).count() == exact_dedup.drop_exact_copies(docs).count() == 0
    assert near_dedup.drop_near_copies(docs).count() == 0
    assert language_id.keep_known_languages(docs, language_id.train_filters(docs)).count() == 0
    assert licenses.find_licenses(docs).count() == 0
    assert language_model.score_texts(docs, F.lit(True)).count() == 0
    network = quality_model.train_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert quality_model.score_quality(docs, network).count() == 0
