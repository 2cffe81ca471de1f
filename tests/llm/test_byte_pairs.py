"""Byte-level BPE against the tokenizer library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabtext.llm import byte_pairs, reports

PARTS = ["'s", "'re", "'l", "''", " ", "  ", "\n", "\t", "the", "Qz", "23", "!", "é", "日本", "🙂", "<|endoftext|>", "<|end", "́", " ", "ᲊ", "aaaa", "\x00"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts():
    rng = random.Random(3)
    odd = [None, "", "x" * 30_000, "".join(rng.choices("etaoinqzx", k=50_000)), "the" * 9000]
    return odd + ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(3000)]


def test_ids_and_texts_equal_the_library(spark, tokenizer_path):
    import tokenizers

    library, texts = tokenizers.Tokenizer.from_file(tokenizer_path), _texts()
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids int, n_tokens string")
    encoded = byte_pairs.encode_texts(docs, tokenizer)
    found = {r["doc_id"]: r for r in encoded.withColumn("kept", F.col("ids")).transform(lambda d: byte_pairs.decode_ids(d, tokenizer)).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["kept"], "<u4").tolist() == want and found[i]["n_tokens"] == len(want)
        assert found[i]["text"] == library.decode(want, skip_special_tokens=False)
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs.limit(0), tokenizer), tokenizer).count() == 0


def test_bytes_that_are_no_text(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        coder = byte_pairs.coder(file.read())
    half = coder.byte_ids[[0xC3]].astype("<u4").tobytes()
    assert coder.decode(half) == "�" and coder.decode(b"") == ""


def test_digests_of_documents(spark, data_root):
    rows = reports.byte_pair_tokens(spark, os.path.join(data_root, "odd"))
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    texts = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("decoded_sha256"))
    assert rows.count() == docs.count() and rows.select("doc_id", "decoded_sha256").exceptAll(texts).count() == 0
