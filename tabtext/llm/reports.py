"""The language-model data operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.llm import (
    byte_pairs,
    exact_dedup,
    language_id,
    language_model,
    licenses,
    merkle,
    near_dedup,
    packing,
    personal_data,
    pieces,
    quality_model,
    quality_rules,
    whitening,
)
from tabtext.sources.files import read_table

EXACT_COPIES_SQL = r"""
WITH d AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text_sha256) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY text_sha256) AS kept,
       text_sha256
FROM d
"""


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the row that stays for its text, and the size of its group of equal texts."""
    return exact_dedup.exact_groups(read_table(spark, tables_dir, "documents"))


def _fold(column: str, folds: int):
    """A fixed split of documents: CRC-32 of the id as text, modulo ``folds``."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds)), F.lit(-1))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score per document from a network trained on four fifths of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    network = quality_model.train_quality(docs, labels.where(_fold("doc_id", 5) != 0))
    return quality_model.score_quality(docs, network).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language per document, learned from three quarters of the language column."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train_filters(docs.where(_fold("doc_id", 4) != 2))
    return language_id.predict_language(docs, model).select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, all spans, and a digest of the checksum-free kinds."""
    base = [k.name for k in personal_data.KINDS[:4]]
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id",
        *[count(k) for k in base],
        F.sha2(personal_data.span_list(known), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per document and the verdict of the quality rules."""
    ruled = quality_rules.apply_rules(quality_rules.measures(read_table(spark, tables_dir, "documents"), lang_col="lang"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return ruled.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("kept")).alias("kept"),
        "failed_rules",
    )


def sentence_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of SentencePiece ids per document, with digests of the ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.piece_digests(read_table(spark, tables_dir, "documents"), pieces.read_vocabulary(path))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document in training sequences of 2048 tokens; documents end with id 1."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenized = packing.tokenize(read_table(spark, tables_dir, "documents"), file.read(), end_id=1)
    return packing.pack(tokenized, length=2048).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices found in each document."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the smallest id of its group of texts that share 85 % of their shingles."""
    return near_dedup.near_groups(read_table(spark, tables_dir, "documents"), threshold=85).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram and mixing-model log10 probability per document, learned from four fifths of the documents."""
    scored = language_model.score_texts(read_table(spark, tables_dir, "documents"), _fold("doc_id", 5) != 1)
    return scored.select("doc_id", (_fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def byte_pair_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of byte-level BPE ids per document, with digests of the ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    coded = byte_pairs.encode_texts(read_table(spark, tables_dir, "documents"), tokenizer, decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof that each document belongs to the manifest of the table.

    The records of a seventh of the documents are checked with a wrong
    ``n_chars``, so their proof must fail.
    """
    docs = read_table(spark, tables_dir, "documents")
    altered = F.col("n_chars") + (_fold("doc_id", 7) == 0).cast("int")
    leaves = docs.select(
        "doc_id",
        "lang",
        merkle.record_hash(*map(F.col, ["doc_id", "source", "lang", "n_chars", "text"])).alias("leaf"),
        merkle.record_hash(F.col("doc_id"), F.col("source"), F.col("lang"), altered, F.col("text")).alias("checked"),
    )
    proven = merkle.prove_records(leaves).withColumn("folded_root", merkle.fold_proof(F.col("checked"), F.col("proof")))
    digest = F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256")
    return proven.select("doc_id", "leaf", "subroot", "root", digest, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading components, scaled to unit variance."""
    vectors = whitening.whole_vectors(read_table(spark, tables_dir, "embeddings"))
    model, fitted = whitening.fit_whitening(vectors, count=4)
    error = whitening.identity_error(fitted, model)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
