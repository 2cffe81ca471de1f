"""Text and category features in long form: vocabularies, term counts, IDF, TF-IDF, indexes.

These are the quantities the model's MLlib stages compute inside vectors
(CountVectorizer, IDF, StringIndexer, VectorAssembler), stated as tables of
``(row, term or feature, value)`` so they can be inspected, joined and
checked term by term instead of by vector position.

Scale notes: terms are counted inside each row, without a shuffle.  A
vocabulary is capped (262,144 terms by default), which bounds the tables
joined against the exploded terms; they are still broadcast only after
their size is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.operators.ranking import global_rank
from tabtext.operators.tokens import row_token_counts
from tabtext.runtime import join_small

# Largest vocabulary, as MLlib's CountVectorizer default.
MAX_VOCABULARY = 1 << 18

NUMERIC_FEATURES = ["days_campaign", "hours_prepa", "goal", "country_indexed", "currency_indexed"]


def _cap(terms: DataFrame, max_size: int) -> DataFrame:
    if terms.count() <= max_size:
        return terms
    ranked = global_rank(terms, [F.desc("occurrences"), F.asc("term")], "_vocab_rank")
    return ranked.where(F.col("_vocab_rank") <= max_size).drop("_vocab_rank")


def vocabulary(
    freqs: DataFrame, min_df: float, n_docs: int | None = None, max_size: int = MAX_VOCABULARY
) -> DataFrame:
    """Terms in at least ``min_df`` rows (a fraction of ``n_docs`` when below 1).

    ``freqs`` is ``token_frequencies`` output.  When more than ``max_size``
    terms qualify, the ``max_size`` with most occurrences are kept (ties by
    term), found by a distributed rank.  Columns: ``term``, ``documents``,
    ``occurrences``.
    """
    threshold = min_df if min_df >= 1 or n_docs is None else min_df * n_docs
    terms = freqs.where(F.col("documents") >= F.lit(threshold)).select(
        F.col("token").alias("term"), "documents", "occurrences"
    )
    return _cap(terms, max_size)


def vocabularies(freqs: DataFrame, min_dfs: list[float], max_size: int = MAX_VOCABULARY) -> DataFrame:
    """The vocabulary of every absolute ``min_df`` in one table: ``min_df``, ``term``, ``documents``, ``occurrences``."""
    grid = F.explode(F.array(*[F.lit(float(m)) for m in min_dfs]))
    tagged = freqs.select(grid.alias("min_df"), "token", "documents", "occurrences").where(
        F.col("documents") >= F.col("min_df")
    )
    sizes = {r["min_df"]: r["n"] for r in tagged.groupBy("min_df").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = tagged.select("min_df", F.col("token").alias("term"), "documents", "occurrences")
    if all(n <= max_size for n in sizes.values()):
        return out
    parts = []
    for m in min_dfs:
        part = out.where(F.col("min_df") == F.lit(float(m)))
        parts.append(_cap(part, max_size) if sizes.get(float(m), 0) > max_size else part)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def vocabulary_sizes(vocabs: DataFrame, min_dfs: list[float]) -> DataFrame:
    """Number of terms per ``min_df``, 0 included for empty vocabularies."""
    counts = vocabs.groupBy("min_df").agg(F.count(F.lit(1)).alias("terms"))
    wide = counts.agg(
        *[
            F.coalesce(F.max(F.when(F.col("min_df") == F.lit(float(m)), F.col("terms"))), F.lit(0)).alias(f"m{i}")
            for i, m in enumerate(min_dfs)
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(float(m)).alias("min_df"), F.col(f"m{i}").cast("bigint").alias("terms"))
            for i, m in enumerate(min_dfs)
        ]
    )
    return wide.select(F.inline(rows))


def term_counts(df: DataFrame, vocab: DataFrame, keep: list[str], tokens_col: str = "tokens") -> DataFrame:
    """One row per (row, vocabulary term in its list): ``keep`` columns, ``term``, ``count``."""
    counts = row_token_counts(df, keep, tokens_col).withColumnRenamed("token", "term")
    return join_small(counts, vocab.select("term"), "term").select(*keep, "term", "count")


def idf_weights(vocab: DataFrame, n_docs: int) -> DataFrame:
    """``term``, ``documents`` and ``idf = ln((N + 1) / (documents + 1))`` for every vocabulary term."""
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("documents") + F.lit(1.0)))
    return vocab.select("term", "documents", idf.alias("idf"))


def tf_idf(counts: DataFrame, idf: DataFrame, keep: list[str]) -> DataFrame:
    """Unnormalised TF-IDF: ``weight = count * idf`` for every term-count row (``keep`` columns carried)."""
    joined = join_small(counts, idf.select("term", "idf"), "term")
    return joined.select(*keep, "term", (F.col("count") * F.col("idf")).alias("weight"))


def category_indexes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Codes of every value of ``columns`` by descending frequency, ties by value.

    One row per (``column``, ``value``) with ``rows`` and ``idx`` (double);
    missing values share the extra index equal to the number of present
    values, as do values unseen when the codes are applied elsewhere.  The
    counts of all columns come from one aggregate; only the per-value counts
    (one row per distinct category) are ranked, by one distributed sort.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    counts = (
        df.select(pairs.alias("p"))
        .select("p.column", "p.value")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # A column's missing value comes last, so its place is the number of present values.
    order = [F.asc("column"), F.col("value").isNull(), F.desc("rows"), F.asc("value")]
    ranked = global_rank(counts, order, "_rank")
    first = ranked.groupBy("column").agg(F.min("_rank").alias("_first"))
    idx = F.col("_rank") - F.col("_first")
    return ranked.join(F.broadcast(first), "column").select("column", "value", "rows", idx.cast("double").alias("idx"))


def apply_indexes(df: DataFrame, indexes: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add index columns (``{input: output}``) from ``category_indexes``; missing and unseen get the extra index."""
    extras = {
        r["column"]: r["n"]
        for r in indexes.groupBy("column").agg(F.count("value").alias("n")).collect()
    }
    out = df
    for src, dst in columns.items():
        codes = indexes.where((F.col("column") == F.lit(src)) & F.col("value").isNotNull()).select(
            F.col("value").alias(src), F.col("idx").alias(dst)
        )
        out = join_small(out, codes, src, "left")
        out = out.withColumn(dst, F.coalesce(F.col(dst), F.lit(float(extras.get(src, 0)))))
    return out


def assembled_features(
    rows: DataFrame, weights: DataFrame, indexes: DataFrame, keep: list[str]
) -> DataFrame:
    """The model's features per row in long form: TF-IDF terms, then five numeric columns.

    ``weights`` is ``tf_idf`` output for ``rows``; the numeric features are
    named with a leading ``#`` so they never clash with terms.
    """
    indexed = apply_indexes(rows, indexes, {"country2": "country_indexed", "currency2": "currency_indexed"})
    numeric = F.explode(
        F.array(*[F.struct(F.lit(f"#{c}").alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_FEATURES])
    )
    numeric_rows = indexed.select(*keep, numeric.alias("f")).select(*keep, "f.feature", "f.value")
    term_rows = weights.select(*keep, F.col("term").alias("feature"), F.col("weight").alias("value"))
    return term_rows.unionByName(numeric_rows)


def corpus_size(df: DataFrame) -> int:
    """Number of rows (documents) of ``df``, the ``N`` of IDF."""
    return int(df.count())
