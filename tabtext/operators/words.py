"""Word counting over lines of text.

Words are the pieces of a line split at single spaces with Java's rules
(see ``tabtext.functions.space_words``): the empty string is a word, tabs do
not split.  Counting is ``explode`` + ``groupBy().count()``, which Spark runs
as a partial aggregate in every map task followed by one shuffle on the word,
so a word that makes up a third of the corpus is summed map-side and never
piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabtext.functions.text import document_lines, space_words
from tabtext.operators.ranking import global_rank, top_k, top_k_per_group



def word_order() -> list[Column]:
    """Total order used by every word report: count descending, word ascending."""
    return [F.desc("count"), F.asc("word")]


def split_lines(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per line of every document (``value``), split at any line break."""
    keep = keep or []
    return docs.select(*keep, F.explode(document_lines(F.col(text_col))).alias("value"))


def line_words(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence, with its 1-based ``position`` in the line."""
    keep = keep or []
    exploded = lines.select(*keep, F.posexplode(space_words(F.col(value_col))).alias("pos", "word"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "word")


def words(lines: DataFrame, value_col: str = "value", fold: bool = False, keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence (``word``), lower-cased when ``fold``."""
    keep = keep or []
    word = F.explode(space_words(F.col(value_col)))
    out = lines.select(*keep, word.alias("word"))
    if fold:
        out = out.withColumn("word", F.lower(F.col("word")))
    return out


def word_count(lines: DataFrame, value_col: str = "value", fold: bool = False, by: list[str] | None = None) -> DataFrame:
    """Occurrences of every word (``word``, ``count`` bigint), optionally per ``by`` columns."""
    by = by or []
    return words(lines, value_col, fold, keep=by).groupBy(*by, "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order."""
    return top_k(counts, k, word_order())


def top_words_per_group(counts: DataFrame, group: list[str], k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of every group, numbered by ``rank`` (int)."""
    ranked = top_k_per_group(counts, group, word_order(), k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def ranked_word_counts(counts: DataFrame) -> DataFrame:
    """Every word with its count and unique 1-based ``rank`` (count desc, word asc)."""
    return global_rank(counts, word_order())


def corpus_totals(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row: exact ``distinct_words``, ``total_words`` and ``lines``.

    A single pass: every line yields its words, or one NULL row when it has
    none, so lines, word occurrences and distinct words come from one
    aggregate (Spark plans the distinct count as a per-word partial
    aggregate, a shuffle on the word, and a final count).
    """
    exploded = lines.select(F.posexplode_outer(space_words(F.col(value_col))).alias("pos", "word"))
    return exploded.agg(
        F.count_distinct("word").cast("bigint").alias("distinct_words"),
        F.count("word").cast("bigint").alias("total_words"),
        F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, F.lit(1))).cast("bigint").alias("lines"),
    )


def first_lines(lines: DataFrame, n: int = 5, file_col: str = "file_name", line_col: str = "line_no") -> DataFrame:
    """The ``n`` first lines of every file; repeated deliveries of a line appear once.

    ``dense_rank`` gives both copies of a repeated line the same rank, so
    the per-file limit (applied partially before the shuffle) keeps at most
    ``2 n`` rows per file and the duplicates are dropped only among those.
    """
    window = Window.partitionBy(file_col).orderBy(F.asc(line_col))
    head = lines.withColumn("_r", F.dense_rank().over(window)).where(F.col("_r") <= n)
    return head.drop("_r").dropDuplicates([file_col, line_col]).orderBy(file_col, line_col)
