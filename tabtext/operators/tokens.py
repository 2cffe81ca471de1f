"""Model tokens of a text column, stop words, corpus singletons and token frequencies.

Tokens are lower-cased runs of ASCII letters, digits and underscore (see
``tabtext.functions.word_tokens``).  Corpus-wide steps stay distributed:

* corpus and document frequencies come from one aggregate on the token,
  fed by each row's own token counts;
* singleton removal never sends a word list to the driver: singletons are
  found by an aggregate that also remembers which row holds each, grouped
  per row, and joined back on a key of the row.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.functions.stop_words import ENGLISH_STOP_WORDS
from tabtext.functions.text import word_tokens
from tabtext.runtime import computed_once, cut_lineage


def tokenize(df: DataFrame, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """Add ``out``: the lower-case word tokens of ``text_col``, order and repeats kept."""
    return df.withColumn(out, word_tokens(F.col(text_col)))


def stop_words_remover(input_col: str = "tokens", output_col: str = "tokens") -> StopWordsRemover:
    """MLlib stage removing the English stop words, case-insensitively."""
    return StopWordsRemover(
        inputCol=input_col,
        outputCol=output_col,
        stopWords=list(ENGLISH_STOP_WORDS),
        caseSensitive=False,
    )


def remove_stop_words(df: DataFrame, tokens_col: str = "tokens", out: str | None = None) -> DataFrame:
    """Drop English stop words from every token list; other tokens keep order and repeats.

    The MLlib stage cannot write over its input column, so it writes a
    temporary column that then takes the name ``out`` (by default the input's).
    """
    tmp = "_without_stop_words"
    removed = stop_words_remover(tokens_col, tmp).transform(df)
    return removed.withColumn(out or tokens_col, F.col(tmp)).drop(tmp)


def row_token_counts(df: DataFrame, keep: list[str], tokens_col: str = "tokens") -> DataFrame:
    """One row per distinct token of each list: the ``keep`` columns, ``token`` and its ``count`` there.

    Counted inside the row, without a shuffle: in the sorted list a token's
    count is the length of its run.
    """
    ordered = computed_once(df.select(*keep, tokens_col), {tokens_col: F.sort_array(tokens_col)})
    tokens, starts = F.col(tokens_col), F.col("_starts")
    first = F.transform(tokens, lambda t, i: F.when(~F.get(tokens, i - 1).eqNullSafe(t), i))
    marked = computed_once(ordered, {"_starts": F.array_compact(first)})
    runs = F.transform(
        starts,
        lambda start, i: F.struct(
            F.get(tokens, start).alias("token"),
            (F.coalesce(F.get(starts, i + 1), F.size(tokens)) - start).cast("bigint").alias("count"),
        ),
    )
    return marked.select(*keep, F.inline(runs))


def token_frequencies(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Every distinct token with ``occurrences`` (all lists) and ``documents`` (rows holding it)."""
    return row_token_counts(df, [], tokens_col).groupBy("token").agg(
        F.sum("count").alias("occurrences"), F.count(F.lit(1)).alias("documents")
    )


def singleton_tokens(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Tokens whose occurrences over all lists total exactly one (``token``)."""
    counts = df.select(F.explode(F.col(tokens_col)).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return counts.where(F.col("_n") == 1).select("token")


def remove_tokens_by_row(df: DataFrame, tokens_col: str, removed: DataFrame, key_col: str) -> DataFrame:
    """Filter each row's list by the tokens ``removed`` lists for its key (``key_col``, ``_drop``)."""
    joined = df.join(removed, key_col, "left")
    kept = F.filter(
        F.col(tokens_col), lambda t: ~F.coalesce(F.array_contains(F.col("_drop"), t), F.lit(False))
    )
    return joined.withColumn(tokens_col, kept).drop("_drop")


def remove_singletons(df: DataFrame, tokens_col: str = "tokens", row_key: str | None = None) -> DataFrame:
    """Remove corpus singletons from every token list; rows are never dropped.

    Lists keep their order and repeats, and a list without a singleton is
    unchanged.  ``row_key`` names a column that tells rows apart and stays the
    same when they are read again, such as ``with_row_position`` adds; without
    one the rows are numbered and saved first.  Equal texts have different
    keys, so the join by row has no hot key.
    """
    key = "_tokens_key"
    if row_key:
        keyed = df.withColumn(key, F.col(row_key))
    else:
        keyed = cut_lineage(df.withColumn(key, F.monotonically_increasing_id()))
    occ = keyed.select(key, F.explode(F.col(tokens_col)).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("_n"), F.min(key).alias(key)
    )
    per_row = occ.where(F.col("_n") == 1).groupBy(key).agg(F.collect_list("token").alias("_drop"))
    return remove_tokens_by_row(keyed, tokens_col, per_row, key).drop(key)


def remove_stop_words_and_singletons(
    df: DataFrame, tokens_col: str = "tokens", row_key: str | None = None
) -> DataFrame:
    """Remove English stop words and corpus singletons (found before stop words go)."""
    return remove_stop_words(remove_singletons(df, tokens_col, row_key), tokens_col)
