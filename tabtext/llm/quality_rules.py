"""Heuristic quality rules compiled into Spark projections.

``RULES`` is the threshold table.  ``measures`` computes each document's
counts, ``apply_rules`` turns the table into one boolean expression over them.
Nothing is shuffled and no user function runs.

NULL text counts as a document without words.  Such documents, and all others
with fewer words than ``RULES`` asks for, fail.  A rule whose measure is NULL
does not apply: texts in a language without a list need no stop words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8  # words of a repeated passage

# Frequent function words by language.
STOP_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "with", "for", "was"],
    "de": ["der", "die", "das", "und", "ist", "mit", "von", "den", "ein", "nicht"],
    "fr": ["le", "la", "les", "de", "des", "et", "un", "une", "que", "pour"],
    "es": ["el", "los", "las", "y", "en", "se", "por", "con", "una", "del"],
}

# measure, least value, largest value (None: no bound)
RULES: list[tuple[str, float | None, float | None]] = [
    ("n_words", 20, None),
    ("repeat_word_ratio", None, 0.3),
    ("mean_word_chars", 2, 20),
    ("symbol_ratio", None, 0.25),
    ("dup_line_ratio", None, 0.5),
    ("stop_word_ratio", 0.01, None),
]

RATIOS = {
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
}


def _words_in_repeats(pairs: Column) -> Column:
    """Words inside windows found twice or more, from (hash, position) pairs sorted by hash."""
    last = F.size(pairs) - 1

    def repeated(i: Column) -> Column:
        here = pairs[i]["h"]
        return ((i > 0) & (here == pairs[F.greatest(i - 1, F.lit(0))]["h"])) | (
            (i < last) & (here == pairs[F.least(i + 1, last)]["h"])
        )

    places = F.array_sort(F.transform(F.filter(F.sequence(F.lit(0), last), repeated), lambda i: pairs[i]["i"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("at"))
    return F.aggregate(
        places,
        start,
        lambda a, p: F.struct((a["words"] + F.least(F.lit(WINDOW), p - a["at"])).alias("words"), p.alias("at")),
        lambda a: a["words"],
    )


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = None) -> DataFrame:
    """Counts per document: words, their characters, symbols, lines, repeated lines, repeated and stop words.

    ``n_repeat_words`` counts the words that lie in an eight-word passage found
    twice or more in the text; ``n_dup_lines`` the lines with a word that equal
    an earlier line.  ``n_stop_words`` counts the words of all lists; it is NULL
    where ``lang_col`` names a language that has none.  The steps are separate projections so that no array is
    built twice; Spark runs them as one stage without a shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    listed = F.coalesce(F.col(lang_col).isin(list(STOP_WORDS)), F.lit(True)) if lang_col else F.lit(True)
    split = docs.select(F.col(id_col).alias("id"), text.alias("text"), listed.alias("listed")).select(
        "id",
        "listed",
        "text",
        F.array_remove(F.split("text", SPACE_RUN), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    stop_words = sorted({word for words in STOP_WORDS.values() for word in words})
    windows = F.when(
        F.size("words") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
    )
    counted = split.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("listed"), F.size(F.filter("words", lambda w: F.lower(w).isin(stop_words)))).cast("long").alias("n_stop_words"),
        windows.alias("windows"),
    )
    # Only texts with a repeated window need its places.
    pairs = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    placed = counted.withColumn("pairs", pairs).drop("windows")
    repeat = F.when(F.col("pairs").isNull(), F.lit(0)).otherwise(_words_in_repeats(F.col("pairs")))
    return placed.withColumn("n_repeat_words", repeat.cast("long")).drop("pairs").withColumnRenamed("id", id_col)


def _ratio(name: str) -> Column:
    if name not in RATIOS:
        return F.col(name)
    top, bottom = RATIOS[name]
    return F.col(top) / F.greatest(F.col(bottom), F.lit(1))


def apply_rules(measured: DataFrame, rules: list[tuple[str, float | None, float | None]] = RULES) -> DataFrame:
    """Add ``failed_rules`` (names of the rules a document breaks) and ``kept``."""

    def broken(rule: tuple[str, float | None, float | None]) -> Column:
        name, low, high = rule
        bounds = [_ratio(name) < low] if low is not None else []
        bounds += [_ratio(name) > high] if high is not None else []
        return reduce(lambda a, b: a | b, bounds, F.lit(False))

    failed = F.array_compact(F.array(*[F.when(broken(r), F.lit(r[0])) for r in rules]))
    return measured.withColumn("failed_rules", failed).withColumn("kept", F.size("failed_rules") == 0)
