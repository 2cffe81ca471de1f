"""Text expressions: space-separated words, document lines, tokens, repairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make up a model token: ASCII letters, digits and underscore
# (the ASCII meaning of the regex class \w).  Everything else separates.
TOKEN_PATTERN = "[A-Za-z0-9_]+"

# SQL form of the tokenizer, shared by the column expression and by the
# SQLTransformer stage of saved models so both always agree.
TOKENS_SQL = "regexp_extract_all(lower({col}), '" + TOKEN_PATTERN + "', 0)"


def space_words(line: Column) -> Column:
    """Split a line at every single space, as Java's ``String.split(" ")`` does.

    Leading and inner empty strings are words, trailing ones are dropped:
    ``""`` gives ``[""]``, an all-space line gives ``[]``, tabs do not split.
    SQL ``split`` keeps trailing empties, so trailing spaces are cut first.
    """
    empty = F.array().cast("array<string>")
    return F.when(line.rlike(r"\A +\z"), empty).otherwise(F.split(F.rtrim(line), " ", -1))


def document_lines(text: Column) -> Column:
    """Split a document into lines at ``\\r\\n``, ``\\n`` or ``\\r``; a final break adds no line."""
    body = F.regexp_replace(text, r"(\r\n|\n|\r)\z", "")
    return F.split(body, r"\r\n|\n|\r", -1)


def lower_text(col: Column) -> Column:
    """Lower-case by Spark's Unicode case mapping; NULL stays NULL."""
    return F.lower(col)


def concat_text(*cols: Column) -> Column:
    """Join values with one space, skipping NULLs but not empty strings; all NULL gives ``""``."""
    return F.concat_ws(" ", *cols)


def word_tokens(text: Column) -> Column:
    """Lower-case, then keep each maximal run of ASCII letters, digits and underscore.

    ``Café-crème, it's A_1!`` gives ``[caf, cr, me, it, s, a_1]``; an empty
    text gives ``[]``.  Order and repeats are kept.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def repair_quotes(line: Column) -> Column:
    """Replace every run of two or more double quotes with one space."""
    return F.regexp_replace(line, '"{2,}', " ")
