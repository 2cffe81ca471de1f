"""Column expressions: lenient casts, epoch handling, text splitting and repairs.

Every function takes and returns ``pyspark.sql.Column`` objects built from
built-in Spark SQL functions, so they stay inside whole-stage code generation
and never need a Python worker.
"""

from tabtext.functions.numbers import (
    days_between,
    epoch_seconds,
    epoch_text,
    hours_between,
    lenient_int,
    lenient_long,
)
from tabtext.functions.text import (
    concat_text,
    document_lines,
    lower_text,
    repair_quotes,
    space_words,
    word_tokens,
)
from tabtext.functions.categories import repair_country, repair_currency

__all__ = [
    "concat_text",
    "days_between",
    "document_lines",
    "epoch_seconds",
    "epoch_text",
    "hours_between",
    "lenient_int",
    "lenient_long",
    "lower_text",
    "repair_country",
    "repair_currency",
    "repair_quotes",
    "space_words",
    "word_tokens",
]
