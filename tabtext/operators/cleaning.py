"""Cleaning raw campaign records into the training table.

Raw records arrive with every column as text.  The steps, each a
``DataFrame -> DataFrame`` function usable on its own:

1. ``mark_missing``      the export's ``false`` marker becomes NULL
2. ``cast_numbers``      ``goal``, ``backers_count``, ``final_status`` to int, leniently
3. ``parse_epochs``      epoch texts to seconds
4. ``derive_dates``      epoch seconds to UTC ``yyyy-MM-dd HH:mm:ss`` text
5. ``derive_durations``  ``days_campaign`` (UTC dates) and ``hours_prepa`` (3 decimals)
6. ``repair_fields``     ``country2`` / ``currency2`` from shifted exports
7. ``derive_text``       lower-cased text columns and their join ``text``
8. filters               valid durations, positive goal, 0/1 label

``clean_campaigns`` chains them.  All of it is narrow (no shuffle), and every
number is parsed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtext.functions.categories import repair_country, repair_currency
from tabtext.functions.numbers import (
    days_between,
    epoch_text,
    hours_between,
    lenient_int,
    lenient_long,
    valid_seconds,
)
from tabtext.functions.text import concat_text, lower_text
from tabtext.runtime import computed_once
from tabtext.sources.files import MISSING_MARKER

# Columns of a raw campaign export, in their usual order.
RAW_COLUMNS = [
    "project_id", "name", "desc", "goal", "keywords", "disable_communication",
    "country", "currency", "deadline", "state_changed_at", "created_at",
    "launched_at", "backers_count", "final_status",
]

# Columns of the cleaned training table, in order.
CLEAN_COLUMNS = [
    "project_id", "name", "desc", "goal", "keywords", "final_status", "country2",
    "currency2", "deadline2", "launched_at2", "created_at2", "days_campaign",
    "hours_prepa", "text",
]

NUMBER_COLUMNS = ["goal", "backers_count", "final_status"]
EPOCH_COLUMNS = {"deadline": "deadline2", "launched_at": "launched_at2", "created_at": "created_at2"}
TEXT_COLUMNS = ["name", "desc", "keywords"]

# Columns that carry no signal or leak the outcome, dropped by the cleaning job.
DROPPED_COLUMNS = ["disable_communication", "backers_count", "state_changed_at"]

# Reasons a raw record leaves the cleaning job, in the order the rules apply.
REJECTION_REASONS = ["durations", "goal", "label", "kept"]


def mark_missing(df: DataFrame, marker: str = MISSING_MARKER, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace every string field equal to ``marker`` with NULL (``False`` is not the marker)."""
    string_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns(
        {c: F.when(F.col(c) != F.lit(marker), F.col(c)) for c in string_cols if c not in keep}
    )


def cast_numbers(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Lenient integer casts of the number columns, in place."""
    columns = NUMBER_COLUMNS if columns is None else columns
    return computed_once(df, {c: lenient_int(F.col(c)) for c in columns})


def parse_epochs(df: DataFrame) -> DataFrame:
    """``deadline``, ``launched_at`` and ``created_at`` as epoch seconds, in place."""
    parsed = computed_once(df, {c: lenient_long(F.col(c)) for c in EPOCH_COLUMNS})
    return parsed.withColumns({c: valid_seconds(F.col(c)) for c in EPOCH_COLUMNS})


def derive_dates(df: DataFrame) -> DataFrame:
    """``deadline2``, ``launched_at2``, ``created_at2`` as UTC date-time text, from ``parse_epochs`` output."""
    return df.withColumns({out: epoch_text(F.col(src)) for src, out in EPOCH_COLUMNS.items()})


def derive_durations(df: DataFrame) -> DataFrame:
    """``days_campaign`` (int, UTC days) and ``hours_prepa`` (double, 3 decimals), from ``parse_epochs`` output."""
    return df.withColumns(
        {
            "days_campaign": days_between(F.col("deadline"), F.col("launched_at")),
            "hours_prepa": hours_between(F.col("launched_at"), F.col("created_at")),
        }
    )


def repair_fields(df: DataFrame) -> DataFrame:
    """``country2`` and ``currency2``, both read from the raw ``currency``."""
    return df.withColumns(
        {
            "country2": repair_country(F.col("country"), F.col("currency")),
            "currency2": repair_currency(F.col("currency")),
        }
    )


def derive_text(df: DataFrame) -> DataFrame:
    """Lower-case the text columns in place and join them into ``text`` (never NULL)."""
    lowered = df.withColumns({c: lower_text(F.col(c)) for c in TEXT_COLUMNS})
    return lowered.withColumn("text", concat_text(*[F.col(c) for c in TEXT_COLUMNS]))


def fill_missing(df: DataFrame, values: dict[str, float] | None = None) -> DataFrame:
    """Put ``-1`` in missing ``goal``, ``days_campaign`` and ``hours_prepa`` (or ``values``)."""
    values = values or {"goal": -1, "days_campaign": -1, "hours_prepa": -1.0}
    return df.fillna(values)


def valid_durations(df: DataFrame) -> Column:
    return (F.col("hours_prepa") >= 0) & (F.col("days_campaign") >= 0)


def keep_valid_durations(df: DataFrame) -> DataFrame:
    """Rows with ``hours_prepa >= 0`` and ``days_campaign >= 0``; NULL fails."""
    return df.where(valid_durations(df))


def keep_positive_goal(df: DataFrame) -> DataFrame:
    """Rows whose integer ``goal`` is above zero."""
    return df.where(F.col("goal") > 0)


def keep_labels(df: DataFrame, label: str = "final_status", labels: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Rows whose label is one of ``labels``; other states and NULL go."""
    return df.where(F.col(label).isin(*labels))


def typed_campaigns(raw: DataFrame) -> DataFrame:
    """Raw records with missing markers applied and every derived column added, unfiltered."""
    numbers = [c for c in NUMBER_COLUMNS if c not in DROPPED_COLUMNS]
    parsed = parse_epochs(cast_numbers(mark_missing(raw), numbers))
    return derive_text(repair_fields(derive_durations(derive_dates(parsed))))


def clean_campaigns(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The cleaning job's row logic: derive, filter, and keep the training columns.

    Filters run in the job's order -- durations, then goal, then label -- and
    repeated records stay.  ``keep`` names extra columns to carry along
    (such as a row identity).
    """
    typed = typed_campaigns(raw)
    kept = keep_labels(keep_positive_goal(keep_valid_durations(typed)))
    superseded = ["country", "currency", *EPOCH_COLUMNS]
    return kept.drop(*DROPPED_COLUMNS, *superseded).select(*CLEAN_COLUMNS, *(keep or []))


def rejection_reason(df: DataFrame) -> Column:
    """The first cleaning rule a typed record fails, or ``kept``."""
    return (
        F.when(~F.coalesce(valid_durations(df), F.lit(False)), F.lit("durations"))
        .when(~F.coalesce(F.col("goal") > 0, F.lit(False)), F.lit("goal"))
        .when(~F.coalesce(F.col("final_status").isin(0, 1), F.lit(False)), F.lit("label"))
        .otherwise(F.lit("kept"))
    )
