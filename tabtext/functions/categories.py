"""Repairs for country and currency fields shifted by a broken export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repair_country(country: Column, currency: Column) -> Column:
    """``country``, or the raw ``currency`` when ``country`` is missing.

    Shifted exports leave ``country`` empty and put the country code (or a
    currency) in ``currency``; nothing is checked against a code list.
    """
    return F.coalesce(country, currency)


def repair_currency(currency: Column) -> Column:
    """``currency`` when exactly three characters (code points) long, else NULL."""
    return F.when(F.char_length(currency) == 3, currency)
