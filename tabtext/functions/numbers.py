"""Lenient number and epoch parsing that never raises under ANSI mode.

Raw exports hold numbers as text with junk mixed in (``abc``, ``1,000``,
``1e3``, `` 250 ``, ``1000.75``).  The wanted reading is the old non-strict
cast: trim spaces, accept plain decimal notation only, truncate toward zero,
and give NULL for anything else or anything out of range.  Spark 4's ``cast``
raises on junk and ``try_cast`` to an integer rejects decimals, so the
integer part is cut out as text first and then ``try_cast``; no double is
involved, so large values keep every digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation accepted by the lenient cast, spaces around it
# allowed: digits with an optional fraction (the group is the whole part), or
# a bare fraction.
WHOLE_PATTERN = r"^ *([+-]?\d+)(?:\.\d*)? *\z"
FRACTION_PATTERN = r"^ *[+-]?\.\d+ *\z"

# Instants representable as years 1 to 9999: 0001-01-01 00:00:00 and
# 9999-12-31 23:59:59 UTC in epoch seconds.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

_EPOCH_START_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _integral(col: Column, type_name: str) -> Column:
    whole = F.regexp_extract(col, WHOLE_PATTERN, 1).try_cast(type_name)
    return F.coalesce(whole, F.when(col.rlike(FRACTION_PATTERN), F.lit(0).cast(type_name)))


def lenient_int(col: Column) -> Column:
    """Text to a 32-bit integer, truncating toward zero; junk and overflow give NULL."""
    return _integral(col, "int")


def lenient_long(col: Column) -> Column:
    """Text to a 64-bit integer, truncating toward zero; junk and overflow give NULL."""
    return _integral(col, "bigint")


def valid_seconds(seconds: Column) -> Column:
    """Epoch seconds within years 1 to 9999; others give NULL."""
    return F.when(seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), seconds)


def epoch_seconds(col: Column) -> Column:
    """Epoch seconds held as text, or NULL when not a number or outside years 1-9999."""
    return valid_seconds(lenient_long(col))


def epoch_text(seconds: Column) -> Column:
    """Epoch seconds to ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone.

    The instant is built as a zone-free timestamp, so neither the session
    zone nor the machine zone enters the result.
    """
    stamp = F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_START_SQL))
    return F.date_format(stamp, "yyyy-MM-dd HH:mm:ss")


def utc_day(seconds: Column) -> Column:
    """Day number since 1970-01-01 of the UTC calendar date of an epoch second."""
    return F.floor(seconds / F.lit(86400))


def days_between(end_seconds: Column, start_seconds: Column) -> Column:
    """UTC calendar date of ``end`` minus that of ``start``, in days (midnights crossed)."""
    return (utc_day(end_seconds) - utc_day(start_seconds)).cast("int")


def hours_between(end_seconds: Column, start_seconds: Column) -> Column:
    """``(end - start) / 3600`` rounded to 3 decimals, halves away from zero.

    Computed on integers: thousandths of an hour are ``s * 1000 / 3600 =
    5 s / 18``, rounded half up as ``floor((5 |s| + 9) / 18)`` with the sign
    put back.  Ties (gaps with ``s % 18 == 9``) are common, and integer
    arithmetic decides them exactly; a negative gap rounding to zero gives
    ``0.0``, never ``-0.0``.
    """
    gap = end_seconds - start_seconds
    magnitude = F.floor((F.abs(gap) * F.lit(5) + F.lit(9)) / F.lit(18))
    thousandths = F.when(gap >= 0, magnitude).otherwise(-magnitude)
    return thousandths / F.lit(1000.0)
