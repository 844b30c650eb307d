"""Parsing of store codes and ``yyyyMMdd`` keys, calendar parts, truncation.

All functions return native Spark column expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_store_id(code: Column | str) -> Column:
    """Integer store id from a raw store code such as ``S0001234``.

    The first character is dropped whatever it is (banner letter, digit or
    space), white space around the rest is removed, and the rest must be one or
    more ASCII digits; leading zeros are ignored.  Anything else gives null.
    """
    rest = F.regexp_replace(F.substring(_col(code), 2, 1 << 30), r"^\s+|\s+$", "")
    return F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("int"))


def parse_date_key(key: Column | str) -> Column:
    """Date of an integer ``yyyyMMdd`` key; null unless it has exactly eight
    digits that form a real Gregorian date."""
    k = _col(key)
    return F.when(
        k.between(10000000, 99999999),
        F.try_to_date(k.cast("string"), "yyyyMMdd"),
    )


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Calendar year, month, ISO week and day of month of a date column.

    Year is the calendar year, not the ISO year: 2017-01-01 is year 2017,
    week 52.  Never use ``(year, week)`` as a key.
    """
    d = _col(date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "week": F.weekofyear(d),
        "day_of_month": F.dayofmonth(d),
    }


def truncate_toward_zero(value: Column | str) -> Column:
    """Drop the fractional part toward zero (2.7 -> 2, -2.7 -> -2); null stays null."""
    return _col(value).cast("double").try_cast("int")
