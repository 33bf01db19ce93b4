"""Date expressions: integer ``yyyyMMdd`` dates and calendar helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import col


def usable_int_date(c: str | Column) -> Column:
    """True when an integer is positive and has exactly 8 digits."""
    return col(c).between(10_000_000, 99_999_999)


def int_to_date(c: str | Column, strict: bool = True) -> Column:
    """Date spelled by a ``yyyyMMdd`` integer; NULL when not positive or not 8 digits.

    An impossible 8-digit value (such as 20240230) fails the job when ``strict``
    (ANSI parsing) and becomes NULL otherwise.
    """
    x = col(c)
    if strict:
        # Digits split arithmetically; make_date rejects an impossible date under ANSI.
        parsed = F.make_date(F.floor(x / 10000).cast("int"), F.floor(x / 100).cast("int") % 100, x % 100)
    else:
        parsed = F.try_to_date(x.cast("string"), "yyyyMMdd")
    return F.when(usable_int_date(c), parsed)


def clock(as_of: _dt.datetime) -> Column:
    """The run clock as a ``timestamp_ntz`` literal, independent of any time zone."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(c), "month")


def whole_years_between(born: str | Column, on: str | Column) -> Column:
    """Age in whole years on a date, counting a birthday reached that day."""
    return F.floor(F.months_between(col(on), col(born)) / F.lit(12)).cast("int")


def months_between_starts(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    s, e = col(start), col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")
