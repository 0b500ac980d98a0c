"""Calendar expressions over DATE columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(d: Column | str | dt.date) -> Column:
    if isinstance(d, dt.date):
        return F.lit(d)
    return _col(d)


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(_col(c), "month")


def days_between(start: Column | str | dt.date, end: Column | str | dt.date) -> Column:
    """Whole days from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.datediff(_date(end), _date(start))


def calendar_months(start: Column | str | dt.date, end: Column | str | dt.date) -> Column:
    """Whole calendar months from ``start`` to ``end``: years * 12 + months of
    the calendar difference, truncated toward zero (negative if earlier)."""
    return F.timestamp_diff("MONTH", _date(start), _date(end)).cast("int")


def whole_years(start: Column | str | dt.date, end: Column | str | dt.date) -> Column:
    """Whole calendar years from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("YEAR", _date(start), _date(end)).cast("int")
