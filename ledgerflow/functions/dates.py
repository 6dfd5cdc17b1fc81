"""Date expressions.

Validity intervals in the warehouse are closed on both ends; an interval
with a NULL end never matches (``BETWEEN`` with NULL is NULL, never true).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrDate = Column | str | dt.date


def as_date(value: ColumnOrDate) -> Column:
    """A date literal from ``date`` / ISO text, or the column itself."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(dt.date.fromisoformat(str(value)))


def to_pydate(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_start(day: ColumnOrDate) -> Column:
    """First day of the month (a date, not a timestamp)."""
    return F.trunc(as_date(day), "MM")


def month_end(day: ColumnOrDate) -> Column:
    return F.last_day(as_date(day))


def prior_month_end(day: ColumnOrDate) -> Column:
    """The day before the month's first day."""
    return F.date_sub(month_start(day), 1)


def valid_on(day: ColumnOrDate, start: str | Column, end: str | Column) -> Column:
    """True when ``start <= day <= end``; NULL (never true) for a NULL end."""
    start_c = F.col(start) if isinstance(start, str) else start
    end_c = F.col(end) if isinstance(end, str) else end
    d = as_date(day)
    return (start_c <= d) & (d <= end_c)


def parse_date(text: Column | str, pattern: str = "dd.MM.yyyy") -> Column:
    """Text to date by pattern; text that does not parse becomes NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(c, pattern)


def format_iso_date(day: Column | str) -> Column:
    """Date as ``yyyy-MM-dd`` (``MM`` is the month; ``mm`` would be minutes)."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_format(c, "yyyy-MM-dd")


def month_range(first: str | dt.date, last: str | dt.date) -> list[tuple[dt.date, dt.date]]:
    """(month start, month end) pairs of every month touched by a range."""
    a, b = to_pydate(first), to_pydate(last)
    out = []
    cur = a.replace(day=1)
    while cur <= b:
        nxt = (cur.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append((cur, nxt - dt.timedelta(days=1)))
        cur = nxt
    return out


def day_range(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    a, b = to_pydate(first), to_pydate(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
