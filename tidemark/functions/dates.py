"""Calendar buckets for TIMESTAMP_NTZ purchase times.

Buckets are ``DateType`` so they do not depend on the session time zone. Weeks
start on Monday.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket(ts: str | Column, grain: str) -> Column:
    """Start of the day, Monday-start week or month holding ``ts``, as a date."""
    day = F.to_date(_col(ts))
    if grain == "day":
        return day
    if grain in ("week", "month"):
        return F.trunc(day, grain)
    raise ValueError(f"unknown grain {grain!r}")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end``, fractions kept, whatever the session time zone and its clock changes."""
    passed = _col(end) - _col(start)
    return sum(F.extract(F.lit(unit), passed).cast("double") * size
               for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))


def ntz_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons with NTZ columns reach the Parquet scan."""
    return F.lit(value).cast("timestamp_ntz")


def year_range(year: int) -> tuple[Column, Column]:
    """Half-open ``[Jan 1 of year, Jan 1 of year+1)`` as NTZ literals."""
    return ntz_literal(_dt.datetime(year, 1, 1)), ntz_literal(_dt.datetime(year + 1, 1, 1))


def month_range(year: int, month: int) -> tuple[Column, Column]:
    """Half-open range of one calendar month as NTZ literals."""
    start = _dt.datetime(year, month, 1)
    end = _dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return ntz_literal(start), ntz_literal(end)


def in_year(ts: str | Column, year: int) -> Column:
    """``year(ts) = year`` written as a range, which Parquet filters can use."""
    start, end = year_range(year)
    return (_col(ts) >= start) & (_col(ts) < end)


def in_month(ts: str | Column, year: int, month: int) -> Column:
    """``ts`` lies in the given calendar month."""
    start, end = month_range(year, month)
    return (_col(ts) >= start) & (_col(ts) < end)


def week_spine(year: int) -> Column:
    """Array of every Monday whose week holds a day of ``year``."""
    first = F.trunc(F.lit(_dt.date(year, 1, 1)), "week")
    last = F.trunc(F.lit(_dt.date(year, 12, 31)), "week")
    return F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))
