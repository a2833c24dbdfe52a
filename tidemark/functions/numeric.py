"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def growth_ratio(current: str | Column, previous: str | Column) -> Column:
    """``current / previous`` in double precision; NULL when either is NULL or the divisor is 0.

    The ratio is not reduced by one: 2.0 means the value doubled.
    """
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return F.try_divide(cur.cast("double"), prev.cast("double"))
