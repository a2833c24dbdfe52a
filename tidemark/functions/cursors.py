"""Paging cursors carried in ``next`` URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"


def query_int(url: str | Column, name: str) -> Column:
    """Integer value of query parameter ``name`` of ``url``.

    NULL when the URL is NULL or malformed, lacks the parameter, or its value
    is not a plain integer that fits in 32 bits.
    """
    u = F.col(url) if isinstance(url, str) else url
    raw = F.try_parse_url(u, F.lit("QUERY"), F.lit(name))
    return F.when(raw.rlike(_INTEGER), raw.try_cast("int"))


def next_offset(url: str | Column) -> Column:
    """The ``offset`` a ``next`` URL asks for."""
    return query_int(url, "offset")


def next_limit(url: str | Column) -> Column:
    """The ``limit`` a ``next`` URL asks for."""
    return query_int(url, "limit")
