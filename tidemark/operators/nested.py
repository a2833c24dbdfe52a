"""Nested documents to flat columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def struct_leaves(dtype: T.StructType, path: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths to every non-struct field of a struct type; arrays and maps count as leaves."""
    out: list[tuple[str, ...]] = []
    for f in dtype.fields:
        p = (*path, f.name)
        if isinstance(f.dataType, T.StructType):
            out.extend(struct_leaves(f.dataType, p))
        else:
            out.append(p)
    return out


def flatten_columns(df: DataFrame, col: str, sep: str = "_", prefix: bool = False) -> list[Column]:
    """Columns for every leaf of struct column ``col``, named by their path joined with ``sep``."""
    dtype = df.schema[col].dataType
    if not isinstance(dtype, T.StructType):
        raise TypeError(f"{col} is not a struct")
    cols = []
    for path in struct_leaves(dtype):
        c = F.col(col)
        for part in path:
            c = c.getField(part)
        name = sep.join((col, *path) if prefix else path)
        cols.append(c.alias(name))
    return cols


def flatten_struct(df: DataFrame, col: str, sep: str = "_", keep: tuple[str, ...] = ()) -> DataFrame:
    """Expand struct column ``col`` recursively into columns, leaving arrays whole.

    Columns in ``keep`` (such as the row's key) stay beside the expanded fields
    on the same row, so nothing has to be joined back by position.
    """
    return df.select(*[F.col(k) for k in keep], *flatten_columns(df, col, sep))
