"""Row-level checks: key uniqueness and exact duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows: ``keys..., row_count, distinct_rows``.

    Two aggregations: first per distinct row (map-side combined, so copies
    collapse early), then per key.
    """
    cols = df.columns
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy(*keys)
                   .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
                   .where(F.col("row_count") > 1))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` values per key, all columns kept.

    Implemented as ``max(struct(order..., row...))`` per key: an aggregate
    with map-side combining, so repeated extracts of a key shrink before the
    shuffle. Spark sorts by key for it, since the packed row has no fixed size. Ties on ``order`` are
    broken by the remaining columns, which makes the pick deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order)],
                         *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)
