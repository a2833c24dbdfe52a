"""Result tables written from ``foreachBatch``, exactly once per micro-batch.

Structured Streaming replays a micro-batch with the same id and the same rows
after a failure. Each table below therefore writes one version per batch id,
``<path>/version=<batch_id>``, computed only from version ``batch_id - 1`` and
the batch: replaying a batch rewrites the same version, so no row is lost or
counted twice. Readers take the highest complete version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.keyed_table import KeyedTable

BATCH = "_batch"


def keyed_result_table(spark: SparkSession, path: str, keys: Sequence[str]) -> KeyedTable:
    """A table holding the newest value of each key, newer batches winning."""
    return KeyedTable(spark, path, keys, [BATCH], rule="row")


def replace_keys(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Write version ``batch_id``: the batch's rows replace those of the same keys.

    Fits an update-mode aggregation, whose batch carries the full current value
    of every key it touched.
    """
    table.merge(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), batch_id)


def add_counts(spark: SparkSession, path: str, batch: DataFrame, batch_id: int, keys: Sequence[str],
               sums: Sequence[str]) -> None:
    """Write version ``batch_id`` = version ``batch_id - 1`` plus the batch's counts, summed per key.

    The batch is aggregated per key first, so only one row per key it touches
    reaches the merge, and only the buckets holding those keys are rewritten.
    """
    table = KeyedTable(spark, path, keys, rule="sum", sums=sums)
    increments = batch.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    table.merge(increments, batch_id)


def read_result(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """The newest version of a result table, without the batch column; None before the first batch."""
    df = KeyedTable(spark, path, keys, [BATCH]).read()
    return None if df is None else df.drop(BATCH)
