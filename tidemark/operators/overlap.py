"""Pairs of sets that share at least ``k`` elements, found by prefix filtering.

Counting shared elements by joining every element with itself would emit every
pair of sets that hold a popular element, quadratic in its popularity. Prefix
filtering (Chaudhuri et al., ICDE 2006; parallel form in Vernica et al., SIGMOD
2010) avoids that: order elements by ascending frequency, and keep for each
set only its first ``|s| - k + 1`` elements, its *prefix*. Two sets sharing
``k`` or more elements share an element of their prefixes, so candidate pairs
come only from prefix elements, which are the rare ones. Each candidate is
then checked exactly by joining it with the elements of its two sets.

An element can still be in very many prefixes, if sets are small. Its sets are
then dealt to blocks, and each pair of blocks is joined apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

BLOCK_SETS = 1000


def overlapping_pairs(members: DataFrame, group: Sequence[str], set_col: str, elem_col: str,
                      k: int) -> DataFrame:
    """Pairs of sets within each ``group`` sharing at least ``k`` elements.

    ``members``: one row per (group..., set, element), duplicates allowed.
    Returns ``group..., set_a, set_b, shared, size_a, size_b`` with ``set_a < set_b``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    group = list(group)
    ensure_checkpoint_dir(members.sparkSession)
    # Kept, because each of the steps below reads them.
    m = members.select(*group, F.col(set_col).alias("_set"), F.col(elem_col).alias("_el")).distinct().checkpoint(eager=True)
    freq = m.groupBy(*group, "_el").agg(F.count(F.lit(1)).alias("_freq"))
    sizes = m.groupBy(*group, "_set").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= k)
    ranked = (m.join(sizes, [*group, "_set"]).join(freq, [*group, "_el"])
               .withColumn("_pos", F.row_number().over(
                   Window.partitionBy(*group, "_set").orderBy("_freq", "_el"))))
    # Elements held by one set only cannot pair up.
    prefix = ranked.where((F.col("_pos") <= F.col("_size") - k + 1) & (F.col("_freq") >= 2))
    blocks = F.ceil(F.col("_freq") / BLOCK_SETS).cast("int")
    own, every = F.pmod(F.xxhash64("_set"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    a = prefix.select(*group, "_el", F.col("_set").alias("set_a"), own.alias("_block_a"), every.alias("_block_b"))
    b = prefix.select(*group, "_el", F.col("_set").alias("set_b"), own.alias("_block_b"), every.alias("_block_a"))
    candidates = (a.join(b, [*group, "_el", "_block_a", "_block_b"]).where(F.col("set_a") < F.col("set_b"))
                   .select(*group, "set_a", "set_b").distinct())
    elems_a = m.select(*group, F.col("_set").alias("set_a"), "_el")
    elems_b = m.select(*group, F.col("_set").alias("set_b"), "_el")
    shared = (candidates.join(elems_a, [*group, "set_a"]).join(elems_b, [*group, "set_b", "_el"])
                        .groupBy(*group, "set_a", "set_b").agg(F.count(F.lit(1)).alias("shared"))
                        .where(F.col("shared") >= k))
    size_a = sizes.select(*group, F.col("_set").alias("set_a"), F.col("_size").alias("size_a"))
    size_b = sizes.select(*group, F.col("_set").alias("set_b"), F.col("_size").alias("size_b"))
    return shared.join(size_a, [*group, "set_a"]).join(size_b, [*group, "set_b"])
