"""Reachability along ``next`` links of paged responses.

Each chain (a crawl's listing, or one playlist's items in a crawl) is a set of
pages keyed by offset, each naming at most one next offset. The pages on the
chain are those reachable from offset 0. Following links one hop per step
would cost one Spark job per page of the longest chain; instead the jump
table is doubled every round (``J_{k+1} = J_k . J_k``) and the reached set
grows by ``R_{k+1} = R_k + J_k(R_k)``, so after ``k`` rounds every page within
``2^k`` hops is reached. Rounds stop when the reached set no longer grows, that
is after about ``log2`` of the longest chain.

All chains are processed together as ordinary joins keyed by the chain, so a
long chain costs extra rounds, not one oversized task. Each round's tables are
checkpointed to the shared checkpoint folder, which keeps the plans short and
survives lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def complete_chains(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Chains whose pages link up plainly: the common case, found in one pass.

    ``pages``: ``keys..., page_offset, next_url, next_offset`` for landed pages.
    A chain is complete when, with its pages sorted by offset, the first is at
    0, offsets are distinct, each page names the next landed offset and the last
    page's ``next`` is NULL. Then every page is reached and none is missing, so
    such chains need no iteration. The window runs over pages (not items) and
    the aggregate that follows reuses its partitioning.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("page_offset")
    nxt = F.lead("page_offset").over(w)
    checked = pages.select(*keys, "page_offset",
                           F.when(nxt.isNull(), F.col("next_url").isNull())
                            .otherwise(F.coalesce(F.col("next_offset") == nxt, F.lit(False))
                                       & (nxt != F.col("page_offset"))).alias("_fits"))
    return (checked.groupBy(*keys)
                   .agg(F.min("page_offset").alias("_first"), F.bool_and("_fits").alias("_fits"))
                   .where((F.col("_first") == 0) & F.col("_fits"))
                   .select(*keys))


def reachable_offsets(chains: DataFrame, links: DataFrame, keys: Sequence[str],
                      max_rounds: int = 64) -> DataFrame:
    """Offsets reachable from offset 0 in each chain.

    ``chains``: one row per chain (``keys``). ``links``: ``keys..., src, dst``,
    one row per page with a readable next offset. Returns ``keys...,
    page_offset`` for offset 0 and every offset named along the chain, whether
    or not a page was landed there.
    """
    spark = chains.sparkSession
    ensure_checkpoint_dir(spark)
    keys = list(keys)
    jumps = links.select(*keys, "src", "dst").distinct()
    reached = chains.select(*keys).distinct().withColumn("page_offset", F.lit(0))
    size = reached.count()
    if size == 0:
        return reached
    for _ in range(max_rounds):
        step = (reached.join(jumps.withColumnRenamed("src", "page_offset"), [*keys, "page_offset"])
                       .select(*keys, F.col("dst").alias("page_offset")))
        grown = reached.unionByName(step).distinct().checkpoint(eager=True)
        new_size = grown.count()
        reached = grown
        if new_size == size:
            break
        size = new_size
        a = jumps.alias("a")
        b = jumps.alias("b")
        cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [F.col("a.dst") == F.col("b.src")]
        jumps = (a.join(b, cond)
                  .select(*[F.col(f"a.{k}") for k in keys], F.col("a.src"), F.col("b.dst"))
                  .distinct().checkpoint(eager=True))
    else:
        raise RuntimeError("page chains did not converge")
    return reached
