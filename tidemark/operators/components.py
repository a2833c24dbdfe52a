"""Connected components of an undirected graph held as an edge table.

Alternating *large-star* and *small-star* rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) rewire every edge towards the
smallest node of its neighbourhood until each component is a star around its
smallest node. Each round is a few joins and aggregations whose size is linear
in the number of edges: a hub node with many neighbours emits one row per
edge, never pairs of its neighbours. The number of rounds grows with the log of
the component size, not with its diameter.

Every round is checkpointed to the shared checkpoint folder, which keeps plans
short and lets the job survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    """Directed edges ``src, dst`` in both directions, self-loops dropped."""
    fwd = edges.select(F.col("u").alias("src"), F.col("v").alias("dst"))
    back = edges.select(F.col("v").alias("src"), F.col("u").alias("dst"))
    return fwd.unionByName(back).where(F.col("src") != F.col("dst")).distinct()


def _normalise(pairs: DataFrame) -> DataFrame:
    """Undirected edges as ``u < v``, distinct."""
    return (pairs.where(F.col("u") != F.col("v"))
                 .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
                 .distinct())


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of a node to the least node of its closed neighbourhood."""
    d = _both_ways(edges)
    low = d.groupBy("src").agg(F.min("dst").alias("_m")).select("src", F.least("src", "_m").alias("m"))
    out = (d.where(F.col("dst") > F.col("src")).join(low, "src")
            .select(F.col("dst").alias("u"), F.col("m").alias("v")))
    return _normalise(out)


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the least of them."""
    d = _both_ways(edges).where(F.col("dst") < F.col("src"))
    low = d.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = d.join(low, "src").select(F.col("dst").alias("u"), F.col("m").alias("v"))
    hubs = low.select(F.col("src").alias("u"), F.col("m").alias("v"))
    return _normalise(spokes.unionByName(hubs))


def component_labels(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component`` for every node on an edge; ``component`` is the least node of its component.

    ``edges``: columns ``u, v`` of one comparable type; direction and repeats do not matter.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = _normalise(edges).checkpoint(eager=True)
    for _ in range(max_rounds):
        nxt = small_star(large_star(current)).checkpoint(eager=True)
        # A star forest: no edge's smaller end has a smaller neighbour of its own.
        inner = nxt.select(F.col("v").alias("u")).distinct()
        unsettled = nxt.join(inner, "u", "left_semi").limit(1).count()
        current = nxt
        if unsettled == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    centres = current.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    leaves = current.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return centres.unionByName(leaves).groupBy("node").agg(F.min("component").alias("component"))
