"""Random-walk centrality (PageRank) of an undirected weighted graph.

The values solve ``c = base + damping * M c``, where ``M`` hands each node's
value to its neighbours in proportion to the edges' weights. Plain repetition
gains little accuracy per round. The matrix of an undirected graph has real
eigenvalues between -1 and 1, so each round can weigh the last two results as
Chebyshev's method does, which reaches the same accuracy in about a quarter of
the rounds. A round is one join and one aggregation over the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def centrality(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, most_rounds: int = 200) -> DataFrame:
    """``node, neighbours, centrality`` for each of ``nodes`` (distinct); centralities sum to 1.

    ``edges``: each pair of neighbours once in both directions, as ``a, b,
    weight``, without loops. A node without neighbours hands its value to all
    nodes alike. Rounds end when no value changes by more than ``tolerance`` of itself.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    totals = edges.groupBy("a").agg(F.sum("weight").alias("total"), F.count("*").alias("neighbours"))
    shares = (edges.join(totals.select(F.col("a").alias("b"), "total"), "b")
                   .select("a", "b", (F.col("weight") / F.col("total")).alias("share")).checkpoint(eager=True))
    # What all nodes get alike scales every value in the same way, so it is set to 1 here and values are scaled at the end.
    state = totals.select("a", "neighbours", F.lit(1.0).alias("value"), F.lit(0.0).alias("before")).checkpoint(eager=True)
    factor, change, rounds = 1.0, 1.0, 0
    while change > tolerance:
        if rounds == most_rounds:
            raise RuntimeError("centralities did not settle")
        given = (shares.join(state.select(F.col("a").alias("b"), "value"), "b")
                       .groupBy("a").agg(F.sum(F.col("share") * F.col("value")).alias("given")))
        new = F.lit(factor) * (1 + damping * F.col("given") - F.col("before")) + F.col("before")
        state = (state.join(given, "a").select("a", "neighbours", new.alias("value"), F.col("value").alias("before"))
                      .checkpoint(eager=True))
        change = state.agg(F.coalesce(F.max(F.abs(F.col("value") / F.col("before") - 1)), F.lit(0.0))).first()[0]
        rounds += 1
        factor = 1 / (1 - damping ** 2 * (factor / 4 if rounds > 1 else 1 / 2))
    values = (nodes.select(F.col(nodes.columns[0]).alias("node")).join(state.withColumnRenamed("a", "node"), "node", "left")
                   .select("node", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("value", F.lit(1.0)).alias("value"))
                   .checkpoint(eager=True))
    whole = values.agg(F.sum("value")).first()[0]
    return values.select("node", "neighbours", (F.col("value") / F.lit(whole)).alias("centrality"))
