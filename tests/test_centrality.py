"""Centralities against the exact solution of their equations."""

import json
import random

import numpy as np
import pytest

from tidemark.operators.centrality import centrality


def exact(nodes, weights):
    """Solve the equations for all nodes at once; ``weights`` holds both directions of each pair."""
    at, n = {node: i for i, node in enumerate(sorted(nodes))}, len(nodes)
    table = np.zeros((n, n))
    for (a, b), weight in weights.items():
        table[at[a], at[b]] = weight
    total = table.sum(axis=0)
    given = np.where(total > 0, table / np.where(total > 0, total, 1), 1 / n)
    solved = np.linalg.solve(np.eye(n) - 0.85 * given, np.full(n, 0.15 / n))
    return {node: (int((table[i] > 0).sum()), pytest.approx(solved[i], rel=1e-3)) for node, i in at.items()}


def test_made_up_graphs(spark):
    rnd = random.Random(4)
    chain = {(i, i + 1): 1 for i in range(30)}
    # One node with many neighbours, a pair apart from the others, and nodes without neighbours.
    hub = {(100, i): rnd.randint(1, 50) for i in range(0, 30, 2)} | {(200, 201): 3}
    weights = {pair: w for (a, b), w in (chain | hub).items() for pair in ((a, b), (b, a))}
    nodes = {node for pair in weights for node in pair} | {300, 301}
    edges = spark.createDataFrame([(*pair, w) for pair, w in weights.items()], "a long, b long, weight long")
    got = centrality(edges, spark.createDataFrame([(node,) for node in nodes], "id long")).collect()
    assert {r.node: (r.neighbours, r.centrality) for r in got} == exact(nodes, weights)
    alone = centrality(edges.limit(0), spark.createDataFrame([(1,), (2,)], "id long"))
    assert {tuple(r) for r in alone.collect()} == {(1, 0, 0.5), (2, 0, 0.5)}
