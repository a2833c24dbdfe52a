"""Graph and pair operators on small made-up inputs, against brute-force Python answers.

The inputs include the shapes that break naive plans: a long chain (many
rounds), a cycle, a gap, a hub shared by every set, and a long path graph.
"""

import random

import pytest

from tidemark.operators import overlap
from tidemark.operators.chains import reachable_offsets
from tidemark.operators.components import component_labels
from tidemark.operators.overlap import overlapping_pairs


def _reach(links, chains):
    out = set()
    for c in chains:
        nxt = {s: d for (cc, s, d) in links if cc == c}
        seen, cur = set(), 0
        while cur is not None and cur not in seen:
            seen.add(cur)
            cur = nxt.get(cur)
        out |= {(c, o) for o in seen}
    return out


def test_reachability_long_chain_cycle_and_gap(spark):
    links = [("long", i * 10, (i + 1) * 10) for i in range(300)]          # 301 offsets, no end link
    links += [("cycle", 0, 50), ("cycle", 50, 100), ("cycle", 100, 0)]     # loops back to the start
    links += [("gap", 0, 50), ("gap", 100, 150)]                           # 100 is never reached
    chains = ["long", "cycle", "gap", "single"]
    got = reachable_offsets(spark.createDataFrame([(c,) for c in chains], "chain string"),
                            spark.createDataFrame(links, "chain string, src int, dst int"), ["chain"])
    assert {(r.chain, r.page_offset) for r in got.collect()} == _reach(links, chains)


def _pairs_brute(sets, k):
    names = sorted(sets)
    out = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            shared = len(sets[a] & sets[b])
            if shared >= k:
                out[(a, b)] = shared
    return out


@pytest.mark.parametrize("block", [overlap.BLOCK_SETS, 7])
def test_overlap_matches_all_pairs_with_a_hub_element(spark, monkeypatch, block):
    # With blocks of seven sets, the hub's sets are joined in pairs of blocks.
    monkeypatch.setattr(overlap, "BLOCK_SETS", block)
    rnd = random.Random(7)
    sets = {}
    for i in range(60):
        elems = {f"e{rnd.randrange(40)}" for _ in range(rnd.randrange(1, 15))}
        elems.add("hub")                                                   # in every set
        sets[f"s{i:02d}"] = elems
    rows = [("g", s, e) for s, es in sets.items() for e in es]
    rows += rows[:20]                                                      # repeated memberships
    members = spark.createDataFrame(rows, "g string, s string, e string")
    for k in (1, 3, 5):
        got = overlapping_pairs(members, ["g"], "s", "e", k).collect()
        assert {(r.set_a, r.set_b): r.shared for r in got} == _pairs_brute(sets, k)


def _labels_brute(edges):
    adj = {}
    for u, v in edges:
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    out = {}
    for start in adj:
        if start in out:
            continue
        comp, todo = set(), [start]
        while todo:
            n = todo.pop()
            if n not in comp:
                comp.add(n)
                todo.extend(adj[n] - comp)
        for n in comp:
            out[n] = min(comp)
    return out


def test_components_long_path_hub_and_repeats(spark):
    path = [(f"p{i:04d}", f"p{i + 1:04d}") for i in range(500)]
    rnd = random.Random(3)
    rnd.shuffle(path)
    hub = [("h", f"x{i:03d}") for i in range(200)]
    edges = path + hub + [("b", "a"), ("a", "b"), ("c", "c")] + path[:10]
    got = component_labels(spark.createDataFrame(edges, "u string, v string")).collect()
    want = _labels_brute([(u, v) for u, v in edges if u != v])
    assert {r.node: r.component for r in got} == want
