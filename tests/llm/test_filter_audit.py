"""Filter orders against running the five filters one after the other over the documents."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

from tidemark.llm import filter_audit


def failures(docs):
    """The letters of the filters that each document fails, worked out in Python."""
    least = {}
    for doc, text, _ in docs:
        if doc is not None:
            least[text or ""] = min(doc, least.get(text or "", doc))
    found = []
    for doc, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": text in least and (doc is None or doc > least[text])}
        found.append({letter for letter, failed in tests.items() if failed})
    return found


def test_every_order_equals_running_the_filters(spark):
    rnd, words = random.Random(3), [f"w{i}" for i in range(200)]
    texts = [None, "", " \t", " x " * 60, "A" * 30, " lead and trail ", "50 % off"]
    texts += [" ".join(rnd.choices(words[:rnd.choice((40, 200))], k=rnd.choice((49, 50, 80)))) + rnd.choice(("", " #", " ABCDEFGHIJKLMNOPQRSTUV"))
              for _ in range(20)]
    docs = [(i, rnd.choice(texts), rnd.choice(("a", "b", None, ""))) for i in range(150)]
    docs += [docs[3], docs[3], (None, docs[5][1], "a"), (None, "only without an id", "b")]
    labels = {i: (rnd.choice((0, 1, None)), rnd.choice((0, 1))) for i in range(0, 150, 2)}
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, digest string, n int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] * 2, "doc_id long, quality int, toxic int")
    letters = {"short": "A", "repetitive": "B", "shouting": "C", "symbols": "D", "copy": "E"}
    got = filter_audit.audit_filters(filter_audit.text_failures(table, marks), "part", letters, ["good", "toxic"]).collect()

    failed = failures(docs)
    parts = defaultdict(list)
    for doc, fails in zip(docs, failed):
        parts[doc[2] or ""].append((fails, labels.get(doc[0], (0, 0))))
    want, removed_by = {}, Counter()
    for part, rows in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[0]]
                left = [r for r in left if letter not in r[0]]
                all_failing = [r for r in rows if letter in r[0]]
                want[part, "".join(order), step] = (len(left), len(gone), len(all_failing) - len(gone), sum(r[0] == {letter} for r in rows),
                                                    sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone))
                removed_by[part, letter] += len(gone)
    assert {tuple(r[:3]): tuple(r[3:9]) for r in got} == want and len(got) == len(want) == 600 * len(parts)
    assert all(r.shapley == removed_by[r.part, r.filter_order[r.step - 1]] for r in got)
    nothing = filter_audit.text_failures(table.limit(0), marks.limit(0))
    assert filter_audit.audit_filters(nothing, "part", letters, ["good", "toxic"]).collect() == []


def test_edges_carry_every_order():
    for n in range(1, 6):
        edges = filter_audit.orders_through_edges(n)
        assert len(edges) == n * 2 ** (n - 1)
        assert all(ways == math.factorial(state.bit_count()) * math.factorial(n - 1 - state.bit_count())
                   for (state, _), ways in edges.items())
