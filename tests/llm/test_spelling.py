"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from tidemark.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(n):
    """The expected rows for words with counts ``n``."""
    near = {a: sorted((b for b in n if one_edit(a, b)), key=lambda b: (-n[b], b)) for a in n}
    form = {a: next((b for b in near[a][:1] if n[b] >= 2 * n[a]), None) for a in n}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(a, form[a], root(a), n[a], len(near[a]), n.get(form[a])) for a in n}


@pytest.mark.parametrize("block", [spelling.BLOCK_WORDS, 7])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    # With blocks of seven words, most groups are cut into pairs of blocks.
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rnd = random.Random(11)
    words = {"".join(rnd.choices("abé", k=rnd.randint(1, 7))) for _ in range(500)} | {"a" * 300, "a" * 301, "b" + "a" * 299, "日本"}
    n = {word: 2 ** rnd.randint(0, 12) for word in words}
    table = spark.createDataFrame([(word, k, 0) for word, k in n.items()], "word string, n long, size int")
    rows = spelling.spelling_variants(table).collect()
    assert len(rows) == len(n) and set(map(tuple, rows)) == grouped(n)
    assert spelling.spelling_variants(table.limit(0)).collect() == []


def test_words_are_counted_with_their_slips(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_COUNTS", 20)
    rnd = random.Random(12)
    texts = [" ".join(rnd.choices(["Ábc", "ÉTÉ", "İstanbul", "naïve", "x×y", "HELLO", "it's", "a1b", "straße", "ŵord"], k=200)) for _ in range(40)]
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[4]), (50, None), (51, ""), (52, "Z" * 10000)]
    want = Counter()
    for doc, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            drawn = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
            if drawn % 5 == 0:
                word = word[:drawn % len(word)] + word[drawn % len(word) + 1:]
            want[word] += 1
    table = spark.createDataFrame([(*d, "w", 1) for d in docs], "doc_id long, text string, word string, n int")
    assert {r.word: r.n for r in spelling.count_words(table, slips=5).collect()} == want
