"""Licence scan with a positional index of rare words.

Short licence notices are indexed by word and position. In a file, the indexed
words with the highest inverse document frequency (counted over the whole
corpus) are looked up first. Each posting votes for the place where its notice
would start, word position in the file minus position in the notice; places
with enough agreeing votes are then verified: the notice's mandatory phrase
must stand there word by word.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are runs of digits, a-z and any non-ASCII bytes, after A-Z were lower-cased.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Name phrases: label and phrase; every place where one stands is reported.
NAMES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

#: Notices: label, mandatory phrase and the notice's wording.
NOTICES = [
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction"),
    ("apache", "licensed under the apache license",
     "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
     "the license"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license",
     "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met"),
    ("mpl", "subject to the terms of the mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
]


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall(text.encode().lower()) if text else []


class NoticeIndex:
    """Postings of each notice's rarest words, and the check of a file against them."""

    def __init__(self, idf: dict[bytes, float], rare_words: int = 6, least_share: float = 0.5):
        self.names = [(label, phrase.encode().split()) for label, phrase in NAMES.items()]
        self.notices = [(label, key.encode().split(), text.encode().split()) for label, key, text in NOTICES]
        self.idf, self.least_share = idf, least_share
        self.name_posts: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, words) in enumerate(self.names):
            at = max(range(len(words)), key=lambda p: (idf[words[p]], -p))
            self.name_posts[words[at]].append((i, at))
        self.posts: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.rare = []
        for i, (_, _, words) in enumerate(self.notices):
            rare = sorted(set(words), key=lambda w: (-idf[w], w))[:rare_words]
            self.rare.append(sum(w in rare for w in words))
            for at, w in enumerate(words):
                if w in rare:
                    self.posts[w].append((i, at))
        self.indexed = frozenset(self.name_posts) | frozenset(self.posts)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], dict[str, float]]:
        """Places of name phrases as (start, label), and the score of each verified notice label."""
        hits = [(at, w) for at, w in enumerate(words) if w in self.indexed]
        places, votes = [], defaultdict(int)
        for at, w in hits:
            for i, inside in self.name_posts.get(w, ()):
                label, phrase = self.names[i]
                if at >= inside and words[at - inside:at - inside + len(phrase)] == phrase:
                    places.append((at - inside, label))
            for i, inside in self.posts.get(w, ()):
                votes[i, at - inside] += 1
        scores: dict[str, float] = {}
        for (i, start), n in votes.items():
            label, key, text = self.notices[i]
            # An edited notice shifts by a few words, so neighbouring starts vote together.
            n = sum(votes.get((i, start + d), 0) for d in (-2, -1, 0, 1, 2))
            if n >= self.least_share * self.rare[i]:
                inside = words[max(0, start - 2):max(0, start + len(text) + 2)]
                if any(inside[p:p + len(key)] == key for p in range(len(inside) - len(key) + 1)):
                    scores[label] = max(scores.get(label, 0.0), min(1.0, n / self.rare[i]))
        return sorted(set(places)), scores


def notice_words() -> frozenset[bytes]:
    """Every word of a name phrase or notice; a few hundred at most."""
    return frozenset(" ".join([*NAMES.values(), *(t for _, _, t in NOTICES)]).encode().split())


def word_idf(texts: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of each notice word over all rows of ``texts`` (text)."""
    wanted = notice_words()

    def count(batches):
        seen, rows = Counter(), 0
        for pdf in batches:
            rows += len(pdf)
            for text in pdf["text"]:
                seen.update(wanted.intersection(words_of(text)))
        yield pd.DataFrame({"word": ["", *(w.decode() for w in seen)], "n": [rows, *seen.values()]})

    counted = texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {r["word"].encode(): r["n"] for r in counted}
    rows = found.get(b"", 0)
    return {w: math.log((1 + rows) / (1 + found.get(w, 0))) for w in wanted}


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: word count, licence name places, and verified notices.

    Columns: ``doc_id, n_words, starts array<long>, names array<string>,
    notices map<string,double>``. ``starts`` holds the first word of every
    place where a licence name stands, ``names`` their labels, ``notices`` the
    share of rare words found in place for each verified notice. Null and empty
    texts have no words and no labels. Repeated rows are scanned alike.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    index = NoticeIndex(word_idf(texts.select("text")))

    @F.pandas_udf("n_words long, starts array<long>, names array<string>, notices map<string,double>")
    def scan(column: pd.Series) -> pd.DataFrame:
        out = []
        for text in column:
            words = words_of(text)
            places, scores = index.scan(words)
            out.append((len(words), [s for s, _ in places], [x for _, x in places], scores))
        return pd.DataFrame(out, columns=["n_words", "starts", "names", "notices"])

    return texts.select("doc_id", scan("text").alias("_s")).select("doc_id", "_s.*")
