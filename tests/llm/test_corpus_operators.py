"""Training-data operators against brute-force answers on small invented texts, odd rows included."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import drop_repeated_lines
from tidemark.llm import repeats, simhash
from tidemark.llm.decontaminate import fewest_edits, find_leaks
from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.licences import scan_licences
from tidemark.llm.line_dedup import remove_repeated_lines, sets_that_meet
from tidemark.llm.mixing import mix_sources
from tidemark.llm.quality import score_quality
from tidemark.llm.repeats import kept_sha256, repeated_spans
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.url_rules import build_cascade, judge_urls, rule_table

SCHEMA = "doc_id long, text string, source string, tag string, n_lines string, name string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, shared passages, very short, empty, null and very long ones."""
    rng = random.Random(5)
    passage, base = sentence(rng, 60), "\n".join(sentence(rng, 20) for _ in range(5))
    texts = [None, "", " \n\t", "one", "two words", "é" * 300, "=" * 1000, base, base, base + " more", None, "",
             base.replace(" ", "  ", 1), sentence(rng, 9) + ". " + passage + " " + sentence(rng, 8),
             passage, sentence(rng, 30000), "x y z\n" * 400]
    texts += [sentence(rng, rng.randint(1, 90)) for _ in range(20)]
    words = base.split(" ")
    for i in range(12):
        texts.append(" ".join(words[:i * 3] + ["changed"] + words[i * 3 + 1:]))
    out = [(i, t, [None, "", "a", "b"][i % 4], "t", None, "n") for i, t in enumerate(texts)]
    return out + [out[7], (None, "no id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, nothing):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    got = exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    want = Counter((r[0], max((i for i in groups[r[1] or ""] if i is not None), default=None), len(groups[r[1] or ""]),
                    hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in rows)
    assert Counter((g.doc_id, g.keep_id, g.group_size, g.text_sha256) for g in got) == want
    assert sum(g.kept for g in got) == len(groups)
    # A hash with very few values clashes all the time and must not join different texts.
    weak = exact_duplicates(docs, chunk_id=lambda c: F.pmod(F.length(c), F.lit(3)).cast("long")).collect()
    assert Counter((g.doc_id, g.keep_id) for g in weak) == Counter((g.doc_id, g.keep_id) for g in got)
    assert exact_duplicates(nothing).count() == 0


def without_repeats(texts):
    """Ids and hashes of what is left of ``(id, bytes)`` texts, counted."""
    seen = Counter(t[p:p + 200] for _, t in texts for p in range(len(t) - 199))
    want = Counter()
    for i, t in texts:
        kept = bytearray(b"\1" * len(t))
        for p in range(len(t) - 199):
            if seen[t[p:p + 200]] > 1:
                kept[p:p + 200] = bytes(200)
        want[i, hashlib.sha256(bytes(b for b, k in zip(t, kept) if k)).hexdigest()] += 1
    return want


@pytest.mark.parametrize("block_rows", [2048, 3])
def test_repeated_spans(docs, rows, nothing, block_rows):
    got = repeated_spans(docs, block_rows=block_rows).select("doc_id", kept_sha256("text", "spans")).collect()
    assert Counter(map(tuple, got)) == without_repeats([(r[0], (r[1] or "").encode()) for r in rows])
    assert repeated_spans(nothing).count() == 0


def test_texts_with_one_header_never_meet_in_one_task(spark, monkeypatch):
    rng, compare = random.Random(6), repeats.repeated_starts
    header = sentence(rng, 80)
    texts = [(i, header + sentence(rng, 60)) for i in range(150)]

    def compare_few(data, offsets, anchor, group, length):
        assert np.unique(group, return_counts=True)[1].max(initial=0) <= 40
        return compare(data, offsets, anchor, group, length)

    monkeypatch.setattr(repeats, "repeated_starts", compare_few)
    found = repeated_spans(spark.createDataFrame(texts, "doc_id long, text string"), block_rows=20)
    got = found.select("doc_id", kept_sha256("text", "spans")).collect()
    assert Counter(map(tuple, got)) == without_repeats([(i, t.encode()) for i, t in texts])


def test_a_common_passage_takes_few_rows(spark, monkeypatch):
    rng, settled, made = random.Random(7), repeats.settle_whole_stretches, spark.sparkContext.accumulator(0)
    passage = sentence(rng, 80)[:290]
    texts = [(i, sentence(rng, 50) + passage + sentence(rng, 50)) for i in range(300)]

    def count_rows(batches):
        for batch in settled(batches):
            made.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(repeats, "settle_whole_stretches", count_rows)
    found = repeated_spans(spark.createDataFrame(texts, "doc_id long, text string"), block_rows=20)
    got = found.select("doc_id", kept_sha256("text", "spans")).collect()
    assert Counter(map(tuple, got)) == without_repeats([(i, t.encode()) for i, t in texts])
    # Each text repeats some 90 strings of the passage; a row for each would make 27,000.
    assert 0 < made.value < 40 * len(texts)


def test_every_string_has_one_anchor_and_copies_the_same():
    rng = random.Random(8)
    passage = sentence(rng, 70)
    texts = [t.encode() for t in (sentence(rng, 40) + passage, "the " * 150 + passage + " of" * 150, passage[:199], "", "=" * 400, passage)]
    offsets = np.cumsum([0] + [len(t) for t in texts])
    data = b"".join(texts)
    at, _, first, last = repeats.anchors(np.frombuffer(data, np.uint8), offsets, 200)
    starts = [s for a, b in zip(first, last) for s in range(a, b + 1)]
    assert starts == [s for a, b in zip(offsets, offsets[1:]) for s in range(a, b - 199)]
    places = defaultdict(set)
    for anchor, a, b in zip(at, first, last):
        for s in range(a, b + 1):
            places[data[s:s + 200]].add(int(anchor) - s)
    assert all(len(p) == 1 and 0 <= min(p) <= 168 for p in places.values())


def test_line_dedup(docs, rows, nothing):
    word, seen, want = re.compile(rb"[0-9A-Za-z\x80-\xff]+"), [], {}
    for i, text in sorted((r[0], r[1]) for r in rows[:-2] if r[1] is not None):
        kept = []
        for line in text.split("\n"):
            words = set(word.findall(line.encode().lower()))
            if not words or not any(len(words & s) >= 0.8 * len(words | s) - 1e-9 for s in seen):
                kept.append(line)
            if words:
                seen.append(words)
        want[i] = "\n".join(kept)
    got = remove_repeated_lines(docs)
    assert set(docs.columns) <= set(got.columns)
    assert {r.doc_id: r.text for r in got.where("doc_id is not null and text is not null").collect()} == want
    assert got.count() == len(rows)
    assert remove_repeated_lines(nothing).count() == 0


def test_line_dedup_of_short_lines(spark):
    texts = ["Les.\n\n---\nred green blue grey\n今天天气很好我们去公园散步", "les\n\n---\nred green blue\n今天天气很好我们去公园散步",
             "grey blue green red pink\nblue, red, green!\nred green\nLes uns"]
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    # Four of five words are 80 %, three of four are not.
    assert {r.doc_id: r.text for r in got} == {0: texts[0], 1: "\n---\nred green blue", 2: "red green\nLes uns"}


def test_line_dedup_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(0, "a b\nc", 7, "x", "y", None), (1, "b a", 8, "z", None, "u")],
                                 "doc_id long, text string, _id long, _tag string, _TAG2 string, _gone string")
    got = remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_removed"]
    assert sorted(map(tuple, got.collect())) == [(0, "a b\nc", 7, "x", "y", None, 2, 0), (1, "", 8, "z", None, "u", 1, 1)]


def test_lines_that_share_many_words_form_one_group():
    # Two words, each held by sets 1, 2 (alike), 3, 4 (alike) and 5 (far larger than the others).
    sets = np.array([1, 2, 3, 4, 5] * 2)
    words, sizes = np.repeat([7, 9], 5), np.array([10, 10, 20, 20, 90] * 2) << 40
    found, tied = sets_that_meet(words, sets, np.zeros(10, np.int64), sizes, 0.8)
    groups = defaultdict(list)
    for s, t in zip(sets[found].tolist(), tied.tolist()):
        groups[t].append(s)
    assert sorted(map(sorted, groups.values())) == [[1, 1, 2, 2], [3, 3, 4, 4]]


def test_copies_leave_no_fragments(spark):
    text = "Les.\n\n---\none two three four five six\n"
    docs = spark.createDataFrame([(0, text), (1, text), (2, "---"), (3, text + "é")], "doc_id long, text string")
    assert {r.doc_id for r in drop_repeated_lines(spark, docs, "").collect()} == {0, 2, 3}


def plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block_rows", [4096, 2])
def test_near_duplicates(docs, rows, nothing, block_rows):
    nodes = [(r[0], plain_simhash(r[1])) for r in rows if r[0] is not None]
    root = {i: i for i, _ in nodes}
    for _ in nodes:
        for i, a in nodes:
            for j, b in nodes:
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    got = simhash.near_duplicates(docs, block_rows=block_rows).where("doc_id is not null").collect()
    assert {(g.doc_id, g.fingerprint, g.component_id) for g in got} == {(i, f"{p:016x}", root[i]) for i, p in nodes}
    assert simhash.near_duplicates(nothing).count() == 0


def test_fuzzy_keys_miss_no_pair():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a = int(rng.integers(0, 1 << 63))
        b = a ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64)))
        row, key = simhash.fuzzy_keys(np.array([a, b], np.uint64).view(np.int64))
        assert set(key[row == 0]) & set(key[row == 1])


def test_licences(spark):
    texts = ["Released under the MIT License. Apache\nLicense! mit license", "GNU General Public License", None, "", "a mit  licensed",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the Software), to deal in the Software without restriction", "Licensed under CC BY-NC 4.0."]
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (got[0].n_words, list(got[0].starts), list(got[0].names)) == (9, [3, 5, 7], ["mit", "apache", "mit"])
    assert (list(got[1].starts), list(got[1].names)) == ([1], ["gpl"])
    assert [got[i].n_words for i in (2, 3)] == [0, 0] and not got[4].starts
    assert set(got[5].notices) == {"mit"} and set(got[6].notices) == {"cc-by-nc"}


def test_url_rules(spark):
    urls = ["http://A.example.org/es/1", "http://example.org/en/12?x", "https://b.org/", "https://b.org", "http://x.com/de/?/fr/",
            "http://x.com/fr/#a", "nonsense", None, "http://notexample.org/es/", "ftp://com/de/x", "://org/"]
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"),
             ("block", "com", "/de/")]
    many = [(i, f"http://h{i % 50}.example.org/{i}") for i in range(100, 400)]
    pages = spark.createDataFrame([*enumerate(urls), *many], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rule_table(spark, rules)).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), (None, "allow"), ("com/de/", "block"),
        ("com/fr/", "allow"), (None, "allow"), (None, "allow"), ("org/", "allow"), ("com/de/", "block"), ("org/", "allow")]
    assert all(got[i] == ("org/", "allow") for i, _ in many)


def test_url_rules_against_every_rule_tried(spark):
    rng = random.Random(12)
    host = lambda n: ".".join(rng.choice("abc") for _ in range(rng.randint(1, n)))
    path = lambda n: "/" + "".join(rng.choice("x/y") for _ in range(rng.randint(0, n)))
    rules = sorted({(host(2), path(3)): rng.choice(["allow", "block"]) for _ in range(60)}.items())
    pages = [(i, host(4), path(6)) for i in range(3000)]
    want = {}
    for i, h, p in pages:
        want[i] = max((len(rh + rp) for (rh, rp), _ in rules if ("." + h).endswith("." + rh) and p.startswith(rp)), default=0)
    verdicts = {None: "allow"} | {rh + rp: v for (rh, rp), v in rules}
    got = judge_urls(spark.createDataFrame([(i, f"http://{h}{p}?q") for i, h, p in pages] * 2, "page_id int, url string"),
                     rule_table(spark, [(v, *key) for key, v in rules])).collect()
    assert len(got) == 2 * len(pages)
    assert all(len(r.rule or "") == want[r.page_id] and r.verdict == verdicts[r.rule] for r in got)
    none = spark.createDataFrame([], "page_id int, url string")
    assert judge_urls(none, rule_table(spark, [("block", "a", "/")])).count() == 0


def test_filters_grow_with_the_rules_only(spark):
    keys = spark.range(200_000).select(F.concat(F.lit("host/"), "id").alias("key"), (F.col("id") % 20_000 == 7).alias("listed"))
    cascade = build_cascade(keys)
    assert sum(len(words) * 64 for _, words in cascade.filters) <= 2_000
    assert [i for i in range(200_000) if f"host/{i}" in cascade] == list(range(7, 200_000, 20_000))


def test_token_counts(spark, docs, rows, nothing):
    from tidemark.llm.token_counts import encoder, read_ranks
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode = encoder(read_ranks(path)).encode_ordinary
    assert Counter(map(tuple, count_tokens(docs, path).collect())) == Counter((r[0], len(encode(r[1] or ""))) for r in rows)
    assert count_tokens(nothing, path).count() == 0


def test_leaks(spark, docs):
    rng = random.Random(8)
    items = [(i, sentence(rng, n)) for i, n in enumerate([5, 12, 30, 55])] + [(9, None), (10, "too short")]
    texts = []
    for i, text in items[:4]:
        words = text.split()
        for place in range(0, len(words), 5):
            words[place] = "edited"
        words = words if len(words) % 5 == 0 else text.split()
        texts.append((100 + i, sentence(rng, 40) + " " + " ".join(words).upper() + ", " + sentence(rng, 20)))
    found = find_leaks(docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string")),
                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100 + i, i) for i in range(4)}
    assert fewest_edits([1, 2, 3], [9, 1, 3, 9]) == (1, 3)


def test_leaks_of_few_words_and_of_scripts_without_spaces(spark):
    items = [(1, "Blue"), (2, "red green"), (3, "公园散步"), (4, "我们今天去公园散步"), (5, "..."), (6, "red green"), (7, "สวัสดี")]
    texts = ["a blue, blue sky", "red\ngreen blues", "green red", "今天我们去公园散步吧", "我们今日去公园散步 blue", None, "", "xสวัสดีครับ", "公园 x散步"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for kind in ("int", "string"):
        found = find_leaks(docs, spark.createDataFrame(items, "item_id int, text string").withColumn("item_id", F.col("item_id").cast(kind)))
        got = {(r.doc_id, int(r.item_id)): (r.last_word, r.edits) for r in found.collect()}
        # One of nine characters may differ.
        assert got == {(0, 1): (1, 0), (1, 2): (1, 0), (1, 6): (1, 0), (3, 3): (8, 0), (4, 3): (8, 0), (4, 4): (8, 1), (4, 1): (9, 0),
                       (7, 7): (6, 0)}
    assert find_leaks(docs, spark.createDataFrame([], "item_id int, text string")).count() == 0
    assert find_leaks(docs.limit(0), spark.createDataFrame(items, "item_id int, text string")).count() == 0


def plain_edits(item, words):
    """Least edit distance of ``item`` to any run of ``words``, by the full table."""
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(words, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_leaks_against_every_pair_compared(spark):
    rng = random.Random(13)
    items = [sentence(rng, rng.randint(1, 40)).split() for _ in range(60)]
    texts = []
    for i in range(240):
        words = list(items[i % 60])
        for _ in range(rng.randint(0, len(words) // 4 + 1)):
            at = rng.randrange(len(words) + 1)
            words[at:at + rng.randint(0, 1)] = rng.choice([[], ["edited"]])
        texts.append(sentence(rng, 15).split() + words + sentence(rng, 15).split())
    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if plain_edits(item, t) <= 0.2 * len(item) + 1e-9}
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{name} long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(table(texts, "doc_id"), table(items, "item_id"), block_items=25).collect()}
    assert got <= want and len(got) >= 0.97 * len(want) and len(want) > 100


def test_mix(docs, rows, nothing, spark):
    rng = random.Random(2)
    many = spark.createDataFrame([(i, sentence(rng, rng.randint(1, 60)), "abcd"[min(3, i % 7)]) for i in range(800)],
                                 "doc_id long, text string, source string")
    got = mix_sources(many).collect()
    assert got and sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(many.repartition(5)).collect()))
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
    assert abs(sum(target.values()) - sum(r.size for r in got)) < 1e-6 * len(got)
    assert all(abs(taken[s] - t) <= 0.02 * t + 5 for s, t in target.items())
    assert mix_sources(docs).count() == len(rows) and mix_sources(nothing).count() == 0


def test_quality(spark, nothing):
    # Invented insults and junk; half of the texts carry annotations.
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(400):
        words, kind = sentence(rng, 80).split(), i % 8
        if kind == 0:
            words[10], words[40] = "idiot", "pathetic"
        if kind == 1:
            words = [w + "$$$" for w in words]
        texts.append((i, " ".join(words)))
        if i % 16 < 8:
            labels.append((i, int(kind != 1), int(kind == 0)))
    docs = spark.createDataFrame([*texts, (900, None), (901, ""), (902, "ok")], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    held_out = [i for i in range(400) if i % 16 >= 8]
    assert sum(got[i] == (i % 8 > 1) for i in held_out) >= 0.98 * len(held_out)
    assert got[900] and got[901] and got[902]
    assert score_quality(nothing).count() == 0


@pytest.mark.parametrize("listed", ["none", "one", "toxic only", "fine only"])
def test_quality_with_few_or_one_sided_annotations(spark, listed):
    # Invented insults and junk.
    rng = random.Random(7)
    texts = []
    for i in range(800):
        words = sentence(rng, 80).split()
        if i % 8 == 0:
            words[10], words[40] = "idiot", "pathetic"
        if i % 8 == 1:
            words = [w + "$$$" for w in words]
        texts.append((i, " ".join(words)))
    labels = {"none": [], "one": [(2, 1, 0)], "toxic only": [(i, None, 1) for i in range(0, 800, 16)],
              "fine only": [(i, 1, 0) for i in range(2, 800, 8)]}[listed]
    scored = score_quality(spark.createDataFrame(texts, "doc_id long, text string"),
                           spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), train_rows=80)
    assert sum(r.kept == (r.doc_id % 8 > 1) for r in scored.collect()) >= 0.98 * len(texts)
