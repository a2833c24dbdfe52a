"""Benchmark items in documents, found by edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) walks over a word
sequence and repeats each word or moves on by a random bit, so sequences a few
edits apart become strings that agree in most places. Bit sampling then is a
locality-sensitive hash: a few random places of the embedding are one key, and
with several independent walks a near copy shares at least one key with its
item at the recall wanted. Keys are taken from windows of the items' sizes at
every word of every document, and each hit is verified by its exact edit
distance.

Windows that can't hold an item are passed over first: an item with few edits
keeps a known number of its word pairs and triples, so a window with fewer of
them can't be within the distance.

An item of a few words allows no edits and is looked up as it is, by the hash of
its words. Scripts without spaces have a word for each character.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_bytes import FOLDED, Sums, mix, slices, word_bounds

#: Independent walks, and embedding places that make up one key.
WALKS, PLACES = 24, 2
#: Items with fewer words are looked up as they are.
LEAST_WORDS = 5
#: First and last character of scripts written without spaces: Thai and Lao, Burmese, Khmer, kana, Han and its extensions.
UNSPACED = [("\u0e01", "\u0eff"), ("\u1000", "\u109f"), ("\u1780", "\u17ff"), ("\u3041", "\u30ff"), ("\u3400", "\u9fff"),
            ("\U00020000", "\U0003ffff")]
#: Word runs looked for in windows, and the size of the table that knows them.
RUNS = (2, 3)
RUN_BITS = 21
GAP = np.uint64(0)


def _joined(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    joined = np.full(n, size, np.uint64)
    for i in range(size):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    return mix(joined)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A number below 2^21 for each run of ``size`` words."""
    return (_joined(words, size) >> np.uint64(64 - RUN_BITS)).astype(np.int64)


@functools.lru_cache(maxsize=64)
def _walks(least: int) -> tuple[np.ndarray, np.ndarray]:
    """Per step and walk: the random number that decides moves, and whether the place is sampled.

    Places are drawn from the part of the embedding that items of ``least`` words fill.
    """
    rng = np.random.default_rng(9241)
    steps = max(PLACES, int(1.5 * least))
    sampled = rng.permuted(np.tile(np.arange(steps) < PLACES, (WALKS, 1)), axis=1).T
    return rng.integers(0, 1 << 63, (steps, WALKS), dtype=np.uint64), sampled


def walk_keys(windows: np.ndarray, least: int) -> np.ndarray:
    """A key for each row of ``windows`` (words, filled up with ``GAP``) and each random walk."""
    moves, sampled = _walks(least)
    width = windows.shape[1]
    at = np.zeros((len(windows), WALKS), np.int64)
    key = np.tile(np.arange(WALKS, dtype=np.uint64), (len(windows), 1))
    padded = np.concatenate([windows, np.full((len(windows), 1), GAP)], axis=1).ravel()
    row = np.arange(len(windows))[:, None] * (width + 1)
    for move, taken in zip(moves, sampled):
        word = padded[row + np.minimum(at, width)]
        if taken.any():
            key[:, taken] = mix(key[:, taken] * np.uint64(5) + word[:, taken])
        at += ((word ^ move) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(63)).astype(np.int64)
    return key


def fewest_edits(item: list[int], words: list[int]) -> tuple[int, int]:
    """Least edit distance of ``item`` to any run of ``words``, and where the first such run ends.

    Columns of the distance table are bit vectors (Myers, 1999).
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    up, down, distance = full, 0, size
    best = (size, 0)
    for end, word in enumerate(words, 1):
        same = where.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(across | up)), up & across
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        keep = same | down
        up, down = less | (full & ~(keep | more)), more & keep
        best = min(best, (distance, end))
    return best


def split_unspaced(data: np.ndarray, start: np.ndarray, end: np.ndarray, row: np.ndarray):
    """The same words, with each character of a script without spaces as a word of its own."""
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return start, end, row
    wide = data[lead] >= 0xF0
    # The bytes of a character as one number; UTF-8 keeps the order of code points.
    code = np.zeros(len(lead), np.int64)
    for i in range(4):
        code = code << 8 | np.where(wide | (i < 3), data[np.minimum(lead + i, len(data) - 1)], 0)
    alone = np.zeros(len(lead), bool)
    for span in UNSPACED:
        low, high = (int.from_bytes(c.encode().ljust(4, b"\0")) for c in span)
        alone |= (code >= low) & (code <= high)
    after = (lead + 3 + wide)[alone]
    begin = np.unique(np.concatenate([start, lead[alone], after]))
    word = np.searchsorted(start, begin, "right") - 1
    inside = begin < end[word]
    begin, word = begin[inside], word[inside]
    return begin, np.minimum(np.append(begin[1:], len(data)), end[word]), row[word]


def words_of(column: pa.Array):
    """``first row, row of each word, words as numbers`` for slices of a text column."""
    for first, offsets, data in slices(column):
        start, end, row = split_unspaced(data, *word_bounds(data, offsets))
        yield first, row, Sums(data, FOLDED).between(start, end)


class ItemIndex:
    """Keys, word pairs and sizes of a block of benchmark items."""

    def __init__(self, ids: pa.Array, texts: pa.Array, similarity: float):
        at, self.items = [], []
        for first, row, words in words_of(texts):
            held, begin = np.unique(row, return_index=True)
            at += (first + held).tolist()
            self.items += np.split(words, begin[1:]) if len(held) else []
        # Items of a few words come last, by size.
        order = sorted(range(len(at)), key=lambda i: LEAST_WORDS - min(len(self.items[i]), LEAST_WORDS))
        self.ids, self.items = ids.take(pa.array([at[i] for i in order], pa.int64())), [self.items[i] for i in order]
        long = sum(len(w) >= LEAST_WORDS for w in self.items)
        self.short = []
        for size in range(1, LEAST_WORDS):
            members = np.array([m for m in range(long, len(self.items)) if len(self.items[m]) == size], np.int64)
            if len(members):
                keys = np.concatenate([_joined(self.items[m], size) for m in members])
                by_key = np.argsort(keys, kind="stable")
                self.short.append((size, keys[by_key], members[by_key], np.stack([self.items[m] for m in members[by_key]])))
        self.edits = [math.floor((1 - similarity) * len(w) + 1e-9) for w in self.items]
        # One bit for each size class whose items hold the run.
        self.known = np.zeros((len(RUNS), 1 << RUN_BITS), np.uint64)
        self.classes = []
        sizes = np.array([len(w) for w in self.items[:long]])
        kinds = np.floor(np.log(sizes) / np.log(1.2)).astype(int) if len(sizes) else sizes
        for kind in np.unique(kinds):
            members = np.flatnonzero(kinds == kind)
            longest, least = int(sizes[members].max()), int(sizes[members].min())
            # Each edit spoils at most as many of an item's runs as a run has words.
            needed = [min(int(sizes[m]) - n + 1 - n * self.edits[m] for m in members) for n in RUNS]
            bit = np.uint64(1 << len(self.classes) % 64)
            for known, size in zip(self.known, RUNS):
                for m in members:
                    known[_runs(self.items[m], size)] |= bit
            filled = np.full((len(members), longest), GAP)
            for i, m in enumerate(members):
                filled[i, :sizes[m]] = self.items[m]
            tables = []
            for keys in walk_keys(filled, least).T:
                order = np.argsort(keys, kind="stable")
                tables.append((keys[order], members[order]))
            self.classes.append((longest, least, max(self.edits[m] for m in members), needed, tables))

    def hits(self, row: np.ndarray, words: np.ndarray):
        """``row, item number, first word`` of every window that shares a key with an item."""
        ends = np.searchsorted(row, row, "right")
        every = np.arange(len(words))
        holders = []
        for known, size in zip(self.known, RUNS):
            runs = _runs(words, size)
            classes = np.zeros(len(words), np.uint64)
            classes[:len(runs)] = np.where(row[:len(runs)] == row[size - 1:], known[runs], np.uint64(0))
            holders.append(classes)
        for number, (longest, least, edits, needed, tables) in enumerate(self.classes):
            last = np.minimum(ends, every + longest + edits)
            starts = every
            for classes, least_runs in zip(holders, needed):
                # Runs that start in the window but end after it only let more windows through.
                before = np.concatenate([[0], np.cumsum(classes >> np.uint64(number % 64) & np.uint64(1), dtype=np.int64)])
                starts = starts[before[last[starts]] - before[starts] >= least_runs]
            for part in range(0, len(starts), 4_000):
                start = starts[part:part + 4_000]
                at = start[:, None] + np.arange(longest)
                windows = np.where(at < ends[start][:, None], words[np.minimum(at, len(words) - 1)], GAP)
                shared = []
                for (keys, members), found in zip(tables, walk_keys(windows, least).T):
                    low = np.searchsorted(keys, found)
                    many = np.searchsorted(keys, found, "right") - low
                    window = np.repeat(np.arange(len(start)), many)
                    place = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many) + low[window]
                    shared.append(np.stack([members[place], start[window]]))
                for m, at in np.unique(np.concatenate(shared, axis=1), axis=1).T.tolist():
                    yield int(row[at]), m, at

    def exact(self, row: np.ndarray, words: np.ndarray):
        """``row, item number, last word`` of each item of a few words, where it first stands in a text."""
        for size, keys, members, items in self.short:
            runs = _joined(words, size)
            low = np.searchsorted(keys, runs)
            many = np.searchsorted(keys, runs, "right") - low
            start = np.repeat(np.arange(len(runs)), many)
            place = np.arange(len(start)) - np.repeat(np.cumsum(many) - many, many) + low[start]
            same = row[start] == row[start + size - 1]
            for i in range(size):
                same &= words[start + i] == items[place, i]
            start, place = start[same], place[same]
            _, first = np.unique(np.stack([row[start], place]), axis=1, return_index=True)
            for at, m in zip(start[first].tolist(), members[place[first]].tolist()):
                yield int(row[at]), m, int(at + size - 1 - np.searchsorted(row, row[at]))

    def leaks(self, row: np.ndarray, words: np.ndarray):
        """``row, item number, last word, edits`` of each item verified in a text, its best place only."""
        for r, m, last in self.exact(row, words):
            yield r, m, last, 0
        places: dict[tuple[int, int], set[int]] = {}
        for r, m, start in self.hits(row, words):
            places.setdefault((r, m), set()).add(start)
        for (r, m), starts in places.items():
            item, slack = self.items[m], self.edits[m]
            begin, stop = np.searchsorted(row, [r, r + 1])
            best, checked = None, -1
            for start in sorted(starts):
                if start < checked:
                    continue
                # One look covers the windows that start within the item's length.
                low, checked = max(begin, start - slack), start + len(item)
                high = min(stop, checked + len(item) + slack)
                edits, end = fewest_edits(item.tolist(), words[low:high].tolist())
                if edits <= slack and (best is None or edits < best[0]):
                    best = (edits, int(low + end - 1 - begin))
            if best:
                yield r, m, best[1], best[0]


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, block_items: int = 5_000,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id, item_id, last_word, edits``.

    An item is found where some run of the document's words turns into the
    item's words with at most ``(1 - similarity)`` edits per word. Words are
    runs of letters and digits with A-Z lower-cased; in scripts without spaces
    each character is a word. ``last_word`` is where the best such run ends,
    counted from 0. Items of fewer than five words must stand there unchanged.
    Texts without words match nothing. Repeated rows are reported alike, and an
    empty table on either side gives an empty result. Ids may have any type. The
    benchmark is searched in blocks of about ``block_items``, each sent to all
    tasks; the documents are never shuffled.
    """
    id_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((docs, id_col), (benchmark, item_col)))
    schema = f"doc_id {id_type}, item_id {item_type}, last_word long, edits long"
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    blocks = max(1, -(-items.count() // block_items))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex(rows.column("item_id").combine_chunks(), rows.column("text").combine_chunks(), similarity))

        def search(batches, index=index):
            for batch in batches:
                docs_at, items_at, last, edits = [], [], [], []
                for first, row, words in words_of(batch.column("text")):
                    for r, m, end, cost in index.value.leaks(row, words):
                        docs_at.append(first + r)
                        items_at.append(m)
                        last.append(end)
                        edits.append(cost)
                docs_at, items_at, last, edits = (pa.array(x, pa.int64()) for x in (docs_at, items_at, last, edits))
                yield pa.record_batch([batch.column("doc_id").take(docs_at), index.value.ids.take(items_at), last, edits],
                                      names=["doc_id", "item_id", "last_word", "edits"])

        found.append(texts.mapInArrow(search, schema))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
