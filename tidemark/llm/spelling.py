"""Spelling variants: words that differ by one letter, grouped under the spelling used most.

Two words one edit apart share the first half of the shorter one or, after the
edit, its second half. So words meet in groups of one half, which Spark deals
out, and a group holds a bit-sliced index: for each position and letter, the set
of words with that letter there, as a row of bits. All words of a group are
compared with all others at once. For each word two kinds of sets are carried
along its letters: words without an error so far, and words with one error,
whose letters are read at the same position after a replaced letter and one
position further after an extra one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.documents import settle, split_at_groups, whole_groups

RUN = re.compile("[a-zÀ-ÿ]+")
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 300_000
#: Words of a larger group are dealt to blocks of about this size, and each pair of blocks is compared apart.
BLOCK_WORDS = 2048
#: Small groups are compared together until they hold about this many words.
TOGETHER = 1024


def count_words(docs: DataFrame, slips: int = 0) -> DataFrame:
    """``word, n`` over all runs of letters (A to Z, U+00C0 to U+00FF) in ``docs`` (doc_id, text).

    A to Z become lower case. With ``slips`` above 0, a word of a document whose
    CRC-32 of ``<doc_id>:<word>`` that number divides loses the letter at the
    CRC-32 modulo its length: a repeatable stand-in for typing errors. Null
    texts have no words, and a null doc_id counts as an empty one.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # Bytes know no letters beyond ASCII, so only A to Z change.
                own = Counter(RUN.findall((text or "").encode().lower().decode()))
                if slips:
                    begun = zlib.crc32(f"{'' if doc is None else doc}:".encode())
                    for word in list(own):
                        drawn = zlib.crc32(word.encode(), begun)
                        if drawn % slips == 0:
                            times, at = own.pop(word), drawn % len(word)
                            held[word[:at] + word[at + 1:]] += times
                held.update(own)
                if len(held) > HELD_COUNTS:
                    yield pa.record_batch([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
                    held = Counter()
        yield pa.record_batch([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _postings(words: DataFrame) -> DataFrame:
    """Each word in the groups where it can meet a word one edit away, large groups cut into pairs of blocks.

    ``size`` is the length of the group's shorter words, ``first`` tells
    whether its words share their first half or their second one.
    """
    size, length = F.col("size"), F.length("word")
    half = F.floor(size / 2).cast("int")
    start, end = F.substring("word", F.lit(1), half), F.substring("word", length - size + half + 1, size - half)
    posts = (words.withColumn("size", F.explode(F.array(length, length - 1))).where("size > 0")
                  .withColumn("first", F.explode(F.array(F.lit(True), F.lit(False))))
                  .withColumn("group", F.xxhash64("size", "first", F.when(F.col("first"), start).otherwise(end))))
    large = (posts.groupBy("group").agg(F.count("*").alias("_n")).where(F.col("_n") > BLOCK_WORDS)
                  .select("group", F.ceil(F.col("_n") / BLOCK_WORDS).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    return (posts.join(large, "group", "left")
                 .withColumn("own", F.pmod(F.xxhash64("word"), blocks).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                 .select(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("meet"),
                         "size", "first", "word", "n", (F.col("own") <= F.col("other")).alias("low"),
                         (F.col("own") >= F.col("other")).alias("high")))


def _as_bits(rows: np.ndarray) -> np.ndarray:
    """Boolean rows packed into 64-bit words."""
    short = -rows.shape[1] % 64
    return np.packbits(np.pad(rows, ((0, 0), (0, short))), axis=1, bitorder="little").view(np.uint64)


def one_edit_apart(letters: np.ndarray, lengths: np.ndarray, size: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(a, b)`` of words one edit apart, ``a`` of length ``size`` and ``b`` as long or one longer.

    ``letters``: one row per word, a number for each letter and 0 beyond its
    end. ``allowed``: for each word of length ``size``, in order, the bits of
    the words it may be paired with. Two words of equal length are found from
    both sides.
    """
    asked = np.flatnonzero(lengths == size)
    numbers = np.arange(1, letters.max(initial=0) + 1, dtype=letters.dtype)
    index = [_as_bits(letters[:, at] == np.r_[0, numbers][:, None]) for at in range(size + 1)]
    for bits in index:
        bits[0] = 0
    exact = allowed
    replaced = extra = np.zeros_like(allowed)
    for at in range(size):
        letter = letters[asked, at]
        here, further = index[at][letter], index[at + 1][letter]
        replaced = (replaced & here) | (exact & ~here)
        extra = (extra | exact) & further
        exact = exact & here
    extra = extra | exact
    found = (replaced & _as_bits(lengths[None, :] == size)) | (extra & _as_bits(lengths[None, :] == size + 1))
    row, col = np.nonzero(found)
    bits = np.unpackbits(found[row, col].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    which, bit = np.nonzero(bits)
    return asked[row[which]], col[which] * 64 + bit


def _neighbours_in(table: pa.Table) -> pa.RecordBatch:
    """For the words of whole groups of one size: how many words are near, and the most frequent of them."""
    size = table.column("size")[0].as_py()
    words = table.column("word").to_numpy()
    n, meet = table.column("n").to_numpy(), table.column("meet").to_numpy()
    first, low, high = (table.column(name).to_numpy() for name in ("first", "low", "high"))
    letters = np.array(words, dtype=f"U{size + 1}").view(np.uint32).reshape(len(words), size + 1)
    letters = np.unique(np.r_[0, letters.ravel()], return_inverse=True)[1][1:].reshape(letters.shape)
    lengths = (letters > 0).sum(axis=1)
    asked = np.flatnonzero(lengths == size)
    # Words meet those of their own group, from the other block where there are two.
    group = meet[asked][:, None] == meet[None, :]
    allowed = _as_bits(group & ((low[asked][:, None] & high[None, :]) | (high[asked][:, None] & low[None, :])))
    a, b = one_edit_apart(letters, lengths, size, allowed)
    # A pair that shares both halves meets twice and counts where it shares the first.
    same_start = (letters[a, :size // 2] == letters[b, :size // 2]).all(axis=1)
    keep = same_start == first[a]
    a, b = a[keep], b[keep]
    longer = lengths[b] > size
    a, b = np.r_[a, b[longer]], np.r_[b, a[longer]]
    # Rank 0 is the most frequent word, of equal ones the first by code point.
    order = np.lexsort((np.unique(words, return_inverse=True)[1], -n))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, a, rank[b])
    near = np.bincount(a, minlength=len(words))
    hit = np.flatnonzero(near)
    form = order[best[hit]]
    return pa.record_batch([pa.array(words[hit], pa.string()), pa.array(near[hit], pa.int64()), pa.array(words[form], pa.string()),
                            pa.array(n[form], pa.int64())], names=["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` for each of ``words`` (word, n; distinct) with a word one edit away.

    An edit inserts, deletes or replaces one code point. ``form`` is the most
    frequent of the ``n_near`` words, of equally frequent ones the first in
    code-point order.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "meet"):
            for size in pc.unique(table.column("size")):
                for part in split_at_groups(table.filter(pc.equal(table.column("size"), size)), "meet", TOGETHER):
                    if part.num_rows > 1:
                        yield _neighbours_in(part)

    posts = _postings(words).repartition("meet").sortWithinPartitions("meet")
    found = posts.mapInArrow(compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("_less"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
                 .select("word", "n_near", "best.form", (-F.col("best._less")).alias("form_n")))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Groups the spellings in ``words`` (word, n; distinct, none null) under their most used forms.

    A word's ``form`` is the most frequent word one edit away (see
    ``near_words``) if that one occurs at least twice as often, else null.
    ``root`` is reached by following forms to the last one; a word without a
    form is its own root. Returns word, form, root, n, n_near (0 if no word is
    near) and form_n. An empty table gives no rows.
    """
    words = settle(words.select("word", "n"))
    accepted = F.col("form_n") >= 2 * F.col("n")
    found = settle(words.join(near_words(words), "word", "left").select(
        "word", F.when(accepted, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(accepted, F.col("form_n")).alias("form_n")))
    # Each round doubles how many forms a link skips. Counts at least double with each form, so rounds are few.
    links, moved = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), True
    while moved:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = settle(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        moved = not links.where("next IS NOT NULL").isEmpty()
        links = links.drop("next")
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
