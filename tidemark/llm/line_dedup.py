"""Removal of repeated and nearly repeated lines by an exact set-similarity join.

A line is the set of its words, ordered by how rare they are in the corpus. If
two sets have a Jaccard similarity of at least t, their first few words (the
prefix) share one, so lines only meet at the words of their prefixes, which are
rare. What meets is filtered by length, by the positions of the shared word and
by a parity bitmap, a lower bound for the number of words that differ. Lines
that pass together form a group, which counts once however many words they
share; its lines' words are fetched and the similarity is verified. (Xiao et al.,
"Efficient similarity joins for near duplicate detection", 2008; the bitmap
filter is from Sandes et al., 2020.)

Lines with equal sets are one class from the start, so a line that occurs in
every document meets others once. Sets too small to be similar to any other set
only need this. Texts stay in place until the last step.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.documents import free_names, meet_in_blocks, settle, whole_groups
from tidemark.llm.text_bytes import FOLDED, Sums, mix, slices, word_bounds

#: Word counts are kept for hashed buckets; a shared bucket only makes a word look more common.
RARITY_BITS = 18
#: A word's number: 8 bits for how common it is, then 34 bits of its hash.
HASH_BITS = 34
#: Bits of a set's parity bitmap: 64 in one number, the others beside size and position.
BITMAP = 88


class Lines:
    """The lines of a slice of texts that hold words, as sorted sets of numbers."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray, common: np.ndarray):
        start, end, row = word_bounds(data, offsets)
        word = Sums(data, FOLDED).between(start, end)
        ends = np.flatnonzero(data == 10)
        before = np.cumsum(np.bincount(np.searchsorted(start, ends), minlength=len(start) + 1))[:len(start)]  # line ends before a word
        line = before + row  # grows by one at each line end and each text
        begins = np.diff(line, prepend=-1) > 0
        number = common[word >> np.uint64(64 - RARITY_BITS)] << np.uint64(HASH_BITS) | word >> np.uint64(64 - HASH_BITS)
        shift = np.uint64(HASH_BITS + 8)
        keyed = np.sort((np.cumsum(begins) - 1).astype(np.uint64) << shift | number)
        keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])] if len(keyed) else keyed
        line = (keyed >> shift).astype(np.int64)
        size = np.bincount(line, minlength=np.count_nonzero(begins))
        self.words, self.line, self.size = keyed & np.uint64((1 << HASH_BITS + 8) - 1), line, size
        self.first = np.cumsum(size) - size
        self.row = row[begins]
        self.number = before[begins] - np.searchsorted(ends, offsets[self.row])
        self.mixed = mix(self.words)
        # A single word's number is too short to tell all such lines apart; its whole hash is not.
        self.set = (np.where(size == 1, word[begins], mix(np.add.reduceat(self.mixed, self.first))).view(np.int64)
                    if len(size) else np.empty(0, np.int64))

    def bitmaps(self) -> list[np.ndarray]:
        """The parity bitmap of every set: its first 64 bits and the others."""
        if not len(self.size):
            return [np.empty(0, np.uint64)] * 2
        place = self.mixed % np.uint64(BITMAP)
        flag = np.uint64(1) << (place & np.uint64(63))
        low = place < 64
        return [np.bitwise_xor.reduceat(np.where(part, flag, np.uint64(0)), self.first) for part in (low, ~low)]

    def prefix(self, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index in ``words``, line and position of every prefix word.

        A set that isn't similar even to itself with one more word is similar to no other set and has no prefix.
        """
        at, size = np.arange(len(self.words)) - self.first[self.line], self.size[self.line]
        taken = np.flatnonzero((at < size - np.ceil(similarity * size - 1e-9) + 1) & (size >= similarity * (size + 1) - 1e-9))
        return taken, self.line[taken], at[taken]


def word_rarity(texts: DataFrame) -> np.ndarray:
    """How common the words of each hash bucket are in all texts, from 0 to 255 on a log scale."""
    def count(batches):
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for _, offsets, data in slices(batch.column("text")):
                start, end, _ = word_bounds(data, offsets)
                word = Sums(data, FOLDED).between(start, end)
                total += np.bincount((word >> np.uint64(64 - RARITY_BITS)).astype(np.int64), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << RARITY_BITS)
    out[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    return np.minimum(255, 6 * np.log2(out + 1)).astype(np.uint64)


def _roots(root: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The last row that each row of ``at`` leads to; ``root`` then points there at once."""
    up = root[at]
    while not np.array_equal(further := root[up], up):
        up = further
    root[at] = up
    return up


def sets_that_meet(words, sets, bits, sizes, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of rows that pass the filters with another set of their word, and a number for each one's group.

    A group holds the sets of one word that are tied by pairs which pass. Its
    number depends on its sets alone, so sets that meet again at another word
    form the same group. ``sizes`` packs a set's size, the word's position and
    more of the bitmap. Each set of a word counts once.
    """
    order = np.lexsort((sets, sizes, words))
    fresh = np.concatenate([[True], (words[order[1:]] != words[order[:-1]]) | (sets[order[1:]] != sets[order[:-1]])])
    order = order[fresh]
    words, sets, bits, sizes = words[order], sets[order], bits[order], sizes[order]
    size, at, more = sizes >> 40, sizes >> 24 & 0xFFFF, sizes & 0xFFFFFF
    flagged, root = np.zeros(len(order), bool), np.arange(len(order))
    left, apart = np.arange(len(order)), 1
    while True:
        left = left[:np.searchsorted(left, len(order) - apart)]
        right = left + apart
        # Sets of a word come by size, so beyond the first one that is too large all are.
        going = (words[left] == words[right]) & (size[left] >= similarity * size[right] - 1e-9)
        left, right = left[going], right[going]
        if not len(left):
            break
        both = size[left] + size[right]
        needed = np.ceil(similarity / (1 + similarity) * both - 1e-9)
        differ = np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64)).astype(np.int64) + np.bitwise_count(more[left] ^ more[right])
        good = (differ <= both - 2 * needed) & (np.minimum(size[left] - at[left], size[right] - at[right]) >= needed)
        a, b = left[good], right[good]
        flagged[a] = flagged[b] = True
        while len(a):
            a, b = _roots(root, a), _roots(root, b)
            a, b = a[a != b], b[a != b]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        apart += 1
    found = np.flatnonzero(flagged)
    total = np.zeros(len(order), np.uint64)
    np.add.at(total, _roots(root, found), mix(sets[found].view(np.uint64)))
    return order[found], total[root[found]].view(np.int64)


def later_matches(sets: list[np.ndarray], similarity: float) -> list[int]:
    """Indices of sets that are similar to an earlier one in the list."""
    words = [frozenset(s.tolist()) for s in sets]
    open_, found = list(range(1, len(words))), []
    for first in range(len(words) - 1):
        still = []
        for other in open_:
            if other <= first:
                continue
            a, b = words[first], words[other]
            small, large = sorted((len(a), len(b)))
            if small >= similarity * large and len(a & b) * (1 + similarity) >= similarity * (len(a) + len(b)) - 1e-9:
                found.append(other)
            else:
                still.append(other)
        open_ = still
        if not open_:
            break
    return found


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, block_rows: int = 4096,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every column of ``docs``, with later matches taken out of the text, plus ``n_lines`` and ``n_removed``.

    Lines end at line feeds. A line goes if an earlier one, by document id and
    then place, has a word set with a Jaccard similarity of at least
    ``similarity``, whether or not that one stays. Words are runs of letters and
    digits with A-Z lower-cased; a run in a script without spaces is one word.
    Lines without words always stay. Null texts stay null and have 0 lines. Of rows that repeat a
    document one copy of the text counts as the earlier one, so all of them keep
    the same lines. Added columns replace any of the same name.
    """
    own_tag, other_id, other_tag, cut = free_names(docs, "_tag", "_id", "_tag2", "_gone")
    tagged = docs.drop("n_lines", "n_removed").withColumn(own_tag, F.xxhash64(text_col, id_col))
    texts = tagged.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(own_tag).alias("tag"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    common = docs.sparkSession.sparkContext.broadcast(word_rarity(texts))

    def lines_of(column):
        for first, offsets, data in slices(column):
            yield first, Lines(offsets, data, common.value)

    def index(batches):
        for batch in batches:
            for first, lines in lines_of(batch.column("text")):
                row = pa.array(first + lines.row)
                yield pa.record_batch([pa.array(lines.set), batch.column("doc_id").take(row), batch.column("tag").take(row),
                                       pa.array(lines.number)], names=["set", "doc_id", "tag", "line"])

    def post(batches):
        for batch in batches:
            for _, lines in lines_of(batch.column("text")):
                word, line, at = lines.prefix(similarity)
                # A set that is repeated in this slice posts its words once.
                once = np.zeros(len(lines.set), bool)
                once[np.unique(lines.set, return_index=True)[1]] = True
                word, line, at = word[once[line]], line[once[line]], at[once[line]]
                bits, more = lines.bitmaps()
                sizes = lines.size[line] << 40 | np.minimum(at, 0xFFFF) << 24 | more[line].astype(np.int64)
                yield pa.record_batch([pa.array(lines.words[word].view(np.int64)), pa.array(lines.set[line]),
                                       pa.array(bits[line].view(np.int64)), pa.array(sizes)], names=["word", "set", "bits", "sizes"])

    def meet(batches):
        for group in whole_groups(batches, "word"):
            found, tied = sets_that_meet(*(group.column(name).to_numpy() for name in ("word", "set", "bits", "sizes")), similarity)
            yield pa.record_batch([pa.array(tied), group.column("set").combine_chunks().take(pa.array(found))], names=["tied", "set"])

    lines = settle(texts.mapInArrow(index, f"set long, doc_id {id_type}, tag long, line long"))
    place = F.struct("doc_id", "tag", "line")
    firsts = lines.groupBy("set").agg(F.min(place).alias("first"))
    near = settle(texts.select("text").mapInArrow(post, "word long, set long, bits long, sizes long")
                       .repartition("word").sortWithinPartitions("word").mapInArrow(meet, "tied long, set long").distinct())
    # Where the words of sets that may match are to be fetched: from the first line with each set.
    wanted = (meet_in_blocks(near, "tied", "set", block_rows).join(firsts, "set").select("meet", "set", "first.*")
              .groupBy(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag2"))
              .agg(F.collect_set(F.struct("line", "meet")).alias("wanted")))
    same_text = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag2"))

    def fetch(batches):
        names = ["meet", "doc_id", "tag", "line", "set", "words"]
        for batch in batches:
            asked = [{} for _ in range(batch.num_rows)]
            for lines_asked, row in zip(asked, batch.column("wanted").to_pylist()):
                for w in row:
                    lines_asked.setdefault(w["line"], []).append(w["meet"])
            for first, lines in lines_of(batch.column("text")):
                meets, line = [], []
                for i, (r, n) in enumerate(zip(lines.row.tolist(), lines.number.tolist())):
                    for m in asked[first + r].get(n, ()):
                        meets.append(m)
                        line.append(i)
                for at in range(0, len(line), 5_000):
                    part = np.array(line[at:at + 5_000])
                    row = pa.array(first + lines.row[part])
                    sets = [lines.words[lines.first[i]:lines.first[i] + lines.size[i]].tobytes() for i in part]
                    yield pa.record_batch([pa.array(meets[at:at + 5_000]), batch.column("doc_id").take(row), batch.column("tag").take(row),
                                           pa.array(lines.number[part]), pa.array(lines.set[part]), pa.array(sets, pa.binary())], names=names)

    def verify(batches):
        for group in whole_groups(batches, "meet"):
            key, kinds = group.column("meet").to_numpy(), group.column("set").to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
            words, gone = group.column("words"), []
            for begin, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if stop - begin > 1:
                    # A repeated document hands in its sets more than once.
                    once = begin + np.sort(np.unique(kinds[begin:stop], return_index=True)[1])
                    sets = [np.frombuffer(words[i].as_buffer(), np.uint64) for i in once.tolist()]
                    gone += once[later_matches(sets, similarity)].tolist() if len(sets) > 1 else []
            yield pa.record_batch([pa.array(np.unique(kinds[gone]) if gone else np.empty(0, np.int64))], names=["set"])

    # One plan from here on, so texts are shuffled once for fetching words and for cutting lines.
    matched = (texts.join(wanted, same_text).select("doc_id", "tag", "text", "wanted")
                    .mapInArrow(fetch, f"meet long, doc_id {id_type}, tag long, line long, set long, words binary")
                    .repartition("meet").sortWithinPartitions("meet", "doc_id", "tag", "line")
                    .mapInArrow(verify, "set long").distinct().withColumn("matched", F.lit(True)))
    gone = (lines.join(firsts, "set").join(matched, "set", "left")
                 .where(F.col("matched") | (place != F.col("first")))
                 .groupBy(F.col("doc_id").alias(other_id), F.col("tag").alias(other_tag))
                 .agg(F.collect_set("line").alias(cut)))
    parts = F.split(F.col(text_col), "\n", -1)
    gone_or_none = F.coalesce(cut, F.array().cast("array<bigint>"))
    left = F.filter(F.transform(parts, lambda x, i: F.struct(x.alias("x"), i.cast("long").alias("i"))),
                    lambda x: ~F.array_contains(gone_or_none, x["i"]))
    same_row = F.col(id_col).eqNullSafe(F.col(other_id)) & (F.col(own_tag) == F.col(other_tag))
    return (tagged.join(gone, same_row, "left")
                  .withColumn("n_lines", F.coalesce(F.size(parts), F.lit(0)).cast("long"))
                  .withColumn("n_removed", F.size(gone_or_none).cast("long"))
                  .withColumn(text_col, F.when(F.col("n_removed") > 0, F.array_join(F.transform(left, lambda x: x["x"]), "\n"))
                              .otherwise(F.col(text_col)))
                  .drop(other_id, own_tag, other_tag, cut))
