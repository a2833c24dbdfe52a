"""Removal of long repeated strings, as a suffix array finds them.

Prefix doubling ranks text positions by ever longer strings: the rank of a
position at length 2n is the rank of the pair (its rank at n, the rank n bytes
on). Positions whose rank is unique can't start a repeat and leave.

Not every byte needs a rank. The first ranks, of 32-byte strings, are taken at
anchors only. A 200-byte string holds 169 positions of 32-byte strings; its
anchor is the first of those whose hash is least. Copies of a string have the
same anchor, so it is enough to compare the strings of equal anchors, and every
string is compared once. Neighbours mostly share their anchor and are kept
together. Spark sorts anchors by rank and then by the rank of all that their
strings cover. Unique anchors leave, and those whose whole surroundings occur
again are done. What is left lies at the edges of copies: there, positions
around anchors of one rank meet in one task, and doubling goes on from 50 to 100
to 200 bytes until a position is unique or has reached the full length. Where
one anchor starts too many different stretches for a task, as around a passage
that many texts share, its strings are sorted out by ranges of neighbours. What
all strings of a range have in common is ranked first: if it occurs once, none
of them repeats. If all that they cover occurs again, all of them do. Only
ranges between the two are cut into shorter ones, down to single strings, so an
anchor takes a few rows for each end of what it shares.
"""

from __future__ import annotations

import functools
import hashlib
import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.documents import settle, split_at_groups, whole_groups
from tidemark.llm.text_bytes import Sums, mix, slices

ANCHOR_BYTES = 32
#: How many times shorter ranges of strings become when they are cut.
RANGE_PARTS = 4


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each window of ``width``, in two running passes over blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every anchor's position and 32-byte name, and where the first and last string of ``length`` bytes that has it start."""
    width = length - ANCHOR_BYTES + 1
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    names = Sums(data).every(ANCHOR_BYTES)
    least = _least(names, width)
    # Strings that run into the next text don't count.
    inside = np.ones(len(least) + 2, bool)
    inside[[0, -1]] = False
    over = (offsets[1:-1, None] - np.arange(1, length)).ravel()
    inside[over[(over >= 0) & (over < len(least))] + 1] = False
    # The anchor changes when a lower name comes in or the anchor itself is left behind.
    fresh = np.ones(len(least) + 1, bool)
    fresh[1:-1] = (least[1:] != least[:-1]) | (names[:len(least) - 1] == least[:-1])
    first = np.flatnonzero(inside[1:-1] & (fresh[:-1] | ~inside[:-2]))
    last = np.flatnonzero(inside[1:-1] & (fresh[1:] | ~inside[2:]))
    at, name = last.copy(), least[last]
    ahead = np.flatnonzero(names[last] != name)
    at[ahead] += (names[last[ahead, None] + np.arange(width)] == name[ahead, None]).argmax(axis=1)
    return at, name, first, last


def repeated_starts(data: np.ndarray, offsets: np.ndarray, anchor: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Positions in ``data`` that start a string of ``length`` bytes found twice in one group.

    ``data`` holds one stretch of text per row around its ``anchor``. Two
    strings are copies only if they lie alike to their anchors, so a position
    seen from two anchors isn't taken for its own copy.
    """
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[row]
    sums = Sums(data)
    step = -(-length // 4)
    short = sums.every(step)
    rank = mix(short[at] + mix(group.view(np.uint64)[row] ^ mix((at - offsets[row] - anchor[row]).view(np.uint64))))
    reached = step
    while True:
        order = np.argsort(rank)
        same = rank[order[1:]] == rank[order[:-1]]
        kept = np.zeros(len(rank), bool)
        kept[order[1:][same]] = kept[order[:-1][same]] = True
        at, rank = at[kept], rank[kept]
        if reached == length or not len(at):
            return at
        # The last step overlaps the one before if the length is no power of two times the first.
        on = min(reached, length - reached)
        rank = mix(rank * np.uint64(3) + sums.between(at + on, at + on + reached))
        reached += on


def cut_ranges(batches, step: int, length: int):
    """Cut ranges of neighbouring strings of ``length`` bytes where their distance from the anchor is a multiple of ``step``.

    A range's strings start from ``low`` to ``high`` bytes after their anchor
    ``at``; ``stretch`` is all that they cover. The new ``name`` is the hash of
    what any strings between the two cuts have in common, ``whole`` that of all
    that the range covers.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets, data = binary_slices(batch.column("stretch"))
        sums, raw = Sums(data), data.tobytes()
        names = batch.column("name").to_numpy().view(np.uint64)
        low, high = batch.column("low").to_numpy(), batch.column("high").to_numpy()
        cells = low // step
        for cell in range(int((high // step - cells).max()) + 1):
            begin = (cells + cell) * step
            row = np.flatnonzero(begin <= high)
            begin = begin[row]
            first, last = np.maximum(low[row], begin), np.minimum(high[row], begin + step - 1)
            # Distances from the anchor plus this are places in ``data``.
            shift = offsets[row] - low[row]
            name = mix(sums.between(begin + step - 1 + shift, begin + length + shift) + mix(names[row] ^ mix(begin.view(np.uint64))))
            whole = mix(sums.between(first + shift, last + length + shift) + first.view(np.uint64))
            # Single strings are not cut again.
            parts = ([raw[i:j] for i, j in zip((first + shift).tolist(), (last + length + shift).tolist())] if step > 1
                     else [None] * len(row))
            yield pa.record_batch([pa.array(name.view(np.int64)), pa.array(whole.view(np.int64)),
                                   *(batch.column(c).take(pa.array(row)) for c in ("doc_id", "tag", "at")),
                                   pa.array(first), pa.array(last), pa.array(parts, pa.binary())],
                                  names=["name", "whole", "doc_id", "tag", "at", "low", "high", "stretch"])


def binary_slices(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a binary column without nulls."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return offsets - offsets[0], np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]


def settle_whole_stretches(batches):
    """Sort out anchors by the hash of everything around them, from rows in order of ``name`` and ``whole``.

    An anchor whose whole stretch occurs again is done: all of it is covered
    (``open`` is false). Where an anchor name has different stretches, one of
    each goes on to be compared in part (``open`` is true). Unique names end
    here. Only two rows are held over from batch to batch, however common a
    name is.
    """
    held, mixed = None, None
    for batch in itertools.chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        rows = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks() if held or batch else None
        if rows is None:
            return
        # The first row was dealt with before; the last one waits for its successor.
        done, stop = (1 if held is not None and held.num_rows == 2 else 0), rows.num_rows - (batch is not None)
        name, whole = rows.column("name").to_numpy(), rows.column("whole").to_numpy()
        same_name = name[1:] == name[:-1]
        same = np.concatenate([[False], same_name & (whole[1:] == whole[:-1]), [False]])
        covered = np.arange(done, stop)[(same[:-1] | same[1:])[done:stop]]
        other = np.flatnonzero(same_name & (whole[1:] != whole[:-1])) + 1
        other = other[(other >= done) & (other < stop)]
        first = other[np.unique(name[other], return_index=True)[1]]
        first = first[name[first] != mixed] if mixed is not None else first
        for places, is_open in ((covered, False), (np.union1d(other, first - 1), True)):
            taken = rows.take(pa.array(places)).combine_chunks()
            yield from taken.drop_columns(["whole"]).append_column(
                "open", pa.array(np.full(len(places), is_open))).to_batches()
        if len(other):
            mixed = name[other[-1]]
        held = rows.slice(max(0, rows.num_rows - 2)).combine_chunks().to_batches()[0]


def repeated_spans(docs: DataFrame, length: int = 200, block_rows: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text, spans array<struct<start,end>>``.

    ``spans`` are the longest runs of UTF-8 bytes that are covered by strings of
    ``length`` bytes which also start elsewhere, in the same or another text.
    They are in order and don't touch. Null texts come back empty; texts
    shorter than ``length`` have no spans. Rows that repeat a text, with the
    same id or not, repeat each other. Stretches around an anchor are compared in
    one task if there are at most ``block_rows``.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("tag", F.xxhash64("text", "doc_id"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def find(batches):
        for batch in batches:
            for first, offsets, data in slices(batch.column("text")):
                at, names, low, high = anchors(data, offsets, length)
                row = np.searchsorted(offsets, at, "right") - 1
                whole = mix(Sums(data).between(low, high + length) + (at - low).view(np.uint64))
                yield pa.record_batch([pa.array(names.view(np.int64)), pa.array(whole.view(np.int64)),
                                       batch.column("doc_id").take(pa.array(row + first)),
                                       batch.column("tag").take(pa.array(row + first)), pa.array(at - offsets[row]),
                                       pa.array(low - at), pa.array(high - at)],
                                      names=["name", "whole", "doc_id", "tag", "at", "low", "high"])

    place = f"doc_id {id_type}, tag long, at long, low long, high long"
    found = texts.mapInArrow(find, f"name long, whole long, {place}")
    ranked = settle(found.repartition("name").sortWithinPartitions("name", "whole")
                         .mapInArrow(settle_whole_stretches, f"name long, {place}, open boolean"))
    undecided = ranked.where("open").select(F.col("name").alias("meet"), "doc_id", "tag", "at", "low", "high")
    common = settle(undecided.groupBy("meet").count().where(F.col("count") > block_rows).select("meet"))

    same_text = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag"))

    def cut_out(batches):
        names = ["name", "doc_id", "tag", "at", "low", "high", "stretch"]
        for batch in batches:
            kinds = [pa.int64(), batch.column("doc_id").type, *[pa.int64()] * 4, pa.binary()]
            columns = tuple([] for _ in names)
            for doc, tag, text, places in zip(*(batch.column(c) for c in ("doc_id", "tag", "text", "places"))):
                raw, doc, tag = text.as_py().encode(), doc.as_py(), tag.as_py()
                for meet, at, low, high in (place.values() for place in places.as_py()):
                    for column, value in zip(columns, (meet, doc, tag, at, low, high, raw[at + low:at + high + length])):
                        column.append(value)
                if len(columns[0]) >= 5_000:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)
                    columns = tuple([] for _ in names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    def stretches(rows):
        places = (rows.groupBy(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"))
                      .agg(F.collect_set(F.struct("meet", "at", "low", "high")).alias("places")))
        return (texts.join(places, same_text).select("doc_id", "tag", "text", "places")
                     .mapInArrow(cut_out, f"name long, {place}, stretch binary"))

    def double(batches):
        # Each row stands for some 170 positions, so few rows are taken at once.
        for group in (part for table in whole_groups(batches, "name") for part in split_at_groups(table, "name", 1_000)):
            offsets, data = binary_slices(group.column("stretch").combine_chunks())
            low = group.column("low").to_numpy()
            begin = group.column("at").to_numpy() + low
            starts = np.sort(repeated_starts(data, offsets, -low, group.column("name").to_numpy(), length))
            row = np.searchsorted(offsets, starts, "right") - 1
            fresh = np.ones(len(starts), bool)
            fresh[1:] = (row[1:] != row[:-1]) | (np.diff(starts) > length)
            first = np.flatnonzero(fresh)
            last = np.append(first[1:], len(starts)) - 1 if len(first) else first
            row = row[first]
            shift = begin[row] - offsets[row]
            yield pa.record_batch([group.column("doc_id").combine_chunks().take(pa.array(row)),
                                   group.column("tag").combine_chunks().take(pa.array(row)),
                                   pa.array(starts[first] + shift), pa.array(starts[last] + shift + length)],
                                  names=["doc_id", "tag", "start", "end"])

    covered = (stretches(undecided.join(common, "meet", "left_anti"))
               .repartition("name").sortWithinPartitions("name")
               .mapInArrow(double, f"doc_id {id_type}, tag long, start long, end long"))
    span = ["doc_id", "tag", (F.col("at") + F.col("low")).alias("start"), (F.col("at") + F.col("high") + length).alias("end")]
    if not common.isEmpty():
        ranges = stretches(undecided.join(common, "meet", "left_semi"))
        steps = [1]
        while steps[0] * RANGE_PARTS < length - ANCHOR_BYTES:
            steps.insert(0, steps[0] * RANGE_PARTS)
        for step in steps:
            ranges = (ranges.mapInArrow(functools.partial(cut_ranges, step=step, length=length),
                                        f"name long, whole long, {place}, stretch binary")
                            .repartition("name").sortWithinPartitions("name", "whole")
                            .mapInArrow(settle_whole_stretches, f"name long, {place}, stretch binary, open boolean"))
            covered = covered.unionByName(ranges.where("not open").select(*span))
            ranges = ranges.where("open")
    covered = covered.unionByName(ranked.where("not open").select(*span))
    pieces = (covered.groupBy(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"))
                     .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("pieces")))
    joined = texts.join(pieces, same_text, "left").select("doc_id", "text", "pieces")
    return joined.select("doc_id", "text", joined_pieces("pieces", F.octet_length("text")).alias("spans"))


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))
def joined_pieces(column: pd.Series, sizes: pd.Series) -> pd.Series:
    """Sorted pieces with those that overlap or touch made one, cut at the text's size."""
    out = []
    for pieces, size in zip(column, sizes):
        spans: list[dict] = []
        for piece in pieces if pieces is not None else ():
            if spans and piece["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], piece["end"])
            else:
                spans.append({"start": piece["start"], "end": piece["end"]})
        if spans:
            spans[-1]["end"] = min(spans[-1]["end"], size)
        out.append(spans)
    return pd.Series(out)


@F.pandas_udf(T.StringType())
def kept_sha256(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """SHA-256 of each text's UTF-8 bytes outside its spans."""
    out = []
    for text, cuts in zip(texts, spans):
        raw, at, digest = text.encode(), 0, hashlib.sha256()
        for cut in cuts:
            digest.update(raw[at:cut["start"]])
            at = cut["end"]
        digest.update(raw[at:])
        out.append(digest.hexdigest())
    return pd.Series(out)
