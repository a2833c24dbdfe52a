"""SimHash near-duplicates found with Golay-code fuzzy hashing.

A fingerprint's bit is 1 if more than half of the text's shingle hashes have
it set, so near copies differ in few bits. To find fingerprints that differ in
at most two, the 64 bits are cut into segments of 23, 23 and 18. Two errors
leave one segment untouched, and any other segment has at most two errors. The
perfect binary Golay code maps each 23-bit word to the nearest of 4096
codewords; decoding a segment and all its one-bit neighbours gives one or six
indices, and two segments with up to two differing bits always share one. An
untouched segment with a neighbour's index is therefore a join key that no
linked pair misses. (Berkovich and El-Qawasmeh, "Reversing the error-correction
scheme for a fault-tolerant indexing", 2000.)
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.documents import meet_in_blocks, settle, whole_groups
from tidemark.operators.components import component_labels

GOLAY_POLYNOMIAL = 0b110001110101
SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint of a text's word shingles, as a signed number; 0 if there are no words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate([[0], ends[:n - 1] + 1]).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends[-n:].tolist())])
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 18):
        bits = np.unpackbits(np.frombuffer(hashes[at:at + (1 << 18)], np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY_POLYNOMIAL << (bit - 11)
    return word


@functools.lru_cache(maxsize=1)
def _decoder() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and high 11 bits, and the error pattern of each remainder."""
    low = np.array([_remainder(w) for w in range(1 << 12)])
    high = np.array([_remainder(w << 12) for w in range(1 << 11)])
    errors = np.zeros(1 << 11, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            errors[_remainder(pattern)] = pattern
    return low, high, errors


def golay_index(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to each 23-bit word."""
    low, high, errors = _decoder()
    return (words ^ errors[low[words & 0xFFF] ^ high[words >> 12]]) >> 11


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``row, key``: keys of each fingerprint; two that differ in at most 2 bits share a key."""
    p = prints.view(np.uint64)
    parts = [(p >> np.uint64(41)).astype(np.int64), (p >> np.uint64(18) & np.uint64(0x7FFFFF)).astype(np.int64),
             (p & np.uint64(0x3FFFF)).astype(np.int64)]
    flips = np.array([0, *(1 << b for b in range(23))])
    near = [np.sort(golay_index(x[:, None] ^ flips), axis=1) for x in parts[:2]]
    rows, keys = [], []
    for untouched, other in ((0, 1), (1, 0), (2, 0)):
        fresh = np.ones(near[other].shape, bool)
        fresh[:, 1:] = near[other][:, 1:] != near[other][:, :-1]
        row, at = np.nonzero(fresh)
        rows.append(row)
        keys.append(untouched << 36 | parts[untouched][row] << 12 | near[other][row, at])
    return np.concatenate(rows), np.concatenate(keys)


def link_groups(groups: np.ndarray, prints: np.ndarray, most_bits: int) -> np.ndarray:
    """For each row the least row of its cluster; rows of one group within ``most_bits`` are linked.

    ``groups`` is sorted. Memory stays in proportion to the rows: pairs are
    compared by their distance in the group and joined at once.
    """
    root = np.arange(len(groups))
    at, apart = np.arange(len(groups) - 1), 1
    while True:
        at = at[at < len(groups) - apart]
        at = at[groups[at] == groups[at + apart]]
        if not len(at):
            return root
        near = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= most_bits]
        a, b = near, near + apart
        while len(a):
            ra, rb = root[a], root[b]
            open_ = ra != rb
            a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while len(a) and not np.array_equal(nxt := root[root], root):
                root = nxt
        apart += 1


def near_duplicates(docs: DataFrame, shingle_words: int = 3, most_bits: int = 2, block_rows: int = 4096,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``most_bits`` (up to 2) bits
    are linked, and ``component_id`` is the least id reachable over links. A-Z
    are lower-cased; words are split at ASCII white space. Texts with fewer
    words than a shingle are one shingle. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Repeated rows are linked to
    each other. A null id gets the component of its fingerprint.
    """
    if not 0 <= most_bits <= 2:
        raise ValueError("a segment's Golay keys cover at most 2 differing bits")

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    prints = settle(docs.select(F.col(id_col).alias("doc_id"), fingerprint(text_col).alias("print")))
    # Equal fingerprints are one node, named by its least document.
    nodes = settle(prints.groupBy("print").agg(F.min("doc_id").alias("node")))

    def keyed(batches):
        for batch in batches:
            row, key = fuzzy_keys(batch.column("print").to_numpy())
            yield pa.record_batch([pa.array(key), batch.column("print").take(row), batch.column("node").take(row)],
                                  names=["key", "print", "node"])

    node_type = nodes.schema["node"].dataType.simpleString()
    keys = nodes.where("node is not null").mapInArrow(keyed, f"key long, print long, node {node_type}")

    def linked(batches):
        for group in whole_groups(batches, "meet"):
            bits = group.column("print").to_numpy().view(np.uint64)
            root = link_groups(group.column("meet").to_numpy(), bits, most_bits)
            tied = np.flatnonzero(root != np.arange(len(root)))
            node = group.column("node").combine_chunks()
            yield pa.record_batch([node.take(pa.array(tied)), node.take(pa.array(root[tied]))], names=["u", "v"])

    met = meet_in_blocks(keys, "key", "print", block_rows).select("meet", "print", "node")
    links = (met.repartition("meet").sortWithinPartitions("meet")
                .mapInArrow(linked, f"u {node_type}, v {node_type}"))
    found = component_labels(links).withColumnRenamed("node", "_node")
    named = (nodes.join(found, F.col("node") == F.col("_node"), "left")
                  .select(F.col("print").alias("_print"), F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, F.col("print") == F.col("_print"))
                  .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
