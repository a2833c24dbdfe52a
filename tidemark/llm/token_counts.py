"""Token counts from flat token files by a scan for end-of-document identifiers.

Training data is often kept as flat files of token ids, documents one after
the other, each ended by a separator id, with no index. Here such a file is a
run of fixed-size blocks that ignore document ends. Each block is searched for
separators at once; a prefix scan over the blocks of a file then carries the
number of documents before each block and the length of the document that its
first separator ends.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.documents import settle

#: How the byte-pair vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_SCHEMA = "file long, block long, tokens binary, doc_ids array<long>"


def read_ranks(path: str) -> bytes:
    """A vocabulary file in rank format: base64 token and rank on each line."""
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, built once per Python worker."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def token_blocks(docs: DataFrame, ranks: bytes, separator: int, block_tokens: int = 1 << 16,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` as flat token files of uint16 ids, one per task, cut into blocks.

    ``doc_ids`` lists the documents handed in with a block, in file order; it
    says nothing about where they lie. A null text is an empty document.
    """
    if separator > 0xFFFF:
        raise ValueError("token files hold ids below 65536")
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(sent.value).encode_ordinary
        file, block, ids = TaskContext.get().partitionId(), 0, []
        held, size = [], 0

        def cut(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, size, block, ids
            flat = np.concatenate(held) if held else np.empty(0, np.uint16)
            for at in range(0, len(flat), block_tokens):
                part = flat[at:at + block_tokens]
                if len(part) < block_tokens and not last:
                    break
                yield pa.record_batch([pa.array([file]), pa.array([block]), pa.array([part.tobytes()], pa.binary()),
                                       pa.array([ids], pa.list_(pa.int64()))], names=["file", "block", "tokens", "doc_ids"])
                block, ids = block + 1, []
            held = [flat[len(flat) - len(flat) % block_tokens:]] if not last else []
            size = len(held[0]) if held else 0

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = np.array([*encode(text or ""), separator], np.uint16)
                held.append(tokens)
                ids.append(doc)
                size += len(tokens)
                if size >= block_tokens:
                    yield from cut(False)
        yield from cut(True)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(write, BLOCK_SCHEMA)


def documents_in_blocks(blocks: DataFrame, separator: int) -> DataFrame:
    """``file, place, n_tokens`` of every document in flat token files.

    ``blocks``: file, block, tokens (uint16 ids). ``place`` counts documents of
    a file from 0. Separators don't count as tokens. Tokens after the last
    separator of a file belong to no finished document and are left out. Blocks
    may be empty, and a document may span any number of them.
    """
    def search(batches):
        for batch in batches:
            ends = [np.flatnonzero(np.frombuffer(t.as_buffer(), np.uint16) == separator) if t.is_valid else np.empty(0, int)
                    for t in batch.column("tokens")]
            sizes = [len(t.as_buffer()) // 2 if t.is_valid else 0 for t in batch.column("tokens")]
            yield pa.record_batch([batch.column("file"), batch.column("block"), pa.array(sizes, pa.int64()),
                                   pa.array([e.tolist() for e in ends], pa.list_(pa.int64()))],
                                  names=["file", "block", "size", "ends"])

    found = blocks.select("file", "block", "tokens").mapInArrow(search, "file long, block long, size long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Ends become positions in the file; the last end before a block is where its first document starts.
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    placed = (found.withColumn("start", start)
                   .withColumn("last", F.when(F.size("ends") > 0, F.col("start") + F.element_at("ends", -1)))
                   .withColumn("place", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
                   .withColumn("open", F.coalesce(F.max("last").over(before), F.lit(-1))))
    return (placed.select("file", "place", "start", "open", "ends", F.posexplode("ends").alias("i", "end"))
                  .select("file", (F.col("place") + F.col("i")).alias("place"),
                          (F.col("start") + F.col("end") - 1 - F.when(F.col("i") == 0, F.col("open")).otherwise(
                              F.col("start") + F.get("ends", F.col("i") - 1))).alias("n_tokens")))


def count_tokens(docs: DataFrame, ranks_path: str | None = None, separator: int = 50256,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` of every document, read off its flat token files.

    ``ranks_path``: the tokenizer's rank file; by default byte_bpe_50k.tiktoken
    in the folder that TOKENIZER_DIR names. ``separator`` must be an id that the
    tokenizer never gives. Null and empty texts have 0 tokens. Repeated rows are
    counted one by one.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # The files are kept: a task that ran twice might deal documents out in another order.
    blocks = settle(token_blocks(docs, ranks, separator, id_col=id_col, text_col=text_col))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    order = (blocks.select("file", "block", "doc_ids")
                   .withColumn("first", F.coalesce(F.sum(F.size("doc_ids")).over(before), F.lit(0)))
                   .select("file", "first", F.posexplode("doc_ids").alias("i", "doc_id"))
                   .select("file", (F.col("first") + F.col("i")).alias("place"), "doc_id"))
    return order.join(documents_in_blocks(blocks, separator), ["file", "place"]).select("doc_id", "n_tokens")
