"""Byte-pair encoding and decoding of whole texts, long ones encoded in parallel.

A tokenizer reads a text from its start, so one long text keeps one task busy.
Here long texts are cut into pieces anywhere, even inside a word, and Spark
deals the pieces out. Neighbouring pieces are then joined, two by two up to the
whole text. Only tokens near a join can be wrong: a window of tokens around it
is encoded again and grows until it agrees with the tokens on both of its
sides.

Why that is exact: byte-pair merges leave a row of tokens alone if and only if
they leave each pair of neighbours alone. Pairs left and right of the window
come from the pieces, pairs inside from the window, and where the two agree
they share a token. The borders of words, inside of which merges happen, depend
on the text after a border and, once two encodings agree on it, not on the text
before. This holds for vocabularies that split texts into runs of letters,
digits, other characters and white space, with English short forms
(``'s``, ``'re``) apart.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.token_counts import SPLIT

#: Texts that a task holds at a time beside their tokens.
HELD_ROWS = 256
#: Set on the first token of each word, in pieces that are still to be joined.
STARTS_WORD = np.uint32(1 << 31)
#: Tokens in a row that must be equal for two encodings to agree: more than a short form or a character can have.
AGREEING = 5


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level tokenizer with the bytes of each of its tokens.

    ``fast`` is the same vocabulary as ranks. It gives the same ids in about a
    third of the time, but does not tell where words start.
    """

    def __init__(self, definition: str):
        self.definition, parsed, letters = definition, json.loads(definition), _byte_letters()
        vocab, added = parsed["model"]["vocab"], {token["id"]: token["content"] for token in parsed["added_tokens"]}
        merged = [vocab["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in parsed["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of merged tokens must rise in the order of their merges")
        ranks = {bytes(letters[letter] for letter in token): number for token, number in vocab.items()}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={content: number for number, content in added.items()})
        known = {number: token for token, number in ranks.items()} | {number: content.encode() for number, content in added.items()}
        self.bytes = [known.get(number, b"") for number in range(max(known) + 1)]
        self.sizes = np.array([len(b) for b in self.bytes])
        #: So near to its end, a text's words may differ from those of a longer text.
        self.margin = 4 + max([0, *(len(content.encode()) for content in added.values())])

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer itself, built where pieces are encoded or joined."""
        found = Tokenizer.from_str(self.definition)
        found.no_truncation()
        found.no_padding()
        return found

    def encode_piece(self, text: str) -> np.ndarray:
        """Token ids of ``text``, the first of each word marked."""
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        words = np.array([-1 if word is None else word for word in encoded.word_ids], np.int64)
        starts = np.diff(words, prepend=-2) != 0
        return np.array(encoded.ids, np.uint32) | np.where(starts, STARTS_WORD, np.uint32(0))

    def starts(self, tokens: np.ndarray, begin: int) -> np.ndarray:
        """Where each token starts, and the last one ends, in bytes from ``begin`` on."""
        return begin + np.r_[0, np.cumsum(self.sizes[tokens & ~STARTS_WORD])]

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of two texts in one, from the encodings of each."""
        reach = 32
        while True:
            a, b = left[-reach:], right[:reach]
            size = int(self.sizes[a & ~STARTS_WORD].sum())
            window = b"".join(self.bytes[t] for t in np.r_[a, b] & ~STARTS_WORD)
            # Tokens can end inside a character: the window begins and ends with whole ones.
            begin = next((i for i in range(min(4, len(window))) if window[i] & 0xC0 != 0x80), 0)
            text = window[begin:].decode(errors="ignore")
            new = self.encode_piece(text)
            at, end = self.starts(new, begin - size), begin - size + len(text.encode())
            i, j, k, l = 0, 0, len(new), len(b)
            if len(a) < len(left):
                i, j = _agreement(self.starts(a, -size), a, at, new, -np.inf, -self.margin)
            if len(b) < len(right):
                l, k = _agreement(self.starts(b, 0), b, at, new, 0, end - self.margin)
            if None not in (i, l) and j <= k:
                return np.r_[left[:len(left) - len(a) + i], new[j:k], right[l:]]
            reach *= 2

    def join_all(self, pieces: list[np.ndarray]) -> np.ndarray:
        """The encoding of a text from those of its pieces, joined two by two."""
        while len(pieces) > 1:
            pairs = [self.join(*pieces[i:i + 2]) for i in range(0, len(pieces) - 1, 2)]
            pieces = pairs + pieces[len(pairs) * 2:]
        return pieces[0]


def _agreement(x_at: np.ndarray, x: np.ndarray, y_at: np.ndarray, y: np.ndarray, least: float, most: float) -> tuple:
    """Where ``x`` and ``y`` have the same tokens at the same places between two offsets: an index into each, or None twice."""
    common, i, j = np.intersect1d(x_at[:-1], y_at[:-1], return_indices=True)
    same = (x[i] == y[j]) & (common >= least) & (x_at[i + 1] <= most)
    found = np.flatnonzero(np.convolve(same, np.ones(AGREEING), "valid") == AGREEING) if len(same) >= AGREEING else []
    # After an equal token both go on at the same place, so equal entries in a row are neighbours in both.
    return (i[found[0]], j[found[0]]) if len(found) else (None, None)


def read_definition(path: str | None = None) -> str:
    """A tokenizer's JSON; by default that of byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    """The tokenizer of a definition, built once per Python worker, which uses one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Vocabulary(definition)


def _as_binary(tokens: Iterable) -> pa.Array:
    return pa.array([np.asarray(t, "<u4").tobytes() for t in tokens], pa.binary())


def _per_batch(work: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, HELD_ROWS):
                yield from work(batch.slice(at, HELD_ROWS))
    return run


def encode_texts(docs: DataFrame, definition: str, piece_chars: int = 1 << 15) -> DataFrame:
    """``doc_id, tokens`` for each row of ``docs`` (doc_id, text): token ids as little-endian unsigned 32-bit integers.

    ``definition``: a byte-level tokenizer as JSON. Ids are those that the
    tokenizer gives for the whole text, without tokens added at its ends; names
    of special tokens in a text become those tokens. Texts of more than
    ``piece_chars`` characters are encoded in pieces. A null text is empty and
    has no tokens. Repeated rows come back as often as they went in.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known = vocabulary(sent.value).fast
        tokens = (known.encode_to_numpy(text, allowed_special="all", disallowed_special=()) for text in batch.column("text").to_pylist())
        yield pa.record_batch([batch.column("doc_id"), _as_binary(tokens)], names=["doc_id", "tokens"])

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for i, text in enumerate(batch.column("text").to_pylist()):
            pieces, key = range(0, len(text), piece_chars), hashlib.sha256(text.encode()).digest()
            for first in range(0, len(pieces), 64):
                some = pieces[first:first + 64]
                yield pa.record_batch([pa.array([batch.column("doc_id")[i].as_py()] * len(some), batch.schema.field("doc_id").type),
                                       pa.array([key] * len(some), pa.binary()), pa.array(range(first, first + len(some)), pa.int32()),
                                       pa.array([text[at:at + piece_chars] for at in some], pa.string())],
                                      names=["doc_id", "key", "piece", "text"])

    def encode_pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = _as_binary(vocabulary(sent.value).encode_piece(text) for text in batch.column("text").to_pylist())
        yield batch.drop_columns("text").append_column("tokens", tokens)

    def join(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for i in range(batch.num_rows):
            pieces = [np.frombuffer(p["tokens"], np.uint32) for p in batch.column("pieces")[i].as_py()]
            whole = vocabulary(sent.value).join_all(pieces) & ~STARTS_WORD
            yield pa.record_batch([batch.column("doc_id").slice(i, 1), batch.column("copies").slice(i, 1), _as_binary([whole])],
                                  names=["doc_id", "copies", "tokens"])

    long = F.length("text") > piece_chars
    short = docs.where(~long).mapInArrow(_per_batch(encode), f"doc_id {kind}, tokens binary")
    # Rows that repeat a document are encoded once.
    pieces = (docs.where(long).mapInArrow(_per_batch(cut), f"doc_id {kind}, key binary, piece int, text string")
                  .groupBy("doc_id", "key", "piece").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
                  .select("doc_id", "key", "piece", "copies", "text")
                  .mapInArrow(_per_batch(encode_pieces), f"doc_id {kind}, key binary, piece int, copies long, tokens binary"))
    whole = (pieces.groupBy("doc_id", "key").agg(F.first("copies").alias("copies"),
                                                 F.sort_array(F.collect_list(F.struct("piece", "tokens"))).alias("pieces"))
                   .select("doc_id", "copies", "pieces")
                   .mapInArrow(_per_batch(join), f"doc_id {kind}, copies long, tokens binary"))
    repeated = whole.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return short.unionByName(repeated.select("doc_id", "tokens"))


def decode_tokens(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (doc_id, tokens) with the ``text`` that its tokens stand for, special tokens by their names."""
    sent = encoded.sparkSession.sparkContext.broadcast(definition)
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known = vocabulary(sent.value).fast
        texts = [known.decode(np.frombuffer(tokens, "<u4").tolist()) for tokens in batch.column("tokens").to_pylist()]
        yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "tokens").mapInArrow(_per_batch(decode), f"doc_id {kind}, tokens binary, text string")
