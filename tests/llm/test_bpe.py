"""Texts encoded in pieces against the tokenizer run over the whole text."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import bpe

# Text made up to hold what splits words: short forms, white space, special tokens and halves of them, letters of several bytes.
PARTS = ["the ", "house", "'re", "'", "'s", " ", "  ", "\n", "\t \n", "<|endoftext|>", "<|endof", "text|>", "!!!", "...", " 12",
         "3456789", "é", "日本語", "👍🏽", "aaaa", "AbC", "r", "e", "'ll", "|", "<", "　", "\r\n"]


@pytest.fixture(scope="module")
def definition():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_definition()


def test_joined_pieces_equal_the_whole(definition):
    vocabulary, rnd = bpe.vocabulary(definition), random.Random(5)
    for trial in range(1500):
        pool = rnd.sample(PARTS, rnd.randint(1, 4)) if trial % 2 else PARTS
        text = "".join(rnd.choice(pool) for _ in range(rnd.randint(1, 400)))
        size = rnd.randint(len(text) // 30 + 1, len(text) + 1)
        pieces = [vocabulary.encode_piece(text[at:at + size]) for at in range(0, len(text), size)]
        got = vocabulary.join_all(pieces) & ~bpe.STARTS_WORD
        whole = vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
        assert got.tolist() == whole == vocabulary.fast.encode(text, allowed_special="all"), (text, size)


def test_documents_survive_the_round_trip(spark, definition):
    rnd = random.Random(6)
    texts = ["".join(rnd.choice(PARTS) for _ in range(n)) for n in (3, 40, 2000)]
    rows = [(i, text) for i, text in enumerate([None, "", *texts, "x" * 5000, "word " * 900])]
    rows += [rows[4], rows[4], (None, texts[2]), (None, None)]
    docs = spark.createDataFrame([(*row, 1, b"k", 0) for row in rows], "doc_id long, text string, tokens int, key binary, piece int")
    encoded = bpe.encode_texts(docs, definition, piece_chars=300)
    got = Counter((r.doc_id, tuple(np.frombuffer(r.tokens, "<u4").tolist()), r.text) for r in bpe.decode_tokens(encoded, definition).collect())
    whole = bpe.vocabulary(definition).tokenizer
    assert got == Counter((doc, tuple(whole.encode(text or "", add_special_tokens=False).ids), text or "") for doc, text in rows)
    assert bpe.decode_tokens(bpe.encode_texts(docs.limit(0), definition), definition).collect() == []
