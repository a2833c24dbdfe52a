"""Vectorised hashing of words and substrings over whole Arrow text columns.

A column's texts lie one after the other in one byte buffer. A running sum of
``code(byte) * P^i`` modulo 2^64 gives the hash of any substring from two of
its values, so words, shingles and windows of all texts are hashed at once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
SLICE_BYTES = 2 << 20

#: A random 64-bit code for each byte value.
CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same with A-Z counted as a-z.
FOLDED = CODES.copy()
FOLDED[65:91] = CODES[97:123]

BYTES = np.arange(256)
#: Bytes of words: digits, letters and all bytes of non-ASCII characters.
IN_WORD = (BYTES >= 128) | ((BYTES >= 48) & (BYTES < 58)) | ((BYTES >= 65) & (BYTES < 91)) | ((BYTES >= 97) & (BYTES < 123))


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (MULTIPLIER, INVERSE):
        p = np.full(n + 1, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first row, offsets, bytes`` for runs of rows of about ``most_bytes``; a null text has no bytes.

    A longer text is a slice of its own and is never cut.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


class Sums:
    """Running sums of one slice, from which any substring's hash follows."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = CODES):
        size = 1 << max(21, int(len(data)).bit_length())
        powers, self.back = _powers(size)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[:len(data)], out=self.total[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to each end."""
        return mix((self.total[end] - self.total[start]) * self.back[start])

    def every(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from every position that has as many after it."""
        n = len(self.total) - length
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self.total[length:] - self.total[:n]) * self.back[:n])


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: the longest runs of ``in_word`` bytes inside one text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    first = inside[1:] & ~inside[:-1]
    last = ~inside[1:] & inside[:-1]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    edge = edge[inside[edge] & inside[edge + 1]]  # a word that touches the next text's first one
    first[edge] = last[edge] = True
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    return start, end, np.searchsorted(offsets, start, "right") - 1
