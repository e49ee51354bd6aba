"""Vectorised words and word hashes of Arrow string columns, for numpy code inside Spark tasks.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Nothing here loops over rows or words in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True

#: Byte maps for :func:`word_table`.
SAME = np.arange(256, dtype=np.uint8)
LOWER_ASCII = SAME.copy()
LOWER_ASCII[65:91] += 32

_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit (splitmix64)."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


@dataclass
class WordTable:
    """The words of a batch of texts, row after row."""

    data: np.ndarray  #: the mapped bytes of all texts, each followed by a line feed
    start: np.ndarray  #: first byte of each word in ``data``
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: row r has the words first[r] up to first[r + 1]
    hashes: np.ndarray  #: one 64-bit hash per word
    row_start: np.ndarray  #: first byte of each row in ``data``

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), self.counts)


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, a line feed after each row, and the row borders; null counts as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large = pa.large_string()
    joined = pc.binary_join_element_wise(texts.cast(large).fill_null(""), pa.scalar("", large), pa.scalar("\n", large))
    _, offsets, data = joined.buffers()
    borders = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
    return np.frombuffer(data, np.uint8)[borders[0] : borders[-1]], borders - borders[0]


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each run, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded.data, 0, (1,))
    length = end - start
    hashes = mixed(length.astype(np.uint64))
    left, at, todo = length, start, slice(None)
    while len(left):
        hashes[todo] = mixed(hashes[todo] * np.uint64(0x2545F4914F6CDD1D) ^ (eight[at] & _LOW_BYTES[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        todo = more if isinstance(todo, slice) else todo[more]
        left, at = left[more] - 8, at[more] + 8
    return hashes


def word_table(texts: pa.Array, byte_map: np.ndarray = SAME, separator: np.ndarray = SPACES) -> WordTable:
    """Split every text into words and hash each word; ``separator`` marks the bytes between words."""
    data, borders = string_bytes(texts)
    data = data if byte_map is SAME else byte_map[data]
    inside = np.zeros(len(data) + 1, np.int8)
    np.logical_not(separator[data], out=inside[1:].view(bool))
    change = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = change[::2], change[1::2]
    return WordTable(data, start, end, np.searchsorted(start, borders), hash_runs(data, start, end), borders[:-1])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for every run of ``width`` values (runs cross rows; the caller drops those)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factors = mixed(np.arange(width, dtype=np.uint64) + np.uint64(7 << 40)) | np.uint64(1)
    total = hashes[:n] * factors[0]
    for k in range(1, width):
        total += hashes[k : k + n] * factors[k]
    return mixed(total)
