"""Encode a column of texts by encoding each distinct word once.

Byte-level BPE first splits a text so that no token spans a border between a non-space and a
following space, nor one between a letter and a full stop or comma. A text is therefore the
concatenation of its chunks (a run of white space with the word after it, or what follows from
such a stop on), and equal chunks always have equal ids. A batch has far fewer
distinct chunks than chunks, so the encoder only sees the distinct ones; the ids of whole
texts are then put together with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chargeflow.llm.words import SPACES, hash_runs, string_bytes

#: White space beyond ASCII's six characters. It may stand inside a run of white space, so
#: texts that have any are encoded whole.
_OTHER_SPACES = "[\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"

_LETTERS, _STOPS = np.zeros(256, bool), np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_STOPS[[44, 46]] = True

SLICE_BYTES = 4 << 20
#: Chunks that are encoded side by side in one string.
JOINED = 1000


def row_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` of text each (a longer text is a range of its own)."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // most_bytes
    borders = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(sizes)]])
    yield from ((int(a), int(b)) for a, b in zip(borders[:-1], borders[1:]) if b > a)


def ragged_gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[starts[0]:starts[0]+lengths[0]], values[starts[1]:...], ... in one array."""
    total = int(lengths.sum())
    if not total:
        return values[:0]
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return values[shift + np.arange(total)]


class ChunkEncoder:
    """Ids of whole texts from ``encode``, a function from a list of strings to their ids.

    Keeps the ids of up to ``most_cached`` distinct chunks (some 50 bytes each) between calls. A library that takes
    long per string is called less often if ``id_bytes`` tells how many bytes each id stands
    for: new chunks are then encoded side by side in longer strings.
    """

    def __init__(self, encode: Callable[[list[str]], list], most_cached: int = 1_500_000, id_bytes: np.ndarray | None = None) -> None:
        self.encode, self.most_cached, self.id_bytes = encode, most_cached, id_bytes
        self._forget()

    def _forget(self) -> None:
        """``keys`` has the hashes of the known chunks in order, ``start`` and ``length`` where their ``ids`` are."""
        self.keys, self.start, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _encode_each(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks, and how many each has."""
        encoded = self.encode([c.decode("utf-8") for c in chunks])
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, lengths.sum()), lengths

    def _encode_side_by_side(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_each``, for chunks that begin with a space and end with something else."""
        flat, _ = self._encode_each([b"".join(chunks[i : i + JOINED]) for i in range(0, len(chunks), JOINED)])
        id_ends = np.cumsum(self.id_bytes[flat])
        chunk_ends = np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks)))
        last = np.searchsorted(id_ends, chunk_ends)
        if not np.array_equal(id_ends[np.minimum(last, len(id_ends) - 1)], chunk_ends):
            return self._encode_each(chunks)  # some id stands for other bytes than it should
        return flat, np.diff(last + 1, prepend=0)

    def _learn(self, keys: np.ndarray, chunks: list[bytes]) -> None:
        if self.id_bytes is None:
            flat, lengths = self._encode_each(chunks)
        else:
            joins = np.fromiter((c[:1].isspace() and not c[-1:].isspace() for c in chunks), bool, len(chunks))
            joined, others = ([chunks[i] for i in np.flatnonzero(x).tolist()] for x in (joins, ~joins))
            parts = [self._encode_side_by_side(joined)] * bool(joined) + [self._encode_each(others)]
            flat, lengths = (np.concatenate(x) for x in zip(*parts))
            keys = np.concatenate([keys[joins], keys[~joins]])
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(flat)] = flat
        all_keys = np.concatenate([self.keys, keys])
        order = np.argsort(all_keys, kind="stable")
        self.keys = all_keys[order]
        self.start = np.concatenate([self.start, self.used + np.cumsum(lengths) - lengths])[order]
        self.length = np.concatenate([self.length, lengths])[order]
        self.used += len(flat)

    def _unknown(self, keys: np.ndarray) -> np.ndarray:
        """Positions of the keys that are not known."""
        if not len(self.keys):
            return np.arange(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.flatnonzero(self.keys[at] != keys)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each row has; null counts as empty."""
        texts = texts.fill_null("")
        odd = np.flatnonzero(pc.match_substring_regex(texts, _OTHER_SPACES).to_numpy(zero_copy_only=False))
        whole = self.encode(texts.take(pa.array(odd)).to_pylist()) if len(odd) else []
        if len(odd):
            plain = np.ones(len(texts), bool)
            plain[odd] = False
            texts = pc.if_else(pa.array(plain), texts, "")
        ids, counts = self._by_chunks(texts)
        if len(odd):
            rows = np.split(ids, np.cumsum(counts)[:-1])
            for r, own in zip(odd, whole):
                rows[r], counts[r] = np.asarray(own, np.uint32), len(own)
            ids = np.concatenate(rows)
        return ids, counts

    def _by_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, borders = string_bytes(texts)
        space = SPACES[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = (space[1:] & ~space[:-1]) | (_STOPS[data[1:]] & _LETTERS[data[:-1]])
        begins[borders[1:] - 1] = False  # the line feed that closes a row is no text
        begins[borders[:-1]] = True
        start = np.flatnonzero(begins[:-1])
        end = np.append(start[1:], len(data))
        first = np.searchsorted(start, borders)
        end[first[1:] - 1] -= 1
        keys = hash_runs(data, start, end)
        distinct, one, which = np.unique(keys, return_index=True, return_inverse=True)
        new = self._unknown(distinct)
        if len(self.keys) + len(new) > self.most_cached:
            self._forget()
            new = np.arange(len(distinct))
        if len(new):
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b] for a, b in zip(start[one[new]].tolist(), end[one[new]].tolist())])
        place = np.searchsorted(self.keys, distinct)[which]
        lengths = self.length[place]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        return ragged_gather(self.ids, self.start[place], lengths), np.diff(sums[first])
