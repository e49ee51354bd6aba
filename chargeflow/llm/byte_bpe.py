"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one last token in its BPE encoding. It is the one
token that ends the prefix and may stand after the last token of what is left before it.
Storing that token for each prefix gives the encoding of the whole piece by walking back,
lets a piece grow at its end without starting over, and confines an edit to the bytes near it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from chargeflow.llm.chunks import ChunkEncoder, ragged_gather, row_slices
from chargeflow.llm.texts import id_and_text
from chargeflow.llm.worker_memory import release_memory

#: How the texts of byte-level BPE vocabularies are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NEVER = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a line each, base64 of the bytes and the rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Tokens by rank, and which tokens may stand side by side in an encoding."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # The tokens that border a token's last (first) byte while it is merged, smallest first.
        self.right_edge: dict[int, list[int]] = {}
        self.left_edge: dict[int, list[int]] = {}
        self.pairs: dict[int, bool] = {}
        self._pieces: dict[str, list[int]] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) == 1:
                self.right_edge[rank] = self.left_edge[rank] = [rank]
            elif split := self._last_merge(token, rank):
                left, right = split
                self.right_edge[rank] = [*self.right_edge[right], rank]
                self.left_edge[rank] = [*self.left_edge[left], rank]
        #: Tokens that merging can reach; any other only stands for a piece equal to it.
        self.mergeable = {token: rank for token, rank in ranks.items() if rank in self.right_edge}

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The two tokens that merge into this one; None if merging never gets there."""
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut], _NEVER), self.ranks.get(token[cut:], _NEVER)
            if left in self.right_edge and right in self.left_edge and self._adjacent(left, right, rank):
                return left, right
        return None

    def _adjacent(self, left: int, right: int, until: int) -> bool:
        """Whether merging the bytes of both tokens leaves them side by side, up to rank ``until``.

        Merges run by rank, the leftmost first. The two tokens on either side of the border
        grow until a merge across the border would come first, or both are complete.
        """
        ends, begins = iter(self.right_edge[left]), iter(self.left_edge[right])
        own, other = next(ends), next(begins)
        next_own, next_other = next(ends, _NEVER), next(begins, _NEVER)
        rank_of, text = self.ranks.get, self.bytes
        while True:
            across = rank_of(text[own] + text[other], _NEVER)
            if across < until and across < next_own and across <= next_other:
                return False
            if next_own <= next_other:
                if next_own == _NEVER:
                    return True
                own, next_own = next_own, next(ends, _NEVER)
            else:
                other, next_other = next_other, next(begins, _NEVER)

    def may_follow(self, left: int, right: int) -> bool:
        """Whether both tokens can be neighbours in an encoding; ``pairs`` keeps the answer."""
        if len(self.pairs) > 400_000:
            self.pairs.clear()
        found = self.pairs[left << 32 | right] = self._adjacent(left, right, _NEVER)
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern. A piece that is a token is that token."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else PrefixEncoding(self, piece).ids()

    def encode(self, text: str) -> list[int]:
        found, known = [], self._pieces
        for piece in self.pattern.findall(text):
            ids = known.get(piece)
            if ids is None:
                if len(known) > 30_000:  # callers keep the ids of whole words themselves
                    known.clear()
                ids = known[piece] = self.encode_piece(piece.encode())
            found += ids
        return found


class PrefixEncoding:
    """The last token of every prefix of one piece of bytes."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b"") -> None:
        self.vocabulary, self.piece, self.last = vocabulary, b"", [-1]
        self.append(piece)

    def _work_out(self, end: int) -> None:
        """Store the last tokens of the prefixes from the stored ones up to ``end`` bytes."""
        v, piece, last = self.vocabulary, self.piece, self.last
        rank_of, pair, may_follow, longest = v.mergeable.get, v.pairs.get, v.may_follow, v.longest
        for stop in range(len(last), end + 1):
            for start in range(stop - longest if stop > longest else 0, stop):
                token = rank_of(piece[start:stop])
                if token is None:
                    continue
                if start:
                    fits = pair(last[start] << 32 | token)
                    if not (may_follow(last[start], token) if fits is None else fits):
                        continue
                last.append(token)
                break
            else:
                raise ValueError(f"the vocabulary lacks byte {piece[stop - 1]}")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored stays as it is."""
        self.piece += more
        self._work_out(len(self.piece))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of piece[start:end]; return how many prefixes were worked out anew.

        Behind the edit, once as many last tokens in a row as the longest token has bytes are
        what they were, all later ones are too.
        """
        old, self.piece = self.last, self.piece[:start] + new + self.piece[end:]
        shift = len(new) - (end - start)
        self.last = old[: start + 1]
        same = 0
        for at in range(start + 1, len(self.piece) + 1):
            self._work_out(at)
            same = same + 1 if at > start + len(new) and old[at - shift] == self.last[at] else 0
            if same >= self.vocabulary.longest:
                self.last += old[at - shift + 1 :]
                return at - start
        return len(self.piece) - start

    def ids(self) -> list[int]:
        found, end = [], len(self.piece)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.bytes[found[-1]])
        return found[::-1]


class Decoder:
    """Bytes of many id sequences at once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.length = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.length[rank] = len(token)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def __call__(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All bytes, and how many each sequence has."""
        lengths = self.length[ids]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        borders = np.concatenate([[0], np.cumsum(counts)])
        return ragged_gather(self.data, self.start[ids], lengths), np.diff(sums[borders])


def binary_column(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column whose rows are consecutive parts of ``data`` of so many bytes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


#: Text that is encoded at a time; the work takes some 30 times as much memory.
SLICE_BYTES = 1 << 20

_tools: dict[str, tuple[ChunkEncoder, Decoder]] = {}


def _tools_of(ranks: dict[bytes, int], key: str) -> tuple[ChunkEncoder, Decoder]:
    """Built once in each task."""
    if key not in _tools:
        vocabulary = Vocabulary(ranks)
        _tools[key] = ChunkEncoder(lambda texts: [vocabulary.encode(t) for t in texts], most_cached=600_000), Decoder(ranks)
    return _tools[key]


def _encoded(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], key: str) -> Iterator[pa.RecordBatch]:
    encoder, decoder = _tools_of(ranks, key)
    for batch in batches:
        for low, high in row_slices(batch["text"], SLICE_BYTES):
            ids, counts = encoder(batch["text"].slice(low, high - low))
            data, sizes = decoder(ids, counts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(low, high - low), pa.array(counts, pa.int64()), binary_column(ids.view(np.uint8), 4 * counts), binary_column(data, sizes)],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )
        pa.default_memory_pool().release_unused()


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Ids of every text, and the bytes that they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded`` (bytes), one row per row of ``docs``, whatever its other columns. A null or
    empty text has no ids. Repeated rows stay; a null ``doc_id`` stays null. ``rank_file`` is
    read where the job starts; its tokens (about 1 MB) travel with the tasks.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _encoded(batches, ranks.value, rank_file)
        # The worker lives on and may do other work next, which needs the memory.
        _tools.clear()
        release_memory()

    return id_and_text(docs).mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded binary")

