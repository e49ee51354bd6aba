"""Remove passages that an earlier document already has.

A passage is a window of ``width`` consecutive words. Hashing and comparing every window of a
corpus costs more than the corpus itself, so anchors come first: short windows at positions
whose remainder modulo seven is 0, 1 or 3. These remainders are a difference cover: for any
two positions there is one shift below seven that takes both to such a remainder. Two equal
windows of ``width`` words, wherever they start, therefore share an anchor of ``width - 6``
words at the same offset. Only windows with an anchor that occurs elsewhere are extended to
their full width and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.shelves import ANSWERS, KEYS, answer_keys, distinct_keys, received, send_keys, shelve
from chargeflow.llm.words import WordTable, window_hashes, word_table

PERIOD = 7
COVER = (0, 1, 3)
_NO_ID = np.iinfo(np.int64).max


class _Shelf:
    """One shelf's documents in ``doc_id`` order (null last), with their words and anchors."""

    def __init__(self, table: pa.Table, width: int) -> None:
        ids = table["doc_id"].fill_null(_NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.table, self.ids, self.width = table.take(pa.array(order)), ids[order], width
        self.words: WordTable = word_table(self.table["text"])
        self.row = self.words.rows()
        place = np.arange(len(self.row)) - self.words.first[:-1][self.row]
        left = self.words.counts[self.row] - place
        anchor = np.isin(place % PERIOD, COVER) & (left >= width - PERIOD + 1)
        self.anchors, self.whole = np.flatnonzero(anchor), left >= width
        hashes = window_hashes(self.words.hashes, width - PERIOD + 1)
        self.anchor_keys, self.anchor_place, first = distinct_keys(hashes[self.anchors])
        # Anchors in two documents of this very shelf are shared too.
        self.shared = np.zeros(len(self.anchor_keys), bool)
        own = self.row[self.anchors]
        self.shared[self.anchor_place[own != own[first][self.anchor_place]]] = True

    def windows(self, elsewhere: np.ndarray) -> np.ndarray:
        """First words of the full windows around anchors that another document has."""
        marks = np.zeros(len(self.row) + PERIOD + 1, np.int32)
        marks[self.anchors + 1] = (self.shared | (elsewhere > 0))[self.anchor_place]
        marks = np.cumsum(marks)
        near = marks[PERIOD : PERIOD + len(self.row)] > marks[: len(self.row)]
        return np.flatnonzero(near & self.whole)


def _elsewhere(group: np.ndarray, extra: np.ndarray | None, sizes: np.ndarray) -> np.ndarray:
    return sizes[group] > 1


def _earlier(group: np.ndarray, ids: np.ndarray | None, sizes: np.ndarray) -> np.ndarray:
    smallest = np.full(len(sizes), _NO_ID)
    np.minimum.at(smallest, group, ids)
    return smallest[group] < ids


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Texts without the words of any ``width``-word window that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the words that stay, one
    space between them), one row per row of ``docs``. Windows are judged on the texts as given.
    Words are split at ASCII white space and compared as they are. Null and empty texts have no
    words; a text shorter than a window keeps all. A null ``doc_id`` counts as larger than any
    other; rows with equal ids never remove from each other. Other columns are ignored. Windows
    are compared by 64-bit hashes. ``width`` is 8 or more.
    """
    if width <= PERIOD:
        raise ValueError(f"width must be over {PERIOD}")
    shelved, n_ranges = shelve(docs)
    by_shelf = shelved.groupBy("shelf")

    def send_anchors(key: tuple, table: pa.Table) -> pa.Table:
        return send_keys(key[0].as_py(), _Shelf(table, width).anchor_keys, n_ranges)

    anchors = answer_keys(by_shelf.applyInArrow(send_anchors, KEYS), _elsewhere).withColumn("step", F.lit(0))

    def of_windows(shelf: _Shelf, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        start = shelf.windows(elsewhere)
        keys, place, first = distinct_keys(window_hashes(shelf.words.hashes, width)[start])
        return start, keys, place, shelf.ids[shelf.row[start[first]]]

    def send_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        shelf = _Shelf(table, width)
        _, keys, _, smallest = of_windows(shelf, received(answers))
        return send_keys(key[0].as_py(), keys, n_ranges, smallest)

    windows = by_shelf.cogroup(anchors.groupBy("shelf")).applyInArrow(send_windows, KEYS)
    both = anchors.unionByName(answer_keys(windows, _earlier).withColumn("step", F.lit(1)))

    def remove(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        shelf = _Shelf(table, width)
        steps = answers["step"].to_numpy()
        start, _, place, smallest = of_windows(shelf, received(answers.filter(pa.array(steps == 0))))
        earlier = received(answers.filter(pa.array(steps == 1)))
        repeated = start[(earlier[place] > 0) | (shelf.ids[shelf.row[start]] > smallest[place])]
        cover = np.zeros(len(shelf.row) + width + 1, np.int32)
        cover[repeated] += 1
        cover[repeated + width] -= 1
        removed = np.cumsum(cover)[: len(shelf.row)] > 0
        return pa.table(
            {
                "doc_id": shelf.table["doc_id"],
                "n_words": pa.array(shelf.words.counts, pa.int64()),
                "n_removed": pa.array(np.bincount(shelf.row[removed], minlength=len(table)), pa.int64()),
                "kept_text": _joined(shelf.words, shelf.row, ~removed),
            }
        )

    return by_shelf.cogroup(both.groupBy("shelf")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")


def _joined(words: WordTable, row: np.ndarray, kept: np.ndarray) -> pa.Array:
    """For each row its kept words with one space between them."""
    start, end = words.start[kept], words.end[kept]
    edge = np.zeros(len(words.data) + 2, np.int8)
    edge[start] += 1
    edge[end + 1] -= 1  # with the separator after the word
    text = words.data.copy()
    text[end] = 32
    text = text[np.cumsum(edge, dtype=np.int8)[: len(text)] > 0]
    sizes = np.bincount(row[kept], end - start + 1, len(words.first) - 1).astype(np.int64)
    ends = np.cumsum(sizes)
    # The last space of each row goes.
    stays = np.ones(len(text), bool)
    stays[ends[sizes > 0] - 1] = False
    offsets = np.concatenate([[0], np.cumsum(sizes - (sizes > 0))])
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(text[stays])]).cast(pa.string())

