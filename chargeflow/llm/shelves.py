"""Documents in groups of a few megabytes ("shelves"), and questions about keys across groups.

Text operators often need to know which of a document's many hashes also occur elsewhere. One
row per hash would cost far more than the texts themselves. Here each shelf sends its distinct
hashes as a few sorted arrays, one for each range of hashes; whoever gathers a range answers
with one array per shelf. A hash that every document has is sent once per shelf, so no task
gathers the rows of one key.

A document's shelf depends on its ``doc_id`` alone, or on its text if that is null: a task that
runs again sees the same shelf, and rows without an id don't pile up in one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.texts import id_and_text

SHELF_BYTES = 4 << 20
#: Text bytes for each hash range; a range then has about a million hashes.
RANGE_BYTES = 16 << 20

KEYS = "hash_range int, shelf int, keys binary, extra binary"
ANSWERS = "shelf int, hash_range int, answer binary"
ANSWER_TYPES = pa.schema([("shelf", pa.int32()), ("hash_range", pa.int32()), ("answer", pa.binary())])


def shelve(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a ``shelf`` column, only ``doc_id`` and ``text`` besides; and the number of hash ranges."""
    rows = id_and_text(docs)
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shelf = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(total // SHELF_BYTES + 1)).cast("int")
    return rows.withColumn("shelf", shelf), int(total // range_bytes + 1)


def send_keys(shelf: int, keys: np.ndarray, n_ranges: int, extra: np.ndarray | None = None) -> pa.Table:
    """Sorted distinct 64-bit ``keys`` of a shelf, cut into hash ranges; ``extra`` has a value for each."""
    borders = (np.arange(1, n_ranges, dtype=np.float64) * (2.0**64 / n_ranges)).astype(np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(keys, borders), [len(keys)]])
    parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    return pa.table(
        {
            "hash_range": pa.array([k for k, _, _ in parts], pa.int32()),
            "shelf": pa.array([shelf] * len(parts), pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for _, a, b in parts], pa.binary()),
            "extra": pa.array([None if extra is None else extra[a:b].tobytes() for _, a, b in parts], pa.binary()),
        }
    )


def answer_keys(sent: DataFrame, answer: Callable[[np.ndarray, np.ndarray | None, np.ndarray], np.ndarray]) -> DataFrame:
    """Gather each hash range and answer every shelf.

    ``answer(group, extra, sizes)`` gets all keys of the range as group numbers (equal keys,
    equal number), their ``extra`` values as 64-bit integers and the group sizes. It returns
    one byte for each key.
    """

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by("shelf")
        parts = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        _, group, sizes = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        extra = [np.frombuffer(e, np.int64) for e in table["extra"].to_pylist() if e is not None]
        found = answer(group, np.concatenate(extra) if extra else None, sizes).astype(np.uint8)
        ends = np.cumsum([len(p) for p in parts])
        answers = [found[e - len(p) : e].tobytes() for p, e in zip(parts, ends)]
        return pa.table([table["shelf"], table["hash_range"], pa.array(answers, pa.binary())], schema=ANSWER_TYPES)

    return sent.groupBy("hash_range").applyInArrow(gather, ANSWERS)


def received(answers: pa.Table) -> np.ndarray:
    """A shelf's answers in the order of the sorted keys that it sent."""
    parts = answers.sort_by("hash_range")["answer"].to_pylist()
    return np.frombuffer(b"".join(parts), np.uint8)


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, each key's place among them, and where each first occurs."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, order[new]
