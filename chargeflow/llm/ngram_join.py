"""Documents whose sets of word n-grams are alike, by Jaccard similarity, without missing a link.

The join is a sparse matrix product: documents by n-grams, times its transpose, gives the
overlap of every two documents. Bounds that follow from the set sizes keep most of it undone:

1. Two sets of similarity t share at least t of the larger one. Let p(n) be one more than a
   set of n can miss. With the n-grams in hash order, the first ``2 p(n) - 1`` of each set then
   hold at least p(m) shared ones, m being the smaller set's size. Only these n-grams are
   compared across the corpus.
2. Whichever ``p(m) - 1`` of these are the most common, a shared one remains without them. A
   document whose remaining ones occur nowhere else has no partner and is done.
3. Two documents that share one of the rarest n-grams may still be unrelated. Each set has 512
   marks, one for each remainder of its n-grams' hashes, that tell whether it has an odd number
   of them. Every mark in which two sets differ stands for an n-gram that only one of them has,
   so too many differences, or sizes too far apart, rule a pair out.
4. The pairs left form clusters. Each cluster's matrix is multiplied in blocks; pairs whose
   overlap misses the bound of their sizes are dropped. Blocks whose documents are already
   connected are skipped, so a cluster of thousands of near copies costs about as much as
   comparing each with one other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.shelves import KEYS, answer_keys, distinct_keys, received, send_keys, shelve
from chargeflow.llm.words import LOWER_ASCII, mixed, window_hashes, word_table
from chargeflow.llm.worker_memory import release_memory
from chargeflow.operators.components import component_labels
from chargeflow.operators.materialize import materialize

BLOCK = 256
#: Text bytes for each range of hashes: many n-grams of a text are asked for, so ranges are narrow.
RANGE_BYTES = 8 << 20
#: N-grams that one task compares at a time (8 bytes each).
BIN_GRAMS = 2_000_000
MARKS = 512
#: Holders of an n-gram whose marks are compared. Those of a more common one form a cluster unseen.
COMPARED_HOLDERS = 256

_SETS = "doc_id long, n_shingles long, set_hash long, rare array<long>, common array<long>, marks binary, shingles binary"


class _Sets:
    """The n-gram sets of a shelf's documents: hashes ascending within each document."""

    def __init__(self, table: pa.Table, words: int, percent: int) -> None:
        release_memory()  # what the worker's last shelf left
        self.table = table.sort_by("doc_id")
        found = word_table(self.table["text"], LOWER_ASCII)
        row, counts = found.rows(), found.counts
        grams = np.zeros(len(row), np.uint64)
        grams[: max(0, len(row) - words + 1)] = window_hashes(found.hashes, words)
        place = np.arange(len(row)) - found.first[:-1][row]
        keep = counts[row] - place >= words
        # A text of fewer words is one n-gram of its own length.
        for n in range(1, words):
            own = (counts[row] == n) & (place == 0)
            grams[own] = window_hashes(np.concatenate([found.hashes, np.zeros(n, np.uint64)]), n)[: len(row)][own]
            keep |= own
        row, grams = row[keep], grams[keep]
        order = np.lexsort((grams, row))
        row, grams = row[order], grams[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
        self.row, self.grams = row[new], grams[new]
        self.sizes = np.bincount(self.row, minlength=len(table))
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        missed = lambda size: (100 - percent) * size // 100 + 1  # what the text above calls p
        self.prefix = missed(self.sizes)
        # The smallest possible partner has ceil(t * size) n-grams.
        self.kept = 2 * self.prefix - missed(-(-percent * self.sizes // 100))
        rank = np.arange(len(self.row)) - self.first[:-1][self.row]
        self.probe = np.flatnonzero(rank < 2 * self.prefix[self.row] - 1)
        self.keys, self.place, _ = distinct_keys(self.grams[self.probe])

    def per_shelf(self) -> np.ndarray:
        """In how many of the shelf's documents each probed n-gram is."""
        return np.bincount(self.place, minlength=len(self.keys)).astype(np.int64)

    def marks(self, at: int) -> bytes:
        """For each remainder of the n-grams' hashes, whether document ``at`` has an odd number of them."""
        own = mixed(self.grams[self.first[at] : self.first[at + 1]]) % np.uint64(MARKS)
        return np.packbits(np.bincount(own.astype(np.int64), minlength=MARKS) & 1).tobytes()


def _frequency_class(documents: np.ndarray | int) -> np.ndarray:
    """1 is one document, then about 8 classes per doubling."""
    return np.minimum(1 + np.ceil(8 * np.log2(documents)), 255)


def _frequency(group: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Documents that probe each n-gram, as a class."""
    return _frequency_class(np.bincount(group, counts, len(sizes)))[group]


def _lists(values: np.ndarray, row: np.ndarray, n_rows: int) -> pa.Array:
    """``values`` as one list for each row; ``row`` ascends."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n_rows))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Group documents linked by ``100 * intersection >= percent * union`` of their word n-gram sets.

    Returns ``doc_id``, ``n_shingles`` (set size) and ``component_id`` (the smallest ``doc_id``
    reachable by links, itself included), one row per row of ``docs``. Letters A-Z are lowered
    and words split at ASCII white space. A text with fewer words than ``words`` is one n-gram;
    null and texts without words have none and link with nothing. Rows that repeat a ``doc_id``
    share its component, if they have any words; a null ``doc_id`` stays apart and has a null
    component. Other columns are ignored. N-grams are compared by 64-bit hashes.
    """
    shelved, n_ranges = shelve(docs, RANGE_BYTES)
    by_shelf = shelved.groupBy("shelf")

    def send(key: tuple, table: pa.Table) -> pa.Table:
        sets = _Sets(table, words, percent)
        return send_keys(key[0].as_py(), sets.keys, n_ranges, sets.per_shelf())

    answers = answer_keys(by_shelf.applyInArrow(send, KEYS), _frequency)

    def choose(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        sets = _Sets(table, words, percent)
        row = sets.row[sets.probe]
        common = received(answers)[sets.place]
        order = np.lexsort((sets.grams[sets.probe], common, row))
        row, common, grams = row[order], common[order], sets.grams[sets.probe][order]
        first = np.searchsorted(row, np.arange(len(table) + 1))
        rank = np.arange(len(row)) - first[:-1][row]
        rare = (rank < sets.kept[row]) & (common > 1)
        n_rare = np.bincount(row[rare], minlength=len(table))
        filled = np.flatnonzero(sets.sizes)
        digest = np.zeros(len(table), np.uint64)
        digest[filled] = np.add.reduceat(mixed(sets.grams), sets.first[filled]) if len(filled) else 0
        wide = rare & (common > _frequency_class(COMPARED_HOLDERS))
        narrow = rare & ~wide
        shingles = [sets.grams[a:b].tobytes() if n else None for a, b, n in zip(sets.first[:-1], sets.first[1:], n_rare)]
        return pa.table(
            {
                "doc_id": sets.table["doc_id"],
                "n_shingles": pa.array(sets.sizes, pa.int64()),
                "set_hash": pa.array(digest.view(np.int64)),
                "rare": _lists(grams[narrow], row[narrow], len(table)),
                "common": _lists(grams[wide], row[wide], len(table)),
                "marks": pa.array([sets.marks(k) if n else None for k, n in enumerate(n_rare)], pa.binary()),
                "shingles": pa.array(shingles, pa.binary()),
            }
        )

    sets = materialize(by_shelf.cogroup(answers.groupBy("shelf")).applyInArrow(choose, _SETS))
    # Equal sets are one set: its smallest document stands for all.
    open_sets = sets.where(F.col("shingles").isNotNull() & F.col("doc_id").isNotNull())
    equal = materialize(open_sets.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first_id")))
    single = open_sets.join(equal.select(F.col("first_id").alias("doc_id"), "set_hash", "n_shingles"), ["doc_id", "set_hash", "n_shingles"], "left_semi")

    clusters = component_labels(_candidates(single, n_ranges, percent)).withColumnRenamed("id", "doc_id").withColumnRenamed("component", "cluster")
    links = _links(single.join(clusters, "doc_id").select("cluster", "doc_id", "shingles"), percent)

    same = open_sets.join(equal, ["set_hash", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")).where("a <> b")
    labels = component_labels(links.unionByName(same)).withColumnRenamed("id", "doc_id")
    found = sets.select("doc_id", "n_shingles").join(labels, "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _candidates(sets: DataFrame, n_bins: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all pairs of sets that may be similar (not every such pair)."""
    holders = sets.select("doc_id", F.explode("common").alias("gram"))
    leaders = holders.groupBy("gram").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    shared = holders.join(leaders, "gram").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("gram", "ascending"), ("doc_id", "ascending")])
        grams, ids, sizes = (table[c].to_numpy() for c in ("gram", "doc_id", "n_shingles"))
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint64).reshape(len(ids), -1)
        first = np.searchsorted(grams, grams, "left")
        rank, label = np.arange(len(ids)) - first, np.arange(len(ids))
        found, open_rows = [np.zeros((0, 2), np.int64)], np.flatnonzero(rank)
        # The first holder of each n-gram meets all later ones, then the second does, and so on.
        # Equal labels mean that links found before connect the two.
        for turn in range(int(rank.max(initial=0))):
            open_rows = open_rows[rank[open_rows] > turn]
            right = open_rows[label[open_rows] != label[first[open_rows] + turn]]
            left = first[right] + turn
            near = percent * np.maximum(sizes[left], sizes[right]) <= 100 * np.minimum(sizes[left], sizes[right])
            left, right = left[near], right[near]
            differ = np.bitwise_count(marks[left] ^ marks[right]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * differ <= (100 - percent) * (sizes[left] + sizes[right])
            left, right = left[near], right[near]
            label[right] = label[left]
            found.append(np.stack([ids[left], ids[right]], axis=1))
        links = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    rare = sets.select("doc_id", "n_shingles", "marks", F.explode("rare").alias("gram"))
    rare = rare.withColumn("bin", F.pmod(F.xxhash64("gram"), F.lit(n_bins)))
    return shared.unionByName(rare.groupBy("bin").applyInArrow(compare, "a long, b long")).distinct()


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets of a cluster (not every similar pair).

    Small clusters share a task. A cluster too large for one task is cut into parts, and each
    two parts meet in a task.
    """
    members = materialize(members.withColumn("n", F.length("shingles") / 8))
    sizes = members.groupBy("cluster").agg(F.sum("n").alias("total"))
    n_bins = int((sizes.agg(F.sum("total")).first()[0] or 0) // BIN_GRAMS + 1)
    parts = sizes.select("cluster", F.ceil(F.col("total") / BIN_GRAMS).cast("int").alias("parts"))
    dealt = members.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    # Part i meets part j in task (smaller, larger); a cluster of one part has the task (0, 0).
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    dealt = dealt.select("cluster", "doc_id", "shingles", "parts", "part", other)
    pair = F.struct(F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    alone = F.when(F.col("parts") > 1, F.xxhash64("cluster", pair)).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(n_bins)))

    def connect(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
        ids, clusters = table["doc_id"].to_numpy(), table["cluster"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        borders = np.concatenate([[0], np.flatnonzero(np.diff(clusters)) + 1, [len(ids)]])
        found = [ids[x] for a, b in zip(borders[:-1], borders[1:]) for x in _connect(sets[a:b], a, percent)]
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return dealt.withColumn("task", alone).select("task", "cluster", "doc_id", "shingles").groupBy("task").applyInArrow(connect, "a long, b long")


def _connect(sets: list[np.ndarray], offset: int, percent: int) -> list[np.ndarray]:
    """Pairs (plus ``offset``) of similar sets, enough to connect all that links connect."""
    sizes = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    columns = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    blocks = [(a, min(a + BLOCK, len(sets))) for a in range(0, len(sets), BLOCK)]
    incidence = []
    for a, b in blocks:
        own = columns[ends[a] - sizes[a] : ends[b - 1]]
        order = np.argsort(own, kind="stable")
        incidence.append((own[order], np.repeat(np.arange(b - a), sizes[a:b])[order]))
    found = []
    for distance in range(len(blocks)):
        for i in range(len(blocks) - distance):
            (a, b), (c, d) = blocks[i], blocks[i + distance]
            if distance and len(np.unique(np.concatenate([label[a:b], label[c:d]]))) == 1:
                continue
            overlap = _product(incidence[i], incidence[i + distance], b - a, d - c)
            union = sizes[a:b, None] + sizes[None, c:d] - overlap
            left, right = np.nonzero(100 * overlap >= percent * union)
            for x, y in zip((left + a).tolist(), (right + c).tolist()):
                if label[x] != label[y]:
                    label[label == label[y]] = label[x]
                    found.append(np.array([x, y]) + offset)
    return found


def _product(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray], n: int, m: int) -> np.ndarray:
    """Overlaps of n sets with m sets: for each n-gram of both, one more for each two holders."""
    low, high = np.searchsorted(two[0], one[0], "left"), np.searchsorted(two[0], one[0], "right")
    counts, overlap = high - low, np.zeros(n * m, np.int64)
    step = max(1, (1 << 20) // max(1, m))
    for at in range(0, len(counts), step):
        c = counts[at : at + step]
        total = int(c.sum())
        if total:
            partner = np.arange(total) + np.repeat(low[at : at + step] - np.cumsum(c) + c, c)
            overlap += np.bincount(np.repeat(one[1][at : at + step], c) * m + two[1][partner], minlength=n * m)
    return overlap.reshape(n, m)
