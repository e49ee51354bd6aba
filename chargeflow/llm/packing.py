"""Pack tokenised documents into training sequences of one length, with as little left empty as possible.

Only documents longer than a sequence are cut. The pieces are placed by best fit in rounds that
all tasks take part in. In each round

1. what is not placed yet and the gaps of all sequences are sorted together by size, largest first;
2. every task sweeps its range of sizes: a piece takes the smallest gap so far that holds it;
3. gaps left in one range and pieces that found none in a later one meet by rank, for which two
   numbers from each task suffice;
4. the gaps shrink by what they took.

A gap takes one piece in a round, so large pieces are placed first and small ones fill what is
left. The few pieces that no gap holds in the end open sequences of their own.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.byte_bpe import binary_column
from chargeflow.llm.chunks import ChunkEncoder, row_slices
from chargeflow.llm.texts import id_and_text
from chargeflow.operators.materialize import materialize

#: Stands between words that are encoded in one call; words near one that has it are encoded alone.
MARK = "\x01"
#: Words in one call of the tokenizer.
JOINED = 1000
#: Rounds go on until one places less than this part of all pieces.
LEAST_PLACED = 1 / 500
#: Sequences that a task fills at a time with what the rounds left.
BLOCK = 256

_encoders: dict[str, WordEncoder] = {}


class WordEncoder(ChunkEncoder):
    """Encodes many new words in one call of the tokenizer.

    Only for tokenizers that drop white space and encode what stands between it by itself. A mark
    between the words shows where the ids of each one end.
    """

    def _encode_each(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        mark = self.encode([MARK])[0]
        parts = [chunks[i : i + JOINED] for i in range(0, len(chunks), JOINED)]
        joined = self.encode([f" {MARK} ".join(c.decode("utf-8") for c in part) for part in parts])
        found = []
        for part, own in zip(parts, joined):
            ids = np.array(own, np.uint32)
            borders = np.flatnonzero(ids == mark[0])
            if len(mark) == 1 and len(borders) == len(part) - 1:
                found.append((np.delete(ids, borders), np.diff(borders, prepend=-1, append=len(ids)) - 1))
            else:  # a word has the mark itself
                found.append(super()._encode_each(part))
        flat, lengths = zip(*found) if found else ([np.zeros(0, np.uint32)], [np.zeros(0, np.int64)])
        return np.concatenate(flat), np.concatenate(lengths)


def _encoder(content: str) -> WordEncoder:
    """Built once in each Python worker."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _encoders:
        own = tokenizers.Tokenizer.from_str(content)
        own.no_truncation()
        own.no_padding()
        _encoders[key] = WordEncoder(lambda texts: [e.ids for e in own.encode_batch_fast(texts, add_special_tokens=False)])
    return _encoders[key]


def document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """The token ids of every document with ``end_id`` after them, in pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). All pieces but a document's last are full.
    Null and empty texts have the end id alone; null ids and repeated rows are kept, other columns
    ignored. The tokenizer must be one that drops white space between words.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on every core already; the tokenizer's own threads only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(content.value)
        for batch in batches:
            for low, high in row_slices(batch["text"]):
                found, counts = encoder(batch["text"].slice(low, high - low))
                ids = np.insert(found, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // capacity)
                row = np.repeat(np.arange(low, high), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(np.repeat(counts, pieces) - number * capacity, capacity)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(row)), pa.array(number, pa.int32()), pa.array(number * capacity, pa.int64()),
                        pa.array(length, pa.int64()), binary_column(ids.view(np.uint8), 4 * length),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return id_and_text(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


#: What a sweep knows of a piece, a sequence's gap, or both after they met. ``part`` and ``rank`` are set where they did not.
_SWEPT = "piece long, length long, sequence long, gap long, part int, rank long"
_SWEPT_TYPES = pa.schema([("piece", pa.int64()), ("length", pa.int64()), ("sequence", pa.int64()), ("gap", pa.int64()), ("part", pa.int32()), ("rank", pa.int64())])


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the pieces and gaps of one range of sizes, which come in falling order, gaps first."""
    part, gaps, missed = TaskContext.get().partitionId(), [], 0
    for batch in batches:
        rows = []
        for size, is_piece, number in zip(batch["size"].to_pylist(), batch["is_piece"].to_pylist(), batch["number"].to_pylist()):
            if not is_piece:
                gaps.append((number, size))
            elif gaps:
                rows.append((number, size, *gaps.pop(), None, None))
            else:
                rows.append((number, size, None, None, part, missed))
                missed += 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SWEPT_TYPES.types)], schema=_SWEPT_TYPES)
    for a in range(0, len(gaps), 50_000):
        rows = [(None, None, sequence, gap, part, a + k) for k, (sequence, gap) in enumerate(gaps[a : a + 50_000])]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SWEPT_TYPES.types)], schema=_SWEPT_TYPES)


def meetings(counts: list[tuple[int, int, int]]) -> list[tuple[int, bool, int, int, int, int]]:
    """Which ranks of pieces and gaps of different ranges meet.

    ``counts`` has (range, pieces without a gap, gaps left) in falling order of size. Returns runs
    (range, is_piece, first rank, rank after the last, meeting of rank 0, +1 or -1): of a run,
    rank r is in meeting ``base + sign * r``. A piece takes the smallest gap that is left.
    """
    runs, stack, done = [], [], 0
    for part, pieces, gaps in counts:
        first = 0
        while first < pieces and stack:
            other, left = stack.pop()
            n = min(pieces - first, left)
            runs.append((part, True, first, first + n, done - first, 1))
            runs.append((other, False, left - n, left, done + left - 1, -1))
            first, done = first + n, done + n
            if left > n:
                stack.append((other, left - n))
        if gaps:
            stack.append((part, gaps))
    return runs


def _match_across(swept: DataFrame) -> tuple[DataFrame, int, int]:
    """``swept`` after pieces and gaps of different ranges met; how many pieces have a place now and how many don't."""
    alone = F.col("part").isNotNull()
    is_piece = F.col("piece").isNotNull()
    count = lambda condition: F.count(F.when(condition, 1))
    found = swept.groupBy("part").agg(count(is_piece).alias("pieces"), count(~is_piece).alias("gaps")).toArrow().to_pylist()
    placed = sum(r["pieces"] for r in found if r["part"] is None)
    counts = sorted((r["part"], r["pieces"], r["gaps"]) for r in found if r["part"] is not None)
    runs = meetings(counts)
    met = sum(high - low for _, piece, low, high, _, _ in runs if piece)
    if not runs:
        return swept, placed, sum(c[1] for c in counts)
    table = swept.sparkSession.createDataFrame(runs, "part int, of_piece boolean, low long, high long, base long, sign int")
    # A few rows for each task.
    ranked = swept.where(alone).alias("s").join(
        F.broadcast(table).alias("t"), F.expr("s.part = t.part and (s.piece is not null) = t.of_piece and s.rank >= t.low and s.rank < t.high"), "left"
    )
    ranked = ranked.select("s.*", F.expr("t.base + t.sign * s.rank").alias("meeting"))
    columns = swept.columns
    together = ranked.where("meeting is not null").groupBy("meeting").agg(*[F.max(c).alias(c) for c in columns[:4]])
    together = together.select(*columns[:4], F.lit(None).cast("int").alias("part"), F.lit(None).cast("long").alias("rank"))
    rest = ranked.where("meeting is null").select(columns)
    return swept.where(~alone).unionByName(together).unionByName(rest), placed + met, sum(c[1] for c in counts) - met


def _fill_new(pieces: DataFrame, capacity: int, first: int, blocks: int) -> DataFrame:
    """Best fit, largest first, into new sequences from number ``first`` on, each block on its own."""

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("piece", "ascending")])
        block, gaps, found = rows["block"][0].as_py(), [], []
        for length in rows["length"].to_pylist():
            fits = [(gap, k) for k, gap in enumerate(gaps) if gap >= length]
            gap, k = min(fits) if fits else (capacity, len(gaps))
            if not fits:
                gaps.append(capacity)
            gaps[k] = gap - length
            found.append((first + k * blocks + block, capacity - gap))
        sequence, offset = zip(*found)
        return pa.table({"piece": rows["piece"], "sequence_id": pa.array(sequence, pa.int64()), "offset": pa.array(offset, pa.int64())})

    blocked = pieces.withColumn("block", F.pmod(F.xxhash64("piece"), F.lit(blocks)))
    return blocked.groupBy("block").applyInArrow(fill, "piece long, sequence_id long, offset long")


def place_by_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Where each piece goes: ``piece``, ``sequence_id`` and ``offset`` in that sequence.

    ``pieces`` has ``piece`` (a distinct number) and ``length`` (1 to ``capacity``). Sequences have no
    holes. An empty table gives no rows.
    """
    spark = pieces.sparkSession
    n, total = pieces.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    sequences = -(-total // capacity)
    tasks = max(spark.sparkContext.defaultParallelism, n // 500_000)
    row = lambda size, is_piece, number: [F.col(size).alias("size"), F.lit(is_piece).alias("is_piece"), F.col(number).alias("number")]
    gaps = spark.range(sequences).select(F.lit(capacity).cast("long").alias("gap"), "id").select(*row("gap", False, "id"))
    waiting, left, done = pieces.select("piece", "length"), n, []
    while left:
        both = gaps.unionByName(waiting.select(*row("length", True, "piece")))
        order = [F.desc("size"), "is_piece", "number"]
        swept = materialize(both.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(_sweep, _SWEPT))
        # Stored as well: the next round and the result both read it.
        met, placed, left = _match_across(swept)
        met = materialize(met)
        done.append(met.where("piece is not null and sequence is not null").select("piece", F.col("sequence").alias("sequence_id"), (capacity - F.col("gap")).alias("offset")))
        waiting = met.where("sequence is null").select("piece", "length")
        gaps = met.where("sequence is not null").select((F.col("gap") - F.coalesce("length", F.lit(0))).alias("gap"), "sequence").where("gap > 0").select(*row("gap", False, "sequence"))
        if placed <= n * LEAST_PLACED:
            break
    if left:
        rest = waiting.agg(F.sum("length")).first()[0]
        done.append(_fill_new(waiting, capacity, sequences, rest // (capacity * BLOCK) + 1))
    return reduce(DataFrame.unionByName, done) if done else spark.createDataFrame([], "piece long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, with_ids: bool = True) -> DataFrame:
    """All documents in sequences of at most ``capacity`` tokens, a row for each piece.

    Adds ``ids_crc32``, ``sequence_id`` and ``offset`` to the columns of :func:`document_pieces`, which
    says what nulls and repeated rows give. Without ``with_ids``, the ids themselves are left out.
    """
    pieces = document_pieces(docs, tokenizer_file, capacity, end_id).withColumn("ids_crc32", F.crc32("ids"))
    # Numbers are given once: a task that ran again could give others.
    pieces = materialize((pieces if with_ids else pieces.drop("ids")).withColumn("row", F.monotonically_increasing_id()))
    placed = place_by_best_fit(pieces.select(F.col("row").alias("piece"), "length"), capacity)
    return pieces.join(placed.withColumnRenamed("piece", "row"), "row").drop("row")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``ids``, and the ``lengths`` of the pieces in each."""

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("offset")
        return pa.table({
            "sequence_id": rows["sequence_id"][:1], "ids": pa.array([b"".join(rows["ids"].to_pylist())], pa.binary()),
            "lengths": pa.array([rows["length"].to_pylist()], pa.list_(pa.int64())),
        })

    return packed.select("sequence_id", "offset", "length", "ids").groupBy("sequence_id").applyInArrow(join, "sequence_id long, ids binary, lengths array<long>")
