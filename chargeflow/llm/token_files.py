"""Token ids stored as short compressed records that can be read one document at a time.

A stored table has one row per block of documents in ascending ``doc_id`` order. A block holds
each document's ids compressed on their own with one zstandard dictionary that all blocks
share, the sizes of these records (the offset index), and the dictionary's SHA-256. Short
documents thus compress well although each can be read without its neighbours. The dictionary
lies beside the blocks.

    <folder>/dictionary   sha256, content
    <folder>/blocks       part, block, before, first_id, last_id, doc_ids, n_tokens, sizes, dictionary_sha256, payload
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeflow.llm.byte_bpe import binary_column
from chargeflow.llm.chunks import ChunkEncoder, row_slices
from chargeflow.llm.texts import id_and_text

_BLOCKS = (
    "part int, block int, before long, first_id long, last_id long, doc_ids array<long>, n_tokens array<long>, sizes array<long>, "
    "dictionary_sha256 string, payload binary"
)
_encoders: dict[str, ChunkEncoder] = {}


def _encoder(content: str) -> ChunkEncoder:
    """Built once in each Python worker."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _encoders:
        own = tokenizers.Tokenizer.from_str(content)
        own.no_truncation()
        own.no_padding()
        # A byte-level vocabulary writes each byte of a token as one character.
        vocabulary = own.get_vocab()
        id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        id_bytes[list(vocabulary.values())] = [*map(len, vocabulary)]
        _encoders[key] = ChunkEncoder(lambda texts: [e.ids for e in own.encode_batch_fast(texts, add_special_tokens=False)], id_bytes=id_bytes)
    return _encoders[key]


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary; with too few samples to train one, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size].ljust(8, b"\0")


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, sample_docs: int = 2000, sample_chars: int = 4096, dictionary_bytes: int = 64 << 10
) -> None:
    """Encode every text of ``docs``, add ``end_id`` to each, and store them in ``folder``.

    Null counts as empty: its document has the end id alone. Repeated rows are stored as often
    as they occur; null ids come first. Other columns are ignored. The dictionary is trained on
    the first ``sample_chars`` characters of about ``sample_docs`` documents chosen by a hash;
    this affects the size of the files only.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    rows = id_and_text(docs)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.count()))) < sample_docs
    sample = rows.where(chosen).select(F.substring("text", 1, sample_chars).alias("text")).limit(2 * sample_docs).toArrow()["text"].combine_chunks()
    ids, counts = _encoder(content)(sample) if len(sample) else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
    samples = [part.astype("<u4").tobytes() for part in np.split(ids, np.cumsum(counts)[:-1])]
    dictionary = train_dictionary([s for s in samples if s], dictionary_bytes)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "sha256 string, content binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    shared = spark.sparkContext.broadcast((content, dictionary))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on every core already; the tokenizer's own threads only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        text, trained = shared.value
        encoder = _encoder(text)
        compress = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained)).compress
        part, block, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for low, high in row_slices(batch["text"]):
                found, counts = encoder(batch["text"].slice(low, high - low))
                ends = np.cumsum(counts)
                ids = np.insert(found, ends, end_id).astype("<u4")
                counts = counts + 1
                raw, ends = memoryview(ids).cast("B"), 4 * np.cumsum(counts)
                records = [compress(raw[a:b]) for a, b in zip((ends - 4 * counts).tolist(), ends.tolist())]
                doc_ids = batch["doc_id"].slice(low, high - low)
                span = pc.min_max(doc_ids)
                yield pa.RecordBatch.from_pylist(
                    [{
                        "part": part, "block": block, "before": before,
                        "first_id": span["min"].as_py(), "last_id": span["max"].as_py(), "doc_ids": doc_ids.to_pylist(), "n_tokens": counts.tolist(),
                        "sizes": [len(r) for r in records], "dictionary_sha256": digest, "payload": b"".join(records),
                    }],
                    pa.schema([
                        ("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
                        ("first_id", pa.int64()), ("last_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("n_tokens", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("dictionary_sha256", pa.string()), ("payload", pa.binary()),
                    ]),
                )
                block, before = block + 1, before + int(counts.sum())

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _BLOCKS).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document.

    With ``doc_ids``, only of those: blocks without them are skipped by their range of ids, and
    in the others only the records of these documents are unpacked. Unknown ids have no row.
    ``ids`` are little-endian unsigned 32-bit integers. Raises an error if a block names
    another dictionary than the folder has.
    """
    sha256, dictionary = spark.read.parquet(f"{folder}/dictionary").first()
    shared = spark.sparkContext.broadcast(bytes(dictionary))
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    # One row per task that wrote: the only thing that is added up in one place.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))

    asked = None if doc_ids is None else pa.array(sorted(set(doc_ids)), pa.int64())

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value)).decompress
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch[name][row] for name in batch.schema.names}
                if one["dictionary_sha256"].as_py() != sha256:
                    raise ValueError(f"a block was written with dictionary {one['dictionary_sha256']}")
                counts, sizes = one["n_tokens"].values.to_numpy(), one["sizes"].values.to_numpy()
                payload, ends = memoryview(one["payload"].as_buffer()), np.cumsum(sizes)
                start, found = one["first"].as_py() + np.cumsum(counts) - counts, one["doc_ids"].values
                if asked is not None:
                    keep = np.flatnonzero(pc.is_in(found, asked).to_numpy(zero_copy_only=False))
                    found, start, counts, sizes, ends = found.take(pa.array(keep)), start[keep], counts[keep], sizes[keep], ends[keep]
                ids = b"".join(decompress(payload[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist()))
                yield pa.RecordBatch.from_arrays(
                    [found, pa.array(start), pa.array(counts), binary_column(np.frombuffer(ids, np.uint8), 4 * counts)],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    if asked is not None:
        low, high = (asked[0].as_py(), asked[-1].as_py()) if len(asked) else (1, 0)
        blocks = blocks.where((F.col("last_id") >= low) & (F.col("first_id") <= high))
    placed = blocks.join(parts, "part").withColumn("first", F.col("base") + F.col("before"))
    placed = placed.select("first", "doc_ids", "n_tokens", "sizes", "dictionary_sha256", "payload")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
