"""Token counts with a cache of texts counted before.

A stored table holds the count for each pair of text digest and tokenizer digest. A run joins
its texts to that table, encodes one copy of each distinct text that is missing, appends the
new counts, and reads all counts from the table. A changed tokenizer file has another digest,
so it never sees old counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.chunks import row_slices
from chargeflow.operators.materialize import materialize

CACHE_SCHEMA = "tokenizer string, text_sha256 string, n_tokens long"

_counters: dict[str, Callable[[list[str]], list[int]]] = {}


def _counter(tokenizer: str, kind: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their token counts, built once in each Python worker."""
    if tokenizer not in _counters:
        if kind == "model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            _counters[tokenizer] = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
        else:
            import tokenizers

            own = tokenizers.Tokenizer.from_str(content.decode())
            own.no_truncation()
            own.no_padding()
            _counters[tokenizer] = lambda texts: [len(e.ids) for e in own.encode_batch_fast(texts, add_special_tokens=False)]
    return _counters[tokenizer]


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    ``tokenizer_file`` is a sentencepiece ``.model`` or a tokenizers ``.json``; begin, end and
    other special tokens are not added. ``cache_dir`` is a folder that all executors reach; it
    is made if absent. Null counts as an empty text. Repeated rows and a null ``doc_id`` are
    kept as they are, and other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    kind, tokenizer = tokenizer_file.rsplit(".", 1)[-1], hashlib.sha256(content).hexdigest()
    shared = spark.sparkContext.broadcast(content)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    keyed = materialize(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text_sha256"))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache_dir)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == tokenizer)
    missing = keyed.groupBy("text_sha256").agg(F.min(F.coalesce("doc_id", F.lit(0))).alias("one")).join(stored, "text_sha256", "left_anti")
    # One document of each missing text brings the text along.
    to_encode = texts.withColumn("one", F.coalesce("doc_id", F.lit(0))).join(missing.hint("shuffle_hash"), ["text_sha256", "one"], "left_semi")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer, kind, shared.value)
        for batch in batches:
            for low, high in row_slices(batch["text"]):
                part = batch.slice(low, high - low)
                counts = pa.array(count(part["text"].to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part["text_sha256"], counts], ["text_sha256", "n_tokens"])

    counted = to_encode.select("text_sha256", "text").mapInArrow(encode, "text_sha256 string, n_tokens long")
    counted.select(F.lit(tokenizer).alias("tokenizer"), "text_sha256", "n_tokens").write.mode("append").parquet(cache_dir)

    # A text can be in the table twice if two runs counted it at the same time.
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == tokenizer)
    counts = counts.groupBy("text_sha256").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "text_sha256").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
