"""Jobs over the ``documents`` table, each a function of a session and the tables' folder.

The operators return texts, ids and files; these jobs report on them with one small row per
document: counts, decisions and digests that two runs or two systems can compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm import byte_bpe, decontamination, exact_dedup, language_id, ngram_join, packing, substring_dedup, token_counts, token_files, toxicity, whitening
from chargeflow.llm.labelled import remainder
from chargeflow.llm.texts import read_documents
from chargeflow.sources.store import shared_cache_dir, shared_work_dir


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Words that each document repeats from earlier ones, and what is left of its text."""
    kept = substring_dedup.remove_repeated_passages(read_documents(spark, tables_root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out of training to measure accuracy."""
    docs = read_documents(spark, tables_root)
    held_out = remainder(4) == 2
    network = language_id.fit(docs, ~held_out)
    return language_id.predict(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_root: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    items = spark.read.parquet(f"{tables_root}/benchmark.parquet")
    return decontamination.find_benchmark_items(read_documents(spark, tables_root), items)


def document_token_counts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Tokens of each document, and which documents exceed a context of 4,096 tokens.

    Texts that an earlier run has counted are looked up, not encoded again.
    """
    cache = shared_cache_dir(spark, "token_counts")
    return token_counts.count_tokens(read_documents(spark, tables_root), tokenizer_path("piece_bpe_32k.model"), cache)


def document_toxicity(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each document's toxicity and toxic spans; a fifth of the documents is held out of training."""
    docs, labels = read_documents(spark, tables_root), spark.read.parquet(f"{tables_root}/labels.parquet")
    held_out = remainder(5) == 0
    scored = toxicity.score(docs, toxicity.fit(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def token_file_index(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place and checksum."""
    folder = shared_work_dir(spark, "token_files")
    token_files.write_token_files(read_documents(spark, tables_root), tokenizer_path("byte_bpe_50k.json"), folder, end_id=2)
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def duplicate_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return exact_dedup.exact_duplicates(read_documents(spark, tables_root))


def similar_document_groups(spark: SparkSession, tables_root: str) -> DataFrame:
    """Documents linked by the similarity of their four-word shingles."""
    return ngram_join.similar_documents(read_documents(spark, tables_root))


def token_digests(spark: SparkSession, tables_root: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes that they decode to."""
    encoded = byte_bpe.encode_and_decode(read_documents(spark, tables_root), tokenizer_path("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each embedding along the four largest principal components, scaled to unit variance."""
    white = whitening.whiten(spark.read.parquet(f"{tables_root}/embeddings.parquet"), components=4)
    return white.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def packed_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 4,096 tokens."""
    docs = read_documents(spark, tables_root)
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), capacity=4096, end_id=1, with_ids=False)
