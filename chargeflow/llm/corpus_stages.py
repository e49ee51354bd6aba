"""The stages that prepare a document corpus for training.

Every stage takes ``(spark, docs, tables_root)`` and returns a DataFrame. All but the last return the
columns of ``docs``, so any of them can be left out or run by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm import byte_bpe, decontamination, exact_dedup, language_id, ngram_join
from chargeflow.llm.jobs import tokenizer_path
from chargeflow.llm.texts import without
from chargeflow.operators.materialize import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop texts that are in no language, and name the language of the others.

    A null ``lang`` gets the predicted language; known ones stay. Null and empty texts and those
    without a letter go, as do rows without a ``doc_id``, which no later stage could name. If no
    document has a ``lang`` to learn from, all other texts stay as they are.
    """
    named = docs.where("doc_id is not null")
    found = language_id.with_language(named, language_id.fit(named, F.lit(True)))
    language = F.coalesce("lang", F.nullif("lang_pred", F.lit(language_id.UNKNOWN)))
    return found.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", language).select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Of equal texts keep the document with the smallest id, and one row of repeated ones.

    Null and empty texts are equal. Only digests are compared and moved; the texts stay where
    they are unless a ``doc_id`` is repeated with the same text.
    """
    digest = "_text_digest"
    judged = exact_dedup.exact_duplicates(docs).groupBy("doc_id", F.col("text_sha256").alias(digest))
    judged = materialize(judged.agg(F.max("kept").alias("kept"), F.count("*").alias("n")))
    keyed = docs.withColumn(digest, exact_dedup.normalised_digest(F.col("text")))
    repeated = judged.where(F.col("kept") & (F.col("n") > 1)).select("doc_id", digest)
    single = without(keyed, judged.where(~F.col("kept") | (F.col("n") > 1)).select("doc_id", digest))
    if repeated.isEmpty():
        return single.select(docs.columns)
    merged = keyed.join(repeated, ["doc_id", digest], "left_semi").dropDuplicates(["doc_id", digest])
    return single.unionByName(merged).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Of documents linked by 80 % equal five-word shingles keep the one with the smallest id.

    Null and empty texts are similar to nothing and stay, as do repeated rows of a kept id.
    """
    groups = ngram_join.similar_documents(docs, words=5, percent=80)
    return without(docs, groups.where("doc_id <> component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table; null and empty texts hold none."""
    items = spark.read.parquet(f"{tables_root}/benchmark.parquet")
    return without(docs, decontamination.find_benchmark_items(docs, items).select("doc_id"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Token ids of every document, with the digest of what they decode to.

    Null and empty texts have no ids; repeated rows are encoded as often as they occur.
    """
    encoded = byte_bpe.encode_and_decode(docs, tokenizer_path("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
