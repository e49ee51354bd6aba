"""Prepare a document corpus for training: five stages, each on what the one before kept.

A stage's result is stored as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chargeflow.llm import corpus_stages
from chargeflow.llm.texts import read_documents
from chargeflow.sources.store import shared_work_dir

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", corpus_stages.keep_known_languages),
    ("exact_dedup", corpus_stages.keep_first_copies),
    ("ngram_join", corpus_stages.keep_one_of_similar),
    ("decontamination", corpus_stages.drop_benchmark_leaks),
    ("byte_bpe", corpus_stages.encode_texts),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Apply all stages to ``documents``; what each one kept stays in the shared working folder."""
    folder, docs = shared_work_dir(spark, "corpus_pipeline"), read_documents(spark, tables_root)
    for name, stage in STAGES:
        stage(spark, docs, tables_root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
