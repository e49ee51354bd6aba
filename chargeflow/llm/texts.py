"""What the text operators share: the two columns they read, and where the tables lie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators.materialize import materialize


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` as a long and ``text`` as a string, without any other column of ``docs``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def read_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    return spark.read.parquet(f"{tables_root}/documents.parquet")


#: Ids (8 bytes each) that are broadcast at most.
MOST_BROADCAST_IDS = 2_000_000


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose values in the columns of ``dropped`` occur there."""
    dropped = materialize(dropped.distinct())
    few = dropped.count() <= MOST_BROADCAST_IDS
    return docs.join(F.broadcast(dropped) if few else dropped, dropped.columns, "left_anti")
