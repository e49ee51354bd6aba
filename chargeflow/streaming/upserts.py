"""Keyed tables kept current from a stream.

Every micro-batch writes its summary per key as a table of its own, named by batch id and
written through the versioned store, so replaying a batch after a restart rewrites the same
rows instead of adding them twice. The current table sums up, per key, the rows of all
batches; nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.sources.store import committed_children, current_version_dir, write_table


def write_batch_updates(updates_dir: str):
    """A function of a batch's summary and its id that stores it under ``updates_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.withColumn("_batch", F.lit(batch_id).cast("long")), f"{updates_dir}/{batch_id:012d}")

    return write


def stored_batches(spark: SparkSession, updates_dir: str) -> DataFrame | None:
    """The rows of all batches stored so far; None before the first."""
    batches = committed_children(spark, updates_dir)
    return spark.read.parquet(*[current_version_dir(spark, f"{updates_dir}/{b}") for b in batches]) if batches else None
