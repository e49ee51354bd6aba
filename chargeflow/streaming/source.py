"""The message log as a stream."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chargeflow.sources.tables import LOG_COLUMNS

LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOG_COLUMNS])

#: Spark skips files dated longer than this before the newest one. Copies can carry any date
#: since 1970, so the span is longer than that.
MAX_FILE_AGE = "73000d"


def log_stream(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files that arrive under ``location`` (oldest first), however old their dates."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


@contextmanager
def state_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams started inside deal their state over at most so many partitions; a resumed stream keeps its number."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_to_end(writer, max_batches: int | None = None):
    """Run a configured ``DataStreamWriter`` over everything available, then stop.

    With ``max_batches`` the query is stopped after that many batches instead, as a crash
    would; a later run resumes from the checkpoint.
    """
    if max_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while query.isActive:
            progress = query.recentProgress
            done = sum(1 for p in progress if p.get("numInputRows", 0) > 0)
            if done >= max_batches:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()
    return query
