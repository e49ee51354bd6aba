"""Input tables stored as one Parquet dataset per table name under a root location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six envelope columns of the message log, in stored order.
LOG_COLUMNS = ["message_id", "message_type", "charge_point_id", "action", "write_timestamp", "body"]


def read_input_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core before CPU-heavy decoding.

    A large input has far more splits than cores and is returned unchanged. A small one
    (a single file or row group) would otherwise be decoded by one task; it is spread
    round-robin, which costs one shuffle of that small input.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def read_message_log(spark: SparkSession, root: str) -> DataFrame:
    """The message log table ``cp_messages`` under ``root``, ready for decoding."""
    return spread(read_input_table(spark, root, "cp_messages"))
