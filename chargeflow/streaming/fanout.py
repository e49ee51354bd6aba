"""Route and decode the live log into the four silver tables, exactly once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.plans.silver import DECODERS
from chargeflow.streaming.source import log_stream, run_to_end


def stream_silver_tables(
    spark: SparkSession,
    log_location: str,
    silver_root: str,
    checkpoint_root: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> None:
    """Append each arriving batch to the four silver tables under ``silver_root``.

    One file-sink query per table: the sink's commit log makes every batch land exactly
    once, and the checkpoint lets a restarted job resume after the last committed batch. The
    queries run side by side, so that one's bookkeeping does not leave the cluster idle.
    """

    def run(name: str) -> None:
        stream = DECODERS[name](log_stream(spark, log_location, files_per_batch))
        writer = (
            stream.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .option("path", f"{silver_root}/{name}")
            .outputMode("append")
        )
        run_to_end(writer, max_batches)

    with ThreadPoolExecutor(max_workers=len(DECODERS)) as pool:
        list(pool.map(run, DECODERS))


def stored_row_counts(spark: SparkSession, silver_root: str) -> DataFrame:
    """Rows in each stored silver table (only committed files are read)."""
    counts = None
    for name, decoder in DECODERS.items():
        path = f"{silver_root}/{name}"
        schema = decoder(spark.createDataFrame([], "message_id string, message_type string, "
                                                   "charge_point_id string, action string, "
                                                   "write_timestamp string, body string")).schema
        table = spark.read.schema(schema).parquet(path)
        one = table.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts
