"""The current status of every connector, kept from status reports in the live log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import decode
from chargeflow.streaming.source import log_stream, run_to_end
from chargeflow.streaming.upserts import stored_batches, write_batch_updates

KEYS = ["charge_point_id", "connector_id"]
SCHEMA = "charge_point_id string, connector_id int, status string, status_time timestamp"


def stream_connector_state(
    spark: SparkSession,
    log_location: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> None:
    """Upsert the latest report (by event time) of every connector as reports arrive.

    Each batch stores the latest report of the connectors it brings; :func:`connector_state_table`
    takes the latest of those. A report arriving late with an older time therefore never replaces
    a newer one, and no state is held between batches but the stored reports.
    """
    reports = decode.status_reports(log_stream(spark, log_location, files_per_batch))
    reports = reports.select(*KEYS, "status", F.col("timestamp").alias("status_time"))
    store = write_batch_updates(output_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store(_latest(batch), batch_id)

    run_to_end(reports.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(upsert), max_batches)


def _latest(reports: DataFrame) -> DataFrame:
    """Each connector's report with the largest event time; the largest status text among reports at that time.

    Incomplete reports are passed over while grouping: a filter before it would decode each body once more for
    every field that it tests.
    """
    complete = F.col("status").isNotNull() & F.col("status_time").isNotNull()
    latest = F.max(F.when(complete, F.struct("status_time", "status"))).alias("_r")
    found = reports.groupBy(*KEYS).agg(latest).where(F.col("_r").isNotNull() & F.col("connector_id").isNotNull())
    return found.select(*KEYS, "_r.status", "_r.status_time")


def connector_state_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest report of every connector, over all batches so far."""
    stored = stored_batches(spark, output_dir)
    return spark.createDataFrame([], SCHEMA) if stored is None else _latest(stored)
