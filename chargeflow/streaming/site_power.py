"""Live five-minute average power per site, however late a sample arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import decode
from chargeflow.operators.materialize import materialize
from chargeflow.plans.common import with_site
from chargeflow.streaming.source import log_stream, run_to_end
from chargeflow.streaming.upserts import stored_batches, write_batch_updates

KEYS = ["site_id", "window_start"]
SCHEMA = "site_id bigint, window_start timestamp, samples bigint, mean_w double"


def stream_site_power(
    spark: SparkSession,
    log_location: str,
    current_registry: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> None:
    """Keep per-site five-minute sample counts and sums of power as samples arrive.

    Windows are UTC five-minute intervals of the reading time. Each batch stores what it adds to
    its windows, so no state is held between batches, and neither a late sample nor a charger
    whose clock runs ahead makes another sample go missing. The registry is a fixed table,
    computed once and joined to each batch.
    """
    samples = decode.total_power_samples(decode.meter_samples(log_stream(spark, log_location, files_per_batch)))
    usable = samples.where(F.col("timestamp").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    store = write_batch_updates(output_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        windows = batch.groupBy("site_id", F.window("timestamp", "5 minutes").alias("w"))
        sums = windows.agg(F.count(F.lit(1)).alias("samples"), F.sum("value").alias("total_w"))
        store(sums.select("site_id", F.col("w.start").alias("window_start"), "samples", "total_w"), batch_id)

    writer = with_site(usable, materialize(current_registry)).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add)
    run_to_end(writer, max_batches)


def site_power_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Samples and mean power of every window, over all batches so far."""
    added = stored_batches(spark, output_dir)
    if added is None:
        return spark.createDataFrame([], SCHEMA)
    samples = F.sum("samples")
    return added.groupBy(*KEYS).agg(samples.alias("samples"), (F.sum("total_w") / samples).alias("mean_w"))
