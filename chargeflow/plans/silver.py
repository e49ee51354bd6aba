"""Silver layer: the message log routed into four decoded tables.

``StartTransactionRequest``, ``StartTransactionResponse`` and ``StopTransactionRequest``
hold one row per routed log row; ``MeterValuesRequest`` one row per sampled value. Rows of
any other kind reach no table and nothing is deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import decode
from chargeflow.operators.kinds import METER_REQUEST, START_REQUEST, START_RESPONSE, STOP_REQUEST
from chargeflow.plans.session import use_utc
from chargeflow.sources.store import read_table, shared_work_dir, write_table
from chargeflow.sources.tables import read_message_log

DECODERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    START_REQUEST.table: decode.start_requests,
    START_RESPONSE.table: decode.start_responses,
    STOP_REQUEST.table: decode.stop_requests,
    METER_REQUEST.table: decode.meter_samples,
}


def write_silver_tables(log: DataFrame, silver_root: str) -> DataFrame:
    """Decode ``log`` into the four silver tables under ``silver_root``.

    Returns ``table_name, row_count`` for the four stored tables, counted from storage.
    """
    spark = log.sparkSession
    # four independent jobs: submitted together, they share the cluster instead of queueing
    with ThreadPoolExecutor(max_workers=len(DECODERS)) as pool:
        jobs = [
            pool.submit(write_table, decoder(log), f"{silver_root}/{name}") for name, decoder in DECODERS.items()
        ]
        for job in jobs:
            job.result()
    return silver_row_counts(spark, silver_root)


def read_silver_tables(spark: SparkSession, silver_root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, f"{silver_root}/{name}") for name in DECODERS}


def silver_row_counts(spark: SparkSession, silver_root: str) -> DataFrame:
    counts = None
    for name, table in read_silver_tables(spark, silver_root).items():
        one = table.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def _decode_and_store(spark: SparkSession, tables_root: str, name: str) -> DataFrame:
    use_utc(spark)
    log = read_message_log(spark, tables_root)
    table_dir = f"{shared_work_dir(spark, 'silver')}/{name}"
    write_table(DECODERS[name](log), table_dir)
    return read_table(spark, table_dir)


def start_requests_table(spark: SparkSession, tables_root: str) -> DataFrame:
    """Store and return the decoded start-transaction requests of the message log."""
    return _decode_and_store(spark, tables_root, START_REQUEST.table)


def start_responses_table(spark: SparkSession, tables_root: str) -> DataFrame:
    """Store and return the decoded start-transaction responses of the message log."""
    return _decode_and_store(spark, tables_root, START_RESPONSE.table)


def stop_requests_table(spark: SparkSession, tables_root: str) -> DataFrame:
    """Store and return the decoded stop-transaction requests of the message log."""
    return _decode_and_store(spark, tables_root, STOP_REQUEST.table)


def meter_samples_table(spark: SparkSession, tables_root: str) -> DataFrame:
    """Store and return one typed row per sampled value of the meter-value requests."""
    return _decode_and_store(spark, tables_root, METER_REQUEST.table)


def silver_fanout(spark: SparkSession, tables_root: str) -> DataFrame:
    """Split the message log into the four silver tables; return their row counts."""
    use_utc(spark)
    log = read_message_log(spark, tables_root)
    return write_silver_tables(log, shared_work_dir(spark, "silver"))
