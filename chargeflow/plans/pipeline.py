"""The chained job: export files -> bronze -> four silver tables -> session table.

Every layer reads the stored output of the layer before it, so each layer can be rerun on
its own, and a rerun after a stop at any layer publishes the same tables as a clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeflow.plans.bronze import ingest_exports
from chargeflow.plans.gold import write_gold
from chargeflow.plans.session import use_utc
from chargeflow.plans.silver import write_silver_tables
from chargeflow.sources.store import read_table


def run_chained(spark: SparkSession, export_location: str, output_root: str) -> DataFrame:
    """Run all three layers under ``output_root`` and return the stored session table."""
    use_utc(spark)
    bronze_dir = f"{output_root}/bronze"
    ingest_exports(spark, export_location, bronze_dir, f"{output_root}/bronze_quarantine")
    write_silver_tables(read_table(spark, bronze_dir), f"{output_root}/silver")
    return write_gold(spark, f"{output_root}/silver", f"{output_root}/gold")
