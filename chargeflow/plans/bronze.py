"""Bronze layer: the CSV export files as one typed message log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.plans.session import use_utc
from chargeflow.sources.export_csv import (
    csv_field_count,
    ends_inside_quote,
    parse_export_lines,
    read_export_lines,
)
from chargeflow.sources.store import read_table, shared_work_dir, write_table
from chargeflow.sources.tables import read_input_table

EXPECTED_FIELDS = 6


def ingest_exports(
    spark: SparkSession,
    export_location: str,
    bronze_dir: str,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Parse every export file under ``export_location`` and store it as the bronze table.

    Each run publishes a complete new version of the table, so a run stopped midway and
    then repeated leaves the same table as one clean run. With ``quarantine_dir`` the
    malformed lines of the same files are stored there as well. Returns the stored table.
    """
    # Rows are clustered by kind inside each file (a local sort, no shuffle), so Parquet
    # row-group statistics let each silver job skip the row groups of other kinds.
    lines = read_export_lines(spark, export_location)
    log = parse_export_lines(lines).sortWithinPartitions("action", "message_type")
    write_table(log, bronze_dir)
    if quarantine_dir is not None:
        write_table(malformed_lines(lines), quarantine_dir)
    return read_table(spark, bronze_dir)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Export lines that do not hold exactly six fields or end inside an open quote.

    ``lines`` has ``file_name, line_no, line``; line 1 of each file (the header) and empty
    lines are not messages and are never reported.
    """
    counted = lines.where((F.col("line_no") != 1) & (F.col("line") != "")).select(
        "file_name",
        "line_no",
        csv_field_count(F.col("line")).alias("fields"),
        "line",
        ends_inside_quote(F.col("line")).alias("_open"),
    )
    return counted.where((F.col("fields") != EXPECTED_FIELDS) | F.col("_open")).select(
        "file_name", "line_no", "fields", "line"
    )


def quarantine_export_lines(spark: SparkSession, tables_root: str) -> DataFrame:
    """Quarantine the malformed lines of the recorded export (``cp_log_lines``).

    The quarantine is stored beside where the bronze table of the same run goes.
    """
    use_utc(spark)
    lines = read_input_table(spark, tables_root, "cp_log_lines").dropDuplicates(
        ["file_name", "line_no"]
    )
    quarantine_dir = f"{shared_work_dir(spark, 'bronze')}/bronze_quarantine"
    write_table(malformed_lines(lines), quarantine_dir)
    return read_table(spark, quarantine_dir)
