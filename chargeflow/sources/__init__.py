"""Reading raw exports and stored tables, and writing tables."""

from chargeflow.sources.tables import LOG_COLUMNS, read_input_table
from chargeflow.sources.store import read_table, shared_work_dir, write_table
from chargeflow.sources.export_csv import (
    BRONZE_SCHEMA,
    csv_field_count,
    ends_inside_quote,
    parse_export_lines,
    read_export_lines,
)

__all__ = [
    "LOG_COLUMNS",
    "read_input_table",
    "read_table",
    "shared_work_dir",
    "write_table",
    "BRONZE_SCHEMA",
    "csv_field_count",
    "ends_inside_quote",
    "parse_export_lines",
    "read_export_lines",
]
