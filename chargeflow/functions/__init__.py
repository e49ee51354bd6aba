"""Column expressions shared by the jobs."""

from chargeflow.functions.time import (
    epoch_seconds,
    parse_instant,
    quarter_hour_start,
    utc_date,
    utc_hour,
    utc_iso_week_monday,
    utc_month_start,
)
from chargeflow.functions.numbers import int_text, round2

__all__ = [
    "epoch_seconds",
    "parse_instant",
    "quarter_hour_start",
    "utc_date",
    "utc_hour",
    "utc_iso_week_monday",
    "utc_month_start",
    "int_text",
    "round2",
]
