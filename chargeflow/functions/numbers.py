"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(value: Column) -> Column:
    """Round to 2 decimals, half away from zero on the decimal text (1.005 -> 1.01)."""
    return F.round(value, 2)


_DOUBLE = r"^(?i:[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity)|nan)\z"


def double_text(text: Column) -> Column:
    """Text in decimal or exponent form, NaN or Infinity as a double; anything else is NULL."""
    return F.when(text.rlike(_DOUBLE), text.try_cast("double"))


def int_text(text: Column) -> Column:
    """Text read as a 32-bit integer; NULL when it is not one."""
    return text.try_cast("int")
