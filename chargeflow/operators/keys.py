"""Packing grouping keys into one struct column.

A struct of the key columns is never NULL itself, and two structs are equal when their
fields are equal with NULL matching NULL. Packing lets a NULL key (an unknown charger, say)
form a group of its own through windows and plain equi-joins, and every step that
partitions on the packed column reuses the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "_key"


def pack(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    return df.select(
        F.struct(*[F.col(k) for k in keys]).alias(KEY), *[c for c in df.columns if c not in keys]
    )


def unpack(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(
        *[F.col(KEY).getField(k).alias(k) for k in keys], *[c for c in df.columns if c != KEY]
    )
