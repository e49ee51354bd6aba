"""Session settings every job relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Show and collect timestamps in UTC, the zone all reports are defined in.

    Calendar fields are computed zone-independently anyway; this keeps displayed and
    collected timestamps consistent with them.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
