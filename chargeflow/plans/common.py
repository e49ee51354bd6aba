"""Inputs shared by the reports: the decoded log, the session table, the current registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import decode, sessions
from chargeflow.plans.session import use_utc
from chargeflow.sources.tables import read_input_table, read_message_log

REGISTRY_COLUMNS = [
    "charge_point_id",
    "site_id",
    "vendor",
    "model",
    "firmware_version",
    "max_power_kw",
    "connector_count",
    "current_type",
    "commissioned_at",
    "updated_at",
    "is_public",
    "notes",
]


def message_log(spark: SparkSession, tables_root: str) -> DataFrame:
    use_utc(spark)
    return read_message_log(spark, tables_root)


def session_table(log: DataFrame) -> DataFrame:
    """The session table computed from a message log, without storing anything."""
    starts = sessions.start_pairs(decode.start_responses(log), decode.start_requests(log))
    power = decode.total_power_samples(decode.meter_samples(log))
    parking = sessions.parking_time(sessions.idle_run_durations(sessions.power_state_runs(power)))
    return sessions.charge_sessions(decode.stop_requests(log), starts, parking)


def distinct_sessions(spark: SparkSession, tables_root: str, stored: DataFrame | None = None) -> DataFrame:
    """Distinct rows of the session table; identical rows count once in the reports.

    ``stored`` is a session table built before; without it, the sessions come from the raw log.
    """
    return (session_table(message_log(spark, tables_root)) if stored is None else stored).distinct()


def latest_registry(charge_points: DataFrame) -> DataFrame:
    """One current row per charger (latest ``updated_at``) plus ``versions``, the number of
    distinct rows recorded for it. An aggregation, so a charger with many versions never
    needs one task to sort them all."""
    row = F.struct(*[F.col(c) for c in REGISTRY_COLUMNS])
    return (
        charge_points.groupBy("charge_point_id")
        .agg(
            F.max_by(row, F.col("updated_at")).alias("_row"),
            F.count_distinct(row).alias("versions"),
        )
        .select("_row.*", "versions")
    )


def registry(spark: SparkSession, tables_root: str) -> DataFrame:
    use_utc(spark)
    return latest_registry(read_input_table(spark, tables_root, "charge_points"))


def with_site(df: DataFrame, current_registry: DataFrame) -> DataFrame:
    """Add the ``site_id`` of each row's charger; NULL for unregistered or NULL chargers."""
    sites = current_registry.select(
        F.col("charge_point_id").alias("_registered_id"), "site_id"
    )
    return df.join(sites, df["charge_point_id"] == sites["_registered_id"], "left").drop(
        "_registered_id"
    )


def sessions_with_site(spark: SparkSession, tables_root: str, stored: DataFrame | None = None) -> DataFrame:
    return with_site(distinct_sessions(spark, tables_root, stored), registry(spark, tables_root))


def normalised_tag(tag):
    """Charging-card ids compare without case and surrounding white space."""
    return F.upper(F.regexp_replace(tag, r"^\s+|\s+$", ""))
