"""Gold layer: one session record per stop message, with duration, energy and parking time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeflow.operators import decode, sessions
from chargeflow.operators.kinds import METER_REQUEST, START_REQUEST, START_RESPONSE, STOP_REQUEST
from chargeflow.plans.session import use_utc
from chargeflow.plans.silver import read_silver_tables, write_silver_tables
from chargeflow.sources.store import read_table, shared_work_dir, write_table
from chargeflow.sources.tables import read_message_log


def sessions_from_silver(silver: dict[str, DataFrame]) -> DataFrame:
    """The session table from the four silver tables."""
    starts = sessions.start_pairs(silver[START_RESPONSE.table], silver[START_REQUEST.table])
    power = decode.total_power_samples(silver[METER_REQUEST.table])
    parking = sessions.parking_time(
        sessions.idle_run_durations(sessions.power_state_runs(power))
    )
    return sessions.charge_sessions(silver[STOP_REQUEST.table], starts, parking)


def write_gold(spark: SparkSession, silver_root: str, gold_dir: str) -> DataFrame:
    """Read the stored silver tables, store the session table and return it."""
    write_table(sessions_from_silver(read_silver_tables(spark, silver_root)), gold_dir)
    return read_table(spark, gold_dir)


def gold_charge_sessions(spark: SparkSession, tables_root: str) -> DataFrame:
    """Silver tables from the message log, then the session table from the stored silver."""
    use_utc(spark)
    root = shared_work_dir(spark, "gold")
    write_silver_tables(read_message_log(spark, tables_root), f"{root}/silver")
    return write_gold(spark, f"{root}/silver", f"{root}/gold")
