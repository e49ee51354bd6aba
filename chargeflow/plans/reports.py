"""Session building blocks as standalone queries over the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeflow.operators import decode, sessions
from chargeflow.plans.session import use_utc
from chargeflow.sources.tables import read_message_log


def message_log(spark: SparkSession, tables_root: str) -> DataFrame:
    use_utc(spark)
    return read_message_log(spark, tables_root)


def start_pairs(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each start response with its request's meter start and start time."""
    log = message_log(spark, tables_root)
    return sessions.start_pairs(decode.start_responses(log), decode.start_requests(log))


def session_measures(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each stop message with its session's start, duration and energy."""
    log = message_log(spark, tables_root)
    starts = sessions.start_pairs(decode.start_responses(log), decode.start_requests(log))
    return sessions.session_measures(decode.stop_requests(log), starts)


def total_power_samples(spark: SparkSession, tables_root: str) -> DataFrame:
    """Total active-power samples of the meter messages."""
    return decode.total_power_samples(decode.meter_samples(message_log(spark, tables_root)))


def charging_state_runs(spark: SparkSession, tables_root: str) -> DataFrame:
    """Maximal charging and idle runs of each transaction's power samples."""
    return sessions.power_state_runs(total_power_samples(spark, tables_root))


def idle_run_durations(spark: SparkSession, tables_root: str) -> DataFrame:
    """Length in whole seconds of every idle run."""
    return sessions.idle_run_durations(charging_state_runs(spark, tables_root))


def transaction_parking_time(spark: SparkSession, tables_root: str) -> DataFrame:
    """Hours each transaction spent plugged in but idle."""
    return sessions.parking_time(idle_run_durations(spark, tables_root))
