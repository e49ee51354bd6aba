"""Charging sessions: start pairing, measures per stop message, and parking time.

Join semantics are those of the session table:

* starts are start responses left-joined to start requests on ``message_id``;
* every stop request is kept and left-joined to starts on ``transaction_id``; the charger,
  transaction id, meter start and start time come from the start side, so a stop without a
  start keeps only its own meter stop and stop time;
* repeated keys multiply rows, NULL keys never match, nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.numbers import round2
from chargeflow.functions.time import epoch_seconds
from chargeflow.operators.runs import DEFAULT_CHUNK_SECONDS, state_runs

SESSION_COLUMNS = [
    "charge_point_id",
    "transaction_id",
    "meter_start",
    "meter_stop",
    "start_timestamp",
    "stop_timestamp",
    "total_time",
    "total_energy",
    "total_parking_time",
]


def start_pairs(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Each start response with the meter start and start time of its request(s)."""
    resp = responses.select("message_id", "charge_point_id", "transaction_id")
    req = requests.select(
        "message_id", "meter_start", F.col("timestamp").alias("start_timestamp")
    )
    return resp.join(req, "message_id", "left").select(
        "charge_point_id", "transaction_id", "meter_start", "start_timestamp"
    )


def session_duration(start: Column, stop: Column) -> Column:
    """Hours between two instants: each floored to whole seconds and divided before subtracting."""
    return round2(epoch_seconds(stop) / F.lit(3600) - epoch_seconds(start) / F.lit(3600))


def session_energy(meter_start: Column, meter_stop: Column) -> Column:
    """kWh between two Wh register readings, subtracted in 64 bits."""
    return round2((meter_stop.cast("long") - meter_start.cast("long")) / F.lit(1000))


def _stops_with_starts(stops: DataFrame, starts: DataFrame) -> DataFrame:
    stop = stops.select(
        F.col("transaction_id").alias("stop_transaction_id"),
        "meter_stop",
        F.col("timestamp").alias("stop_timestamp"),
    )
    return stop.join(
        starts, stop["stop_transaction_id"] == starts["transaction_id"], "left"
    )


def session_measures(stops: DataFrame, starts: DataFrame) -> DataFrame:
    """One row per stop request with its session's start, duration and energy."""
    return _stops_with_starts(stops, starts).select(
        "charge_point_id",
        "transaction_id",
        "meter_start",
        "meter_stop",
        "start_timestamp",
        "stop_timestamp",
        session_duration(F.col("start_timestamp"), F.col("stop_timestamp")).alias("total_time"),
        session_energy(F.col("meter_start"), F.col("meter_stop")).alias("total_energy"),
    )


def charging_flag(value: Column) -> Column:
    """1 when the (rounded) power is above zero, NaN included; 0 for zero, negative or NULL."""
    return F.when(value > 0, F.lit(1)).otherwise(F.lit(0))


def power_state_runs(
    power_samples: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Charging and idle runs of each transaction's total-power samples."""
    samples = power_samples.where(
        F.col("transaction_id").isNotNull() & F.col("timestamp").isNotNull()
    ).select("transaction_id", "timestamp", charging_flag(F.col("value")).alias("charging"))
    return state_runs(samples, "transaction_id", "timestamp", "charging", chunk_seconds)


def idle_run_durations(runs: DataFrame) -> DataFrame:
    """Whole seconds from the first to the last sample of every idle run."""
    return runs.where(F.col("charging") == 0).select(
        "transaction_id",
        "run_id",
        (epoch_seconds(F.col("last_timestamp")) - epoch_seconds(F.col("first_timestamp")))
        .cast("long")
        .alias("group_duration"),
    )


def parking_time(idle_runs: DataFrame) -> DataFrame:
    """Hours per transaction spent idle, summed over its idle runs and rounded once."""
    return idle_runs.groupBy("transaction_id").agg(
        round2(F.sum("group_duration") / F.lit(3600)).alias("total_parking_time")
    )


def charge_sessions(
    stops: DataFrame, starts: DataFrame, parking: DataFrame, keep_stop_key: bool = False
) -> DataFrame:
    """The session table: one row per stop request with measures and parking time.

    Parking is joined on the stop's own transaction id, which equals the start side's id
    whenever a start matched; it is kept only for matched stops. All three inputs are then
    keyed by the same column, so the two joins share one partitioning. With
    ``keep_stop_key`` the stop's own transaction id is kept as ``stop_transaction_id``.
    """
    joined = _stops_with_starts(stops, starts).join(
        parking.select(
            F.col("transaction_id").alias("parked_transaction_id"), "total_parking_time"
        ),
        F.col("stop_transaction_id") == F.col("parked_transaction_id"),
        "left",
    )
    return joined.select(
        "charge_point_id",
        "transaction_id",
        "meter_start",
        "meter_stop",
        "start_timestamp",
        "stop_timestamp",
        session_duration(F.col("start_timestamp"), F.col("stop_timestamp")).alias("total_time"),
        session_energy(F.col("meter_start"), F.col("meter_stop")).alias("total_energy"),
        F.when(F.col("transaction_id").isNotNull(), F.col("total_parking_time")).alias(
            "total_parking_time"
        ),
        *(["stop_transaction_id"] if keep_stop_key else []),
    )
