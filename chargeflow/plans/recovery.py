"""Sessions whose start or stop message is missing, completed from their meter samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import decode, sessions
from chargeflow.operators.decode import ENERGY_REGISTER
from chargeflow.plans.common import message_log, normalised_tag
from chargeflow.plans.expected_sql import METER_SAMPLES, START_REQUESTS, START_RESPONSES, STOP_REQUESTS, epoch_s, round2

KEYS = ["charge_point_id", "transaction_id"]
RECOVERED = ["start_timestamp", "stop_timestamp", "meter_start", "meter_stop"]


def _charger(rows: DataFrame) -> DataFrame:
    return rows.withColumn("charge_point_id", normalised_tag(F.col("charge_point_id")))


def recover_sessions(start_requests: DataFrame, start_responses: DataFrame, stops: DataFrame, samples: DataFrame) -> DataFrame:
    """Sessions with samples for which a message, or a value in it, is missing.

    A missing time is that of the first or last sample, a missing meter reading the smallest or
    largest energy register. ``estimated`` names the values that no message gave. Sessions still in
    progress appear with their values so far. Charger ids are compared without case.
    """
    asked = _charger(start_requests).join(_charger(start_responses).select("message_id", *KEYS), ["message_id", "charge_point_id"])
    started = asked.groupBy(*KEYS).agg(F.min("timestamp").alias("start_timestamp"), F.min("meter_start").cast("double").alias("meter_start"))
    stopped = _charger(stops).groupBy(*KEYS).agg(F.max("timestamp").alias("stop_timestamp"), F.max("meter_stop").cast("double").alias("meter_stop"))
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    register = F.when((F.col("measurand") == ENERGY_REGISTER) & F.col("phase").isNull() & finite, F.col("value"))
    sampled = _charger(samples).where("timestamp is not null and charge_point_id is not null and transaction_id is not null").groupBy(*KEYS).agg(
        F.min("timestamp").alias("_start_timestamp"), F.max("timestamp").alias("_stop_timestamp"), F.min(register).alias("_meter_start"), F.max(register).alias("_meter_stop")
    )
    found = sampled.join(started, KEYS, "left").join(stopped, KEYS, "left")
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), c) for c in RECOVERED])
    filled = found.withColumn("estimated", missing).where("estimated <> ''").withColumns({c: F.coalesce(c, f"_{c}") for c in RECOVERED})
    return filled.select(
        *KEYS,
        *RECOVERED,
        sessions.session_duration(F.col("start_timestamp"), F.col("stop_timestamp")).alias("total_time"),
        _kwh(F.col("meter_start"), F.col("meter_stop")).alias("total_energy"),
        "estimated",
    )


def _kwh(meter_start: Column, meter_stop: Column) -> Column:
    """kWh between two Wh readings that may have decimals."""
    return sessions.round2((meter_stop - meter_start) / F.lit(1000))


def recovered_sessions(spark: SparkSession, tables_root: str) -> DataFrame:
    """Charging sessions of the message log that lack a start or stop message."""
    log = message_log(spark, tables_root)
    return recover_sessions(decode.start_requests(log), decode.start_responses(log), decode.stop_requests(log), decode.meter_samples(log))


def _own(table: str) -> str:
    return f"(SELECT * REPLACE (upper(trim(charge_point_id)) AS charge_point_id) FROM ({table}))"


_REGISTER = f"CASE WHEN measurand = '{ENERGY_REGISTER}' AND phase IS NULL AND isfinite(value) THEN value END"

RECOVERED_SESSIONS_SQL = f"""
WITH m AS (
  SELECT charge_point_id, transaction_id, min(timestamp) AS t0, max(timestamp) AS t1, min({_REGISTER}) AS e0, max({_REGISTER}) AS e1
  FROM {_own(METER_SAMPLES)} WHERE timestamp IS NOT NULL AND charge_point_id IS NOT NULL AND transaction_id IS NOT NULL GROUP BY 1, 2
), a AS (
  SELECT r.charge_point_id, r.transaction_id, min(q.timestamp) AS t0, min(q.meter_start)::DOUBLE AS e0
  FROM {_own(START_RESPONSES)} r JOIN {_own(START_REQUESTS)} q ON r.message_id = q.message_id AND r.charge_point_id = q.charge_point_id GROUP BY 1, 2
), z AS (SELECT charge_point_id, transaction_id, max(timestamp) AS t1, max(meter_stop)::DOUBLE AS e1 FROM {_own(STOP_REQUESTS)} GROUP BY 1, 2
), f AS (
  SELECT m.charge_point_id, m.transaction_id, coalesce(a.t0, m.t0) AS start_timestamp, coalesce(z.t1, m.t1) AS stop_timestamp,
    coalesce(a.e0, m.e0) AS meter_start, coalesce(z.e1, m.e1) AS meter_stop,
    concat_ws(',', CASE WHEN a.t0 IS NULL THEN 'start_timestamp' END, CASE WHEN z.t1 IS NULL THEN 'stop_timestamp' END,
      CASE WHEN a.e0 IS NULL THEN 'meter_start' END, CASE WHEN z.e1 IS NULL THEN 'meter_stop' END) AS estimated
  FROM m LEFT JOIN a USING (charge_point_id, transaction_id) LEFT JOIN z USING (charge_point_id, transaction_id)
)
SELECT charge_point_id, transaction_id, start_timestamp, stop_timestamp, meter_start, meter_stop,
  {round2(f"{epoch_s('stop_timestamp')} / 3600.0::DOUBLE - {epoch_s('start_timestamp')} / 3600.0::DOUBLE")} AS total_time,
  {round2('(meter_stop - meter_start) / 1000.0::DOUBLE')} AS total_energy, estimated
FROM f WHERE estimated <> ''
"""
