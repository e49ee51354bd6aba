"""The charging sessions in progress, kept from the live log for control rooms and driver apps.

A session's facts come in any order, in several kinds of message: its start request names the
start time, the response to it the transaction, samples the power and energy, a stop its end. Each
micro-batch stores its facts summed up by charger, message and transaction, and a reader sums up
those of all batches. Every sum is a minimum or a maximum, so repeated and late messages change
nothing, and the fact that a session has stopped is never forgotten.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import decode
from chargeflow.plans.expected_sql import METER_SAMPLES, START_REQUESTS, START_RESPONSES, STOP_REQUESTS
from chargeflow.streaming.source import log_stream, run_to_end
from chargeflow.streaming.upserts import stored_batches, write_batch_updates

SESSION = ["charge_point_id", "transaction_id"]
# A start request has no transaction id; a stop or sample has no message id here.
KEYS = [*SESSION, "message_id"]
FACTS = {
    "start_timestamp": "timestamp",
    "accepted": "boolean",
    "stopped": "boolean",
    "last_reading": "timestamp",
    "power": "struct<timestamp: timestamp, value: double>",
    "highest_register": "double",
    "lowest_register": "double",
}
SCHEMA = "charge_point_id string, transaction_id int, message_id string, " + ", ".join(f"{c} {t}" for c, t in FACTS.items())


def _facts(rows: DataFrame, by_message: bool, **known: Column) -> DataFrame:
    charger = F.upper(F.regexp_replace("charge_point_id", r"^\s+|\s+$", ""))
    transaction = F.col("transaction_id") if "transaction_id" in rows.columns else F.lit(None)
    message = F.col("message_id") if by_message else F.lit(None)
    return rows.select(
        charger.alias("charge_point_id"),
        transaction.cast("int").alias("transaction_id"),
        message.cast("string").alias("message_id"),
        *[known.get(c, F.lit(None)).cast(t).alias(c) for c, t in FACTS.items()],
    ).where(F.col("charge_point_id").isNotNull())


def session_facts(log: DataFrame) -> DataFrame:
    """What each message of the log says about sessions."""
    value, time = F.col("value"), F.col("timestamp")
    readings = decode.meter_samples(log).where(
        F.col("transaction_id").isNotNull()
        & F.col("phase").isNull()
        & F.col("measurand").isin(decode.TOTAL_POWER, decode.ENERGY_REGISTER)
        & time.isNotNull()
        & (F.abs(value) < math.inf)
    )
    power = F.when(F.col("measurand") == decode.TOTAL_POWER, F.struct(time.alias("timestamp"), value.alias("value")))
    register = F.when(F.col("measurand") == decode.ENERGY_REGISTER, value)
    accepted = decode.start_responses(log).where((F.col("id_tag_info_status") == "Accepted") & F.col("transaction_id").isNotNull())
    stops = decode.stop_requests(log).where(F.col("transaction_id").isNotNull())
    return (
        _facts(decode.start_requests(log), True, start_timestamp=time)
        .unionByName(_facts(accepted, True, accepted=F.lit(True)))
        .unionByName(_facts(stops, False, stopped=F.lit(True)))
        .unionByName(_facts(readings, False, last_reading=time, power=power, highest_register=register, lowest_register=register))
    )


def _summed_up(facts: DataFrame) -> DataFrame:
    """The facts by ``KEYS``."""
    lowest = {"start_timestamp", "lowest_register"}
    return facts.groupBy(*KEYS).agg(*[(F.min if c in lowest else F.max)(c).alias(c) for c in FACTS])


def stream_live_sessions(
    spark: SparkSession,
    log_location: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> None:
    """Update the facts stored under ``output_dir`` as messages arrive; :func:`live_sessions` lists the sessions."""
    store = write_batch_updates(output_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        store(_summed_up(batch), batch_id)

    facts = session_facts(log_stream(spark, log_location, files_per_batch))
    run_to_end(facts.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add), max_batches)


def live_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per accepted session without a stop, as of the last batch.

    ``start_timestamp`` is NULL until the start request is there. ``power`` is the latest value in the
    unit that the charger uses, ``energy_kwh`` the growth of its energy register.
    """
    stored = stored_batches(spark, output_dir)
    facts = spark.createDataFrame([], SCHEMA) if stored is None else _summed_up(stored)
    accepted = facts.where("accepted").select(*KEYS)
    requests = facts.where("transaction_id IS NULL").select("charge_point_id", "message_id", "start_timestamp")
    started = accepted.join(requests, ["charge_point_id", "message_id"], "left").groupBy(*SESSION).agg(F.min("start_timestamp").alias("start_timestamp"))
    known = facts.where("transaction_id IS NOT NULL AND message_id IS NULL").drop("message_id", "start_timestamp")
    live = started.join(known, SESSION, "left").where("stopped IS NULL")
    energy = (F.col("highest_register") - F.col("lowest_register")) / 1000
    return live.select(*SESSION, "start_timestamp", "last_reading", F.col("power.value").alias("power"), energy.alias("energy_kwh"))


_CHARGER = r"upper(regexp_replace(charge_point_id, '^\s+|\s+$', '', 'g')) AS charger"

LIVE_SESSIONS_SQL = f"""
WITH q AS (SELECT *, {_CHARGER} FROM ({START_REQUESTS})),
r AS (SELECT *, {_CHARGER} FROM ({START_RESPONSES}) WHERE id_tag_info_status = 'Accepted' AND transaction_id IS NOT NULL),
p AS (SELECT *, {_CHARGER} FROM ({STOP_REQUESTS})),
m AS (SELECT *, {_CHARGER} FROM ({METER_SAMPLES}) WHERE phase IS NULL AND timestamp IS NOT NULL AND isfinite(value)
  AND measurand IN ('Power.Active.Import', 'Energy.Active.Import.Register')),
live AS (SELECT r.charger, r.transaction_id, min(q.timestamp) AS start_timestamp
  FROM r LEFT JOIN q ON q.message_id = r.message_id AND q.charger = r.charger
  WHERE r.charger IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM p WHERE p.charger = r.charger AND p.transaction_id = r.transaction_id)
  GROUP BY ALL),
readings AS (SELECT charger, transaction_id, max(timestamp) AS last_reading,
  arg_max(value, (timestamp, value)) FILTER (measurand = 'Power.Active.Import') AS power,
  (max(value) FILTER (measurand LIKE 'Energy%') - min(value) FILTER (measurand LIKE 'Energy%')) / 1000 AS energy_kwh
  FROM m GROUP BY ALL)
SELECT charger AS charge_point_id, transaction_id, start_timestamp, last_reading, power, energy_kwh
FROM live LEFT JOIN readings USING (charger, transaction_id)
"""
