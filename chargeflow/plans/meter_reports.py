"""Reports over the decoded meter samples: sampling, registers, integrals, phases, voltage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.time import epoch_seconds
from chargeflow.operators import decode
from chargeflow.operators.decode import ENERGY_REGISTER, TOTAL_POWER
from chargeflow.operators.materialize import materialize
from chargeflow.operators.sequences import with_previous
from chargeflow.plans.common import message_log
from chargeflow.plans.expected_sql import METER_SAMPLES, STOP_REQUESTS, TOTAL_POWER_SAMPLES


def _samples(spark, tables_root) -> DataFrame:
    return decode.meter_samples(message_log(spark, tables_root))


def _valued(samples: DataFrame, measurand: str) -> DataFrame:
    """Samples of one measurand with a transaction, a time and a real (non-NaN) value."""
    return samples.where(
        (F.col("measurand") == measurand)
        & F.col("transaction_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("value").isNotNull()
        & ~F.isnan("value")
    )


def sample_gaps(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per transaction: power sample count, time range and the longest gap between samples."""
    power = materialize(
        decode.total_power_samples(_samples(spark, tables_root))
        .where(F.col("transaction_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("transaction_id", "timestamp")
    )
    summary = power.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    times = power.select("transaction_id", "timestamp").distinct()
    gaps = (
        with_previous(times, ["transaction_id"], "timestamp", [], ["timestamp"])
        .where(F.col("prev_timestamp").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.max(epoch_seconds(F.col("timestamp")) - epoch_seconds(F.col("prev_timestamp")))
            .cast("long")
            .alias("max_gap_seconds")
        )
    )
    return summary.join(gaps, "transaction_id", "left")


SAMPLE_GAPS_SQL = f"""
WITH p AS (SELECT * FROM ({TOTAL_POWER_SAMPLES}) WHERE transaction_id IS NOT NULL AND timestamp IS NOT NULL),
d AS (SELECT DISTINCT transaction_id, timestamp FROM p),
g AS (SELECT transaction_id, epoch_us(timestamp) // 1000000
        - epoch_us(lag(timestamp) OVER (PARTITION BY transaction_id ORDER BY timestamp)) // 1000000 AS gap FROM d)
SELECT s.*, (SELECT max(gap) FROM g WHERE g.transaction_id = s.transaction_id)::BIGINT AS max_gap_seconds
FROM (SELECT transaction_id, count(*)::BIGINT AS samples, min(timestamp) AS first_timestamp,
        max(timestamp) AS last_timestamp FROM p GROUP BY transaction_id) s
"""


def register_monotonicity(spark: SparkSession, tables_root: str) -> DataFrame:
    """Energy-register readings lower than the reading just before them in the transaction."""
    registers = _valued(_samples(spark, tables_root), ENERGY_REGISTER).where(F.col("phase").isNull())
    ordered = with_previous(
        registers.select("transaction_id", "timestamp", "value"),
        ["transaction_id"], "timestamp", ["value"], ["value"],
    )
    return ordered.where(F.col("value") < F.col("prev_value")).select(
        "transaction_id", "timestamp", F.col("prev_value").alias("previous_value"), "value"
    )


_REGISTERS_SQL = f"""
(SELECT * FROM ({METER_SAMPLES}) WHERE measurand = 'Energy.Active.Import.Register' AND phase IS NULL
   AND transaction_id IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL AND NOT isnan(value))
"""

REGISTER_MONOTONICITY_SQL = f"""
SELECT transaction_id, timestamp, previous_value, value FROM (
  SELECT transaction_id, timestamp, value,
    lag(value) OVER (PARTITION BY transaction_id ORDER BY timestamp, value) AS previous_value
  FROM {_REGISTERS_SQL}
) WHERE value < previous_value
"""


def meter_stop_reconciliation(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each stop's meter reading against the last energy-register sample of its transaction."""
    log = message_log(spark, tables_root)
    stops = (
        decode.stop_requests(log)
        .where(F.col("transaction_id").isNotNull() & F.col("meter_stop").isNotNull())
        .select("transaction_id", "meter_stop")
        .distinct()
    )
    last = (
        _valued(decode.meter_samples(log), ENERGY_REGISTER)
        .where(F.col("phase").isNull())
        .groupBy("transaction_id")
        .agg(F.max_by("value", F.struct("timestamp", "value")).alias("last_register"))
    )
    return stops.join(last, "transaction_id", "left").select(
        "transaction_id", "meter_stop", "last_register",
        (F.col("meter_stop") - F.col("last_register")).alias("difference_wh"),
    )


METER_STOP_RECONCILIATION_SQL = f"""
WITH s AS (SELECT DISTINCT transaction_id, meter_stop FROM ({STOP_REQUESTS})
           WHERE transaction_id IS NOT NULL AND meter_stop IS NOT NULL),
l AS (SELECT transaction_id, arg_max(value, (timestamp, value)) AS last_register FROM {_REGISTERS_SQL} GROUP BY 1)
SELECT s.transaction_id, s.meter_stop, l.last_register, s.meter_stop - l.last_register AS difference_wh
FROM s LEFT JOIN l ON s.transaction_id = l.transaction_id
"""


def session_soc_progress(spark: SparkSession, tables_root: str) -> DataFrame:
    """State of charge at the first and last reading of each transaction that reports it."""
    return (
        _valued(_samples(spark, tables_root), "SoC")
        .groupBy("transaction_id")
        .agg(
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.min_by("value", F.struct("timestamp", "value")).alias("soc_start"),
            F.max_by("value", F.struct("timestamp", "value")).alias("soc_end"),
        )
        .withColumn("soc_gain", F.col("soc_end") - F.col("soc_start"))
    )


SESSION_SOC_PROGRESS_SQL = f"""
SELECT transaction_id, min(timestamp) AS first_time, max(timestamp) AS last_time,
  arg_min(value, (timestamp, value)) AS soc_start, arg_max(value, (timestamp, value)) AS soc_end,
  arg_max(value, (timestamp, value)) - arg_min(value, (timestamp, value)) AS soc_gain
FROM ({METER_SAMPLES}) WHERE measurand = 'SoC' AND transaction_id IS NOT NULL AND timestamp IS NOT NULL
  AND value IS NOT NULL AND NOT isnan(value)
GROUP BY transaction_id
"""


def energy_vs_power_integral(spark: SparkSession, tables_root: str) -> DataFrame:
    """Metered energy of each transaction against the trapezoid integral of its power."""
    samples = materialize(
        _samples(spark, tables_root)
        .where(F.col("phase").isNull() & F.col("measurand").isin(ENERGY_REGISTER, TOTAL_POWER))
        .select("transaction_id", "timestamp", "measurand", "phase", "value")
    )
    metered = (
        _valued(samples, ENERGY_REGISTER)
        .groupBy("transaction_id")
        .agg(
            F.min_by("value", F.struct("timestamp", "value")).alias("_first"),
            F.max_by("value", F.struct("timestamp", "value")).alias("_last"),
            F.count_distinct("timestamp").alias("_times"),
        )
        .select(
            "transaction_id",
            F.when(F.col("_times") >= 2, (F.col("_last") - F.col("_first")) / 1000).alias("metered_kwh"),
        )
    )
    power = (
        _valued(samples, TOTAL_POWER)
        .groupBy("transaction_id", "timestamp")
        .agg(F.avg("value").alias("w"))
    )
    steps = with_previous(power, ["transaction_id"], "timestamp", [], ["timestamp", "w"]).where(
        F.col("prev_timestamp").isNotNull()
    )
    seconds = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(1_000_000)
    integrated = steps.groupBy("transaction_id").agg(
        (F.sum((F.col("w") + F.col("prev_w")) / 2 * seconds) / F.lit(3_600_000)).alias("integrated_kwh")
    )
    power_ids = power.select("transaction_id").distinct()
    both = metered.join(power_ids, "transaction_id", "full").join(integrated, "transaction_id", "left")
    return both.select(
        "transaction_id", "metered_kwh", "integrated_kwh",
        (F.col("metered_kwh") - F.col("integrated_kwh")).alias("difference_kwh"),
    )


ENERGY_VS_POWER_INTEGRAL_SQL = f"""
WITH m AS (
  SELECT transaction_id, CASE WHEN count(DISTINCT timestamp) >= 2 THEN
    (arg_max(value, (timestamp, value)) - arg_min(value, (timestamp, value))) / 1000 END AS metered_kwh
  FROM {_REGISTERS_SQL} GROUP BY 1
), p AS (
  SELECT transaction_id, timestamp, avg(value) AS w FROM ({METER_SAMPLES})
  WHERE measurand = 'Power.Active.Import' AND phase IS NULL AND transaction_id IS NOT NULL
    AND timestamp IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY 1, 2
), s AS (
  SELECT transaction_id, (w + lag(w) OVER o) / 2 * (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER o)) / 1e6 AS ws
  FROM p WINDOW o AS (PARTITION BY transaction_id ORDER BY timestamp)
), i AS (SELECT transaction_id, sum(ws) / 3600000 AS integrated_kwh FROM s GROUP BY 1),
ids AS (SELECT transaction_id FROM m UNION SELECT transaction_id FROM p)
SELECT ids.transaction_id, m.metered_kwh, i.integrated_kwh, m.metered_kwh - i.integrated_kwh AS difference_kwh
FROM ids LEFT JOIN m ON ids.transaction_id = m.transaction_id LEFT JOIN i ON ids.transaction_id = i.transaction_id
"""


def phase_imbalance(spark: SparkSession, tables_root: str) -> DataFrame:
    """Load imbalance across the three phases at every reading that reports each exactly once."""
    phases = ["L1", "L2", "L3"]
    rows = (
        _samples(spark, tables_root)
        .where(
            (F.col("measurand") == TOTAL_POWER)
            & F.col("phase").isin(*phases)
            & F.col("value").isNotNull()
            & ~F.isnan("value")
        )
        .distinct()
    )
    per_reading = rows.groupBy("message_id", "transaction_id", "timestamp").agg(
        *[F.count_distinct(F.when(F.col("phase") == p, F.col("value"))).alias(f"_n{p}") for p in phases],
        *[F.max(F.when(F.col("phase") == p, F.col("value"))).alias(p.lower()) for p in phases],
    )
    complete = per_reading.where(" AND ".join(f"_n{p} = 1" for p in phases))
    mean = (F.col("l1") + F.col("l2") + F.col("l3")) / 3
    spread = F.greatest("l1", "l2", "l3") - F.least("l1", "l2", "l3")
    return complete.select(
        "message_id", "transaction_id", "timestamp", "l1", "l2", "l3",
        F.when(mean > 0, spread / mean).alias("imbalance"),
    )


PHASE_IMBALANCE_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM ({METER_SAMPLES}) WHERE measurand = 'Power.Active.Import'
    AND phase IN ('L1', 'L2', 'L3') AND value IS NOT NULL AND NOT isnan(value)
), g AS (
  SELECT message_id, transaction_id, timestamp,
    count(DISTINCT value) FILTER (WHERE phase = 'L1') AS n1, count(DISTINCT value) FILTER (WHERE phase = 'L2') AS n2,
    count(DISTINCT value) FILTER (WHERE phase = 'L3') AS n3,
    max(value) FILTER (WHERE phase = 'L1') AS l1, max(value) FILTER (WHERE phase = 'L2') AS l2,
    max(value) FILTER (WHERE phase = 'L3') AS l3
  FROM r GROUP BY message_id, transaction_id, timestamp
)
SELECT message_id, transaction_id, timestamp, l1, l2, l3,
  CASE WHEN (l1 + l2 + l3) / 3 > 0 THEN (greatest(l1, l2, l3) - least(l1, l2, l3)) / ((l1 + l2 + l3) / 3) END AS imbalance
FROM g WHERE n1 = 1 AND n2 = 1 AND n3 = 1
"""


def voltage_out_of_band(spark: SparkSession, tables_root: str, nominal: float = 230.0, band: float = 0.1) -> DataFrame:
    """Voltage readings outside the nominal voltage plus or minus ``band``."""
    low, high = nominal * (1 - band), nominal * (1 + band)
    return (
        _samples(spark, tables_root)
        .where(
            (F.col("measurand") == "Voltage")
            & F.col("value").isNotNull()
            & ~F.isnan("value")
            & ((F.col("value") < low) | (F.col("value") > high))
        )
        .select("message_id", "charge_point_id", "transaction_id", "timestamp", "phase", "value")
    )


VOLTAGE_OUT_OF_BAND_SQL = f"""
SELECT message_id, charge_point_id, transaction_id, timestamp, phase, value FROM ({METER_SAMPLES})
WHERE measurand = 'Voltage' AND value IS NOT NULL AND NOT isnan(value) AND (value < 207 OR value > 253)
"""


def approx_power_quantiles(spark: SparkSession, tables_root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total power per charger.

    ``percentile_approx`` keeps a bounded sketch per charger (rank error about 1/accuracy of
    the sample count), merged map-side, so a busy charger costs no more memory than a quiet one.
    """
    power = decode.total_power_samples(_samples(spark, tables_root)).where(
        F.col("charge_point_id").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], 10_000)
    return (
        power.groupBy("charge_point_id")
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
        .select(
            "charge_point_id", "samples",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )
