"""How charging attempts end: which ones deliver energy, and where the others fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import decode, sessions
from chargeflow.plans.common import message_log, registry, with_site
from chargeflow.plans.expected_sql import REGISTRY_LATEST, SESSION_MEASURES, START_REQUESTS, START_RESPONSES, TOTAL_POWER_SAMPLES

OUTCOMES = ["unanswered", "refused", "no_energy", "charged"]


def energised_transactions(log: DataFrame) -> DataFrame:
    """Ids of transactions that drew power in a sample or whose meter rose from start to stop."""
    power = decode.total_power_samples(decode.meter_samples(log))
    drew_power = power.where(F.col("timestamp").isNotNull() & (sessions.charging_flag(F.col("value")) == 1))
    starts = sessions.start_pairs(decode.start_responses(log), decode.start_requests(log))
    metered = sessions.session_measures(decode.stop_requests(log), starts).where("total_energy > 0")
    ids = drew_power.select("transaction_id").unionByName(metered.select("transaction_id"))
    return ids.where("transaction_id is not null").distinct()


def attempt_outcomes(log: DataFrame) -> DataFrame:
    """``message_id, charge_point_id, outcome`` of every start request; copies of one count once.

    An attempt is ``unanswered``, else ``refused`` if no answer accepts the card, else ``charged``
    if energy flowed in an accepted transaction, else ``no_energy``.
    """
    attempts = decode.start_requests(log).select("message_id", "charge_point_id").distinct()
    answers = decode.start_responses(log).where("id_tag_info_status is not null")
    answers = answers.select("message_id", "transaction_id", (F.col("id_tag_info_status") == "Accepted").alias("accepted")).distinct()
    energised = energised_transactions(log).withColumn("energised", F.lit(True))
    # 0 refused, 1 accepted, 2 accepted and charged: the best answer decides.
    rank = F.when(~F.col("accepted"), 0).when(F.col("energised"), 2).otherwise(1)
    best = answers.join(energised, "transaction_id", "left").groupBy("message_id").agg(F.max(rank).alias("best"))
    outcome = F.when(F.col("best").isNull(), "unanswered").when(F.col("best") == 0, "refused").when(F.col("best") == 1, "no_energy").otherwise("charged")
    return attempts.join(best, "message_id", "left").select("message_id", "charge_point_id", outcome.alias("outcome"))


def charging_attempt_outcomes(spark: SparkSession, tables_root: str) -> DataFrame:
    """Charging attempts per site, how many succeed, and where the others fail.

    Attempts at unregistered or unnamed chargers form the group without a site.
    """
    located = with_site(attempt_outcomes(message_log(spark, tables_root)), registry(spark, tables_root))
    counts = located.groupBy("site_id").agg(F.count("*").alias("attempts"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    return counts.withColumn("success_rate", F.col("charged") / F.col("attempts"))


CHARGING_ATTEMPT_OUTCOMES_SQL = f"""
WITH energised AS (
  SELECT transaction_id FROM ({TOTAL_POWER_SAMPLES}) WHERE timestamp IS NOT NULL AND value > 0
  UNION SELECT transaction_id FROM ({SESSION_MEASURES}) WHERE total_energy > 0
), answers AS (
  SELECT * FROM ({START_RESPONSES}) WHERE id_tag_info_status IS NOT NULL
), a AS (
  SELECT DISTINCT message_id, charge_point_id FROM ({START_REQUESTS})
), o AS (
  SELECT charge_point_id, CASE
    WHEN message_id NOT IN (SELECT message_id FROM answers) THEN 'unanswered'
    WHEN message_id NOT IN (SELECT message_id FROM answers WHERE id_tag_info_status = 'Accepted') THEN 'refused'
    WHEN message_id IN (SELECT message_id FROM answers JOIN energised USING (transaction_id) WHERE id_tag_info_status = 'Accepted') THEN 'charged'
    ELSE 'no_energy' END AS outcome
  FROM a
)
SELECT r.site_id, count(*) AS attempts, count(*) FILTER (outcome = 'unanswered') AS unanswered, count(*) FILTER (outcome = 'refused') AS refused,
  count(*) FILTER (outcome = 'no_energy') AS no_energy, count(*) FILTER (outcome = 'charged') AS charged,
  count(*) FILTER (outcome = 'charged') / count(*) AS success_rate
FROM o LEFT JOIN ({REGISTRY_LATEST}) r ON r.charge_point_id = o.charge_point_id GROUP BY r.site_id
"""
