"""Reports that follow charging cards from site to site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import decode, sessions
from chargeflow.operators.intervals import merge_intervals, running_levels
from chargeflow.operators.materialize import materialize
from chargeflow.plans.common import message_log, normalised_tag, registry
from chargeflow.plans.expected_sql import REGISTRY_LATEST, START_PAIRS, STOP_REQUESTS


def card_uses(stops: DataFrame, starts: DataFrame, current_registry: DataFrame) -> DataFrame:
    """When and at which site each card was in use: ``id_tag, site_id, start_timestamp, stop_timestamp``.

    A use is a stop message with the start of the same transaction at the same charger. Chargers
    that are not registered are left out.
    """
    stop = stops.select("transaction_id", "charge_point_id", normalised_tag(F.col("id_tag")).alias("id_tag"), F.col("timestamp").alias("stop_timestamp"))
    uses = stop.where("id_tag is not null").join(starts.select("transaction_id", "charge_point_id", "start_timestamp"), ["transaction_id", "charge_point_id"])
    located = uses.where("stop_timestamp > start_timestamp").join(current_registry.select("charge_point_id", "site_id"), "charge_point_id")
    return located.select("id_tag", "site_id", "start_timestamp", "stop_timestamp")


def cards_at_several_sites(uses: DataFrame) -> DataFrame:
    """Cards that were in use at two or more sites at one instant, when first, and for how long in all."""
    visits = merge_intervals(materialize(uses), ["id_tag", "site_id"], "start_timestamp", "stop_timestamp")
    change = lambda at, by: visits.select("id_tag", F.col(at).alias("at"), F.lit(by).cast("long").alias("sites"))
    levels = running_levels(change("merged_start", 1).unionByName(change("merged_end", -1)), ["id_tag"], "at", ["sites"])
    return levels.where("sites >= 2").groupBy("id_tag").agg(
        F.max("sites").alias("max_sites"),
        F.min("at").alias("first_conflict"),
        (F.sum(F.unix_micros("until") - F.unix_micros("at")) / F.lit(3_600_000_000)).alias("conflict_hours"),
    )


def cards_at_two_sites(spark: SparkSession, tables_root: str) -> DataFrame:
    """Charging cards in use at two or more sites at the same time, a sign of copied or shared cards."""
    log = message_log(spark, tables_root)
    starts = sessions.start_pairs(decode.start_responses(log), decode.start_requests(log))
    return cards_at_several_sites(card_uses(decode.stop_requests(log), starts, registry(spark, tables_root)))


_TAG = r"upper(regexp_replace(id_tag, '^\s+|\s+$', '', 'g'))"

# Levels only change where a use begins, so it is enough to look from each beginning and end.
CARDS_AT_TWO_SITES_SQL = f"""
WITH u AS (
  SELECT DISTINCT {_TAG} AS id_tag, r.site_id, p.start_timestamp AS s, q.timestamp AS e
  FROM ({STOP_REQUESTS}) q JOIN ({START_PAIRS}) p ON q.transaction_id = p.transaction_id AND q.charge_point_id = p.charge_point_id
  JOIN ({REGISTRY_LATEST}) r ON r.charge_point_id = q.charge_point_id
  WHERE q.id_tag IS NOT NULL AND q.timestamp > p.start_timestamp
), t AS (
  SELECT id_tag, t, lead(t) OVER (PARTITION BY id_tag ORDER BY t) AS until
  FROM (SELECT id_tag, s AS t FROM u UNION SELECT id_tag, e FROM u)
), n AS (
  SELECT t.id_tag, t.t, t.until, count(DISTINCT u.site_id) AS sites FROM t JOIN u ON u.id_tag = t.id_tag AND u.s <= t.t AND u.e > t.t GROUP BY ALL
)
SELECT id_tag, max(sites)::BIGINT AS max_sites, min(t) AS first_conflict, sum(epoch_us(until) - epoch_us(t)) / 3600000000.0::DOUBLE AS conflict_hours
FROM n WHERE sites >= 2 GROUP BY id_tag
"""
