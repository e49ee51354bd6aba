"""How far a site's peak load falls if every car charges evenly over its whole stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.time import quarter_hour_start
from chargeflow.operators import decode
from chargeflow.operators.intervals import running_levels
from chargeflow.operators.materialize import materialize
from chargeflow.plans.common import message_log, registry, with_site
from chargeflow.plans.expected_sql import REGISTRY_LATEST, TOTAL_POWER_SAMPLES
from chargeflow.sources.tables import read_input_table

QUARTER = 900
#: Watts as decimals: a sum returns to exactly what it was once a car has left.
WATTS = "decimal(28,12)"


def stay_power(power_samples: DataFrame, current_registry: DataFrame) -> DataFrame:
    """Mean power in watts of each stay (site and transaction) in each quarter hour with samples."""
    usable = power_samples.where("transaction_id is not null and timestamp is not null and value is not null and not isnan(value)")
    located = with_site(usable.withColumn("bucket_start", quarter_hour_start(F.col("timestamp"))), current_registry)
    return located.groupBy("site_id", "transaction_id", "bucket_start").agg(F.avg("value").alias("watts"))


def managed_peaks(power: DataFrame) -> DataFrame:
    """Per site: ``stays``, ``peak_kw`` as metered and ``managed_peak_kw``.

    Managed charging gives a stay the same energy in equal parts in all quarter hours from its
    first to its last, also those without samples.
    """
    power = materialize(power)
    metered = power.groupBy("site_id", "bucket_start").agg((F.sum("watts") / 1000).alias("kw")).groupBy("site_id").agg(F.max("kw").alias("peak_kw"))
    stays = power.groupBy("site_id", "transaction_id").agg(F.sum("watts").alias("total"), F.min("bucket_start").alias("first"), F.max("bucket_start").alias("last"))
    quarters = (F.unix_seconds("last") - F.unix_seconds("first")) / QUARTER + 1
    even = stays.select("site_id", "first", F.timestamp_seconds(F.unix_seconds("last") + QUARTER).alias("after"), (F.col("total") / quarters).cast(WATTS).alias("watts"))
    change = lambda at, sign: even.select("site_id", F.col(at).alias("at"), (F.col("watts") * sign).cast(WATTS).alias("watts"), F.lit(sign).cast("long").alias("cars"))
    levels = running_levels(change("first", 1).unionByName(change("after", -1)), ["site_id"], "at", ["watts", "cars"])
    managed = levels.where("cars > 0").groupBy("site_id").agg((F.max("watts").cast("double") / 1000).alias("managed_peak_kw"))
    counted = stays.groupBy("site_id").agg(F.count("*").alias("stays"))
    keyed = lambda df, name: df.withColumnRenamed("site_id", name)
    both = counted.join(keyed(metered, "_m"), F.col("site_id").eqNullSafe(F.col("_m"))).join(keyed(managed, "_n"), F.col("site_id").eqNullSafe(F.col("_n")))
    return both.select("site_id", "stays", "peak_kw", "managed_peak_kw")


def managed_charging_peak(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each site's highest load as metered and with managed charging, next to its grid limit."""
    power = decode.total_power_samples(decode.meter_samples(message_log(spark, tables_root)))
    peaks = managed_peaks(stay_power(power, registry(spark, tables_root)))
    limits = read_input_table(spark, tables_root, "charge_sites").select("site_id", "grid_limit_kw")
    return peaks.join(limits, "site_id", "left")


# Gives every stay its share in each single quarter hour.
MANAGED_CHARGING_PEAK_SQL = f"""
WITH p AS (
  SELECT r.site_id, s.transaction_id, time_bucket(INTERVAL 15 MINUTE, s.timestamp) AS b, avg(s.value) AS w
  FROM ({TOTAL_POWER_SAMPLES}) s LEFT JOIN ({REGISTRY_LATEST}) r ON s.charge_point_id = r.charge_point_id
  WHERE s.transaction_id IS NOT NULL AND s.timestamp IS NOT NULL AND s.value IS NOT NULL AND NOT isnan(s.value) GROUP BY 1, 2, 3
), stays AS (
  SELECT site_id, transaction_id, sum(w) AS w, unnest(generate_series(min(b), max(b), INTERVAL 15 MINUTE)) AS b,
    date_diff('minute', min(b), max(b)) / 15 + 1 AS n FROM p GROUP BY 1, 2
), m AS (SELECT site_id, max(kw) AS kw FROM (SELECT site_id, b, sum(w) / 1000 AS kw FROM p GROUP BY 1, 2) GROUP BY 1),
e AS (SELECT site_id, max(kw) AS kw FROM (SELECT site_id, b, sum(w / n) / 1000 AS kw FROM stays GROUP BY 1, 2) GROUP BY 1),
k AS (SELECT site_id, count(DISTINCT transaction_id)::BIGINT AS stays FROM p GROUP BY 1)
SELECT k.site_id, k.stays, m.kw AS peak_kw, e.kw AS managed_peak_kw, c.grid_limit_kw
FROM k JOIN m ON k.site_id IS NOT DISTINCT FROM m.site_id JOIN e ON k.site_id IS NOT DISTINCT FROM e.site_id
LEFT JOIN charge_sites c ON c.site_id = k.site_id
"""
