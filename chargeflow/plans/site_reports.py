"""Reports that place sessions and samples at sites through the charger registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeflow.functions.time import quarter_hour_start, utc_date, utc_hour, utc_iso_week_monday
from chargeflow.operators import decode
from chargeflow.operators.intervals import peak_concurrency
from chargeflow.operators.sequences import top_k_per_group
from chargeflow.plans.common import (
    message_log,
    normalised_tag,
    registry,
    sessions_with_site,
    with_site,
)
from chargeflow.plans.expected_sql import (
    REGISTRY_LATEST,
    REGISTRY_LATEST_WITH_VERSIONS,
    SESSIONS_WITH_SITE,
    TOTAL_POWER_SAMPLES,
)
from chargeflow.sources.store import read_table, shared_work_dir, write_table
from chargeflow.sources.tables import read_input_table


def registry_latest(spark: SparkSession, tables_root: str) -> DataFrame:
    """Store and return the current registry row of every charger with its version count."""
    out = f"{shared_work_dir(spark, 'registry')}/registry"
    write_table(registry(spark, tables_root), out)
    return read_table(spark, out)


REGISTRY_LATEST_SQL = REGISTRY_LATEST_WITH_VERSIONS


def _sessions_by_site(spark, tables_root, stored=None):
    return sessions_with_site(spark, tables_root, stored).where(
        F.col("charge_point_id").isNotNull() & F.col("start_timestamp").isNotNull()
    )


def site_daily_energy(spark: SparkSession, tables_root: str, stored: DataFrame | None = None) -> DataFrame:
    """Sessions, energy and active chargers per site and UTC start day."""
    return (
        _sessions_by_site(spark, tables_root, stored)
        .groupBy("site_id", utc_date(F.col("start_timestamp")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("total_energy").alias("energy_kwh"),
            F.count_distinct("charge_point_id").alias("chargers"),
        )
    )


_SITE_SESSIONS = f"(SELECT * FROM {SESSIONS_WITH_SITE} WHERE charge_point_id IS NOT NULL AND start_timestamp IS NOT NULL)"

SITE_DAILY_ENERGY_SQL = f"""
SELECT site_id, start_timestamp::DATE AS day, count(*)::BIGINT AS sessions, sum(total_energy) AS energy_kwh,
  count(DISTINCT charge_point_id)::BIGINT AS chargers
FROM {_SITE_SESSIONS} GROUP BY 1, 2
"""


def _with_country(df: DataFrame, spark, tables_root) -> DataFrame:
    sites = read_input_table(spark, tables_root, "charge_sites").select(
        F.col("site_id").alias("_site"), "country_code"
    )
    return df.join(sites, df["site_id"] == sites["_site"], "left").drop("_site")


def energy_rollup_country_site(spark: SparkSession, tables_root: str, stored: DataFrame | None = None) -> DataFrame:
    """Sessions and energy rolled up from site to country to the whole network."""
    sessions = _with_country(_sessions_by_site(spark, tables_root, stored), spark, tables_root)
    rolled = sessions.rollup("country_code", "site_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("total_energy").alias("energy_kwh"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "site").when(F.col("_g") == 1, "country").otherwise("all")
    return rolled.select(level.alias("level"), "country_code", "site_id", "sessions", "energy_kwh")


ENERGY_ROLLUP_COUNTRY_SITE_SQL = f"""
SELECT CASE grouping(country_code, site_id) WHEN 0 THEN 'site' WHEN 1 THEN 'country' ELSE 'all' END AS level,
  country_code, site_id, count(*)::BIGINT AS sessions, sum(total_energy) AS energy_kwh
FROM (SELECT s.*, c.country_code FROM {_SITE_SESSIONS} s LEFT JOIN charge_sites c ON s.site_id = c.site_id)
GROUP BY ROLLUP (country_code, site_id)
"""


def energy_cube_site_hour(spark: SparkSession, tables_root: str) -> DataFrame:
    """Sessions and energy by site and UTC start hour with every subtotal and the total."""
    sessions = _sessions_by_site(spark, tables_root).withColumn(
        "hour", utc_hour(F.col("start_timestamp"))
    )
    cubed = sessions.cube("site_id", "hour").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("total_energy").alias("energy_kwh"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "site_hour")
        .when(F.col("_g") == 1, "site")
        .when(F.col("_g") == 2, "hour")
        .otherwise("all")
    )
    return cubed.select(level.alias("level"), "site_id", "hour", "sessions", "energy_kwh")


ENERGY_CUBE_SITE_HOUR_SQL = f"""
SELECT CASE grouping(site_id, hour) WHEN 0 THEN 'site_hour' WHEN 1 THEN 'site' WHEN 2 THEN 'hour' ELSE 'all' END AS level,
  site_id, hour, count(*)::BIGINT AS sessions, sum(total_energy) AS energy_kwh
FROM (SELECT *, hour(start_timestamp)::INTEGER AS hour FROM {_SITE_SESSIONS})
GROUP BY CUBE (site_id, hour)
"""


def _charger_energy(spark, tables_root) -> DataFrame:
    return (
        _sessions_by_site(spark, tables_root)
        .where(F.col("total_energy").isNotNull())
        .groupBy("site_id", "charge_point_id")
        .agg(F.sum("total_energy").alias("energy_kwh"))
    )


def charger_energy_rank_in_site(spark: SparkSession, tables_root: str) -> DataFrame:
    """Chargers ranked within their site by energy, with each one's share of the site."""
    energy = _charger_energy(spark, tables_root).where(F.col("site_id").isNotNull())
    site = Window.partitionBy("site_id")
    site_total = F.sum("energy_kwh").over(site)
    return energy.select(
        "site_id",
        "charge_point_id",
        "energy_kwh",
        F.rank().over(site.orderBy(F.col("energy_kwh").desc())).cast("int").alias("rank"),
        F.when(site_total != 0, F.col("energy_kwh") / site_total).alias("share"),
    )


CHARGER_ENERGY_RANK_IN_SITE_SQL = f"""
WITH e AS (
  SELECT site_id, charge_point_id, sum(total_energy) AS energy_kwh FROM {_SITE_SESSIONS}
  WHERE total_energy IS NOT NULL AND site_id IS NOT NULL GROUP BY 1, 2
)
SELECT site_id, charge_point_id, energy_kwh,
  rank() OVER (PARTITION BY site_id ORDER BY energy_kwh DESC)::INTEGER AS rank,
  CASE WHEN sum(energy_kwh) OVER (PARTITION BY site_id) <> 0
       THEN energy_kwh / sum(energy_kwh) OVER (PARTITION BY site_id) END AS share
FROM e
"""


def top_chargers_by_energy(spark: SparkSession, tables_root: str, k: int = 10) -> DataFrame:
    """The ``k`` chargers delivering the most energy in each country."""
    energy = _with_country(_charger_energy(spark, tables_root), spark, tables_root)
    top = top_k_per_group(
        energy.select("country_code", "charge_point_id", "energy_kwh"),
        ["country_code"],
        [F.col("energy_kwh").desc(), F.col("charge_point_id").asc()],
        k,
    )
    return top.select("country_code", "rank", "charge_point_id", "energy_kwh")


TOP_CHARGERS_BY_ENERGY_SQL = f"""
WITH e AS (
  SELECT c.country_code, s.charge_point_id, sum(s.total_energy) AS energy_kwh
  FROM {_SITE_SESSIONS} s LEFT JOIN charge_sites c ON s.site_id = c.site_id
  WHERE s.total_energy IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM (
  SELECT country_code, row_number() OVER (PARTITION BY country_code ORDER BY energy_kwh DESC, charge_point_id)::INTEGER AS rank,
    charge_point_id, energy_kwh FROM e
) WHERE rank <= 10
"""


def site_week_over_week(spark: SparkSession, tables_root: str) -> DataFrame:
    """Weekly energy per site next to the same site's energy seven days earlier."""
    weekly = (
        _sessions_by_site(spark, tables_root)
        .where(F.col("total_energy").isNotNull())
        .groupBy("site_id", utc_iso_week_monday(F.col("start_timestamp")).alias("week"))
        .agg(F.sum("total_energy").alias("energy_kwh"))
    )
    previous = weekly.select(
        F.col("site_id").alias("_site"),
        F.date_add("week", 7).alias("_week"),
        F.col("energy_kwh").alias("previous_energy_kwh"),
    )
    joined = weekly.join(
        previous,
        weekly["site_id"].eqNullSafe(previous["_site"]) & (weekly["week"] == previous["_week"]),
        "left",
    )
    change = F.when(
        F.col("previous_energy_kwh") != 0,
        (F.col("energy_kwh") - F.col("previous_energy_kwh")) / F.col("previous_energy_kwh") * 100,
    )
    return joined.select("site_id", "week", "energy_kwh", "previous_energy_kwh", change.alias("change_pct"))


SITE_WEEK_OVER_WEEK_SQL = f"""
WITH w AS (
  SELECT site_id, (start_timestamp::DATE - (isodow(start_timestamp) - 1)::INTEGER) AS week, sum(total_energy) AS energy_kwh
  FROM {_SITE_SESSIONS} WHERE total_energy IS NOT NULL GROUP BY 1, 2
)
SELECT a.site_id, a.week, a.energy_kwh, b.energy_kwh AS previous_energy_kwh,
  CASE WHEN b.energy_kwh <> 0 THEN (a.energy_kwh - b.energy_kwh) / b.energy_kwh * 100 END AS change_pct
FROM w a LEFT JOIN w b ON a.site_id IS NOT DISTINCT FROM b.site_id AND b.week = a.week - 7
"""


def site_rolling_7day_energy(spark: SparkSession, tables_root: str) -> DataFrame:
    """Daily energy per site with the total of the seven calendar days ending that day."""
    daily = site_daily_energy(spark, tables_root).select("site_id", "day", "energy_kwh")
    trailing = Window.partitionBy("site_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "site_id", "day", "energy_kwh", F.sum("energy_kwh").over(trailing).alias("rolling_7d_kwh")
    ).where(F.col("energy_kwh").isNotNull())


SITE_ROLLING_7DAY_ENERGY_SQL = f"""
SELECT * FROM (
  SELECT site_id, day, energy_kwh, sum(energy_kwh) OVER (PARTITION BY site_id ORDER BY day
    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS rolling_7d_kwh
  FROM ({SITE_DAILY_ENERGY_SQL})
) WHERE energy_kwh IS NOT NULL
"""


def concurrent_sessions_peak(spark: SparkSession, tables_root: str) -> DataFrame:
    """Most sessions in progress at once at each site, and the first instant it happened."""
    intervals = sessions_with_site(spark, tables_root).where(
        F.col("start_timestamp").isNotNull()
        & F.col("stop_timestamp").isNotNull()
        & (F.col("stop_timestamp") > F.col("start_timestamp"))
    )
    peaks = peak_concurrency(intervals, ["site_id"], "start_timestamp", "stop_timestamp")
    return peaks.select(
        "site_id", F.col("peak").cast("long").alias("peak_sessions"), F.col("peak_start")
    )


CONCURRENT_SESSIONS_PEAK_SQL = f"""
WITH i AS (
  SELECT site_id, start_timestamp AS s, stop_timestamp AS e FROM {SESSIONS_WITH_SITE}
  WHERE start_timestamp IS NOT NULL AND stop_timestamp IS NOT NULL AND stop_timestamp > start_timestamp
), ev AS (
  SELECT site_id, t, sum(d) AS d FROM (
    SELECT site_id, s AS t, 1 AS d FROM i UNION ALL SELECT site_id, e, -1 FROM i
  ) GROUP BY site_id, t
), lv AS (
  SELECT site_id, t, sum(d) OVER (PARTITION BY site_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS level FROM ev
)
SELECT site_id, max(level)::BIGINT AS peak_sessions, arg_min(t, (-level, t)) AS peak_start FROM lv GROUP BY site_id
"""


def site_load_profile(power_samples: DataFrame, current_registry: DataFrame) -> DataFrame:
    """Summed mean power of each site's transactions per UTC quarter hour, in kW."""
    samples = power_samples.where(
        F.col("transaction_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("value").isNotNull()
        & ~F.isnan("value")
    ).withColumn("bucket_start", quarter_hour_start(F.col("timestamp")))
    per_transaction = (
        with_site(samples, current_registry)
        .groupBy("site_id", "transaction_id", "bucket_start")
        .agg(F.avg("value").alias("_mean_w"))
    )
    return per_transaction.groupBy("site_id", "bucket_start").agg(
        F.count(F.lit(1)).alias("transactions"), (F.sum("_mean_w") / 1000).alias("load_kw")
    )


def site_load_profile_15min(spark: SparkSession, tables_root: str) -> DataFrame:
    """Site load curve per 15-minute interval."""
    power = decode.total_power_samples(decode.meter_samples(message_log(spark, tables_root)))
    return site_load_profile(power, registry(spark, tables_root))


SITE_LOAD_PROFILE_15MIN_SQL = f"""
WITH p AS (
  SELECT r.site_id, s.transaction_id, time_bucket(INTERVAL 15 MINUTE, s.timestamp) AS bucket_start, avg(s.value) AS w
  FROM ({TOTAL_POWER_SAMPLES}) s LEFT JOIN ({REGISTRY_LATEST}) r ON s.charge_point_id = r.charge_point_id
  WHERE s.transaction_id IS NOT NULL AND s.timestamp IS NOT NULL AND s.value IS NOT NULL AND NOT isnan(s.value)
  GROUP BY 1, 2, 3
)
SELECT site_id, bucket_start, count(*)::BIGINT AS transactions, sum(w) / 1000 AS load_kw FROM p GROUP BY 1, 2
"""


def site_peak_power_daily(spark: SparkSession, tables_root: str) -> DataFrame:
    """Daily peak quarter-hour load per site against the site's grid connection limit."""
    profile = site_load_profile_15min(spark, tables_root)
    daily = profile.groupBy("site_id", utc_date(F.col("bucket_start")).alias("day")).agg(
        F.max("load_kw").alias("peak_kw"),
        F.min_by("bucket_start", F.struct(-F.col("load_kw"), F.col("bucket_start"))).alias("peak_bucket"),
    )
    limits = read_input_table(spark, tables_root, "charge_sites").select(
        F.col("site_id").alias("_site"), "grid_limit_kw"
    )
    return daily.join(limits, daily["site_id"] == limits["_site"], "left").select(
        "site_id", "day", "peak_kw", "peak_bucket", "grid_limit_kw",
        (F.col("peak_kw") > F.col("grid_limit_kw")).alias("over_limit"),
    )


SITE_PEAK_POWER_DAILY_SQL = f"""
WITH d AS (
  SELECT site_id, bucket_start::DATE AS day, max(load_kw) AS peak_kw, arg_min(bucket_start, (-load_kw, bucket_start)) AS peak_bucket
  FROM ({SITE_LOAD_PROFILE_15MIN_SQL}) GROUP BY 1, 2
)
SELECT d.*, c.grid_limit_kw, d.peak_kw > c.grid_limit_kw AS over_limit
FROM d LEFT JOIN charge_sites c ON d.site_id = c.site_id
"""


def approx_distinct_tags_per_site_day(spark: SparkSession, tables_root: str) -> DataFrame:
    """Estimated distinct charging cards starting sessions per site and UTC day (HyperLogLog++,
    about 1% relative standard error)."""
    starts = decode.start_requests(message_log(spark, tables_root)).where(
        F.col("id_tag").isNotNull() & F.col("timestamp").isNotNull()
    )
    return (
        with_site(starts, registry(spark, tables_root))
        .groupBy("site_id", utc_date(F.col("timestamp")).alias("day"))
        .agg(F.approx_count_distinct(normalised_tag(F.col("id_tag")), rsd=0.01).alias("distinct_tags"))
    )
