"""Whether drivers find a working, free connector: monthly uptime, and hours in which a site was full."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.time import parse_instant, utc_date, utc_month_start
from chargeflow.operators.intervals import running_levels
from chargeflow.operators.materialize import materialize
from chargeflow.plans.common import message_log, normalised_tag, registry, sessions_with_site
from chargeflow.plans.expected_sql import REGISTRY_LATEST, SESSIONS_WITH_SITE, instant
from chargeflow.plans.log_reports import HEARTBEAT_OUTAGES_SQL, heartbeat_gaps
from chargeflow.plans.status_reports import CONNECTOR, CONNECTOR_FAULT_EPISODES_SQL, STATUS_REPORTS_SQL, connector_statuses, fault_episodes
from chargeflow.sources.tables import read_input_table

EARTH_RADIUS_KM = 6371.0
#: Sites whose places are sent to every task at most (24 bytes each).
MOST_SITES = 1_000_000

_HOUR_US = 3_600_000_000


def _changes(intervals: DataFrame, keys: list[str], start: str, end: str, level: str, levels: list[str]) -> DataFrame:
    """Two rows for each interval: ``level`` rises by one at its start and falls at its end."""
    at = lambda time, by: intervals.select(*keys, F.col(time).alias("at"), *[F.lit(by if name == level else 0).cast("long").alias(name) for name in levels])
    return at(start, 1).unionByName(at(end, -1))


def connector_uptime(log: DataFrame) -> DataFrame:
    """Observed, offline and faulted hours of each connector and UTC month, and its uptime.

    A connector is observed from its charger's first to its last request. It is offline in the
    charger's long silences, and faulted from an error report to the next all-clear.
    """
    log = log.withColumn("charge_point_id", normalised_tag(F.col("charge_point_id"))).where("charge_point_id is not null")
    connectors = materialize(connector_statuses(log).select(*CONNECTOR).distinct())
    requests = log.where("message_type = '2'").select("charge_point_id", parse_instant(F.col("write_timestamp")).alias("t"))
    observed = requests.groupBy("charge_point_id").agg(F.min("t").alias("start"), F.max("t").alias("end"))
    observed = materialize(connectors.join(observed.where("start < end"), "charge_point_id"))
    offline = connectors.join(heartbeat_gaps(log), "charge_point_id")
    faults = fault_episodes(log).join(observed, CONNECTOR).withColumn("until", F.coalesce("fault_end", F.greatest("fault_start", "end")))

    names = ["observed", "offline", "faulted"]
    changes = _changes(observed, CONNECTOR, "start", "end", "observed", names)
    changes = changes.unionByName(_changes(offline, CONNECTOR, "gap_start", "gap_end", "offline", names))
    changes = changes.unionByName(_changes(faults, CONNECTOR, "fault_start", "until", "faulted", names))
    spans = running_levels(changes, CONNECTOR, "at", names).where("observed > 0 and until is not null")

    months = F.sequence(utc_month_start(F.col("at")), utc_month_start(F.col("until")), F.expr("interval 1 month"))
    split = spans.withColumn("month", F.explode(months))
    midnight = lambda day: F.unix_date(day).cast("long") * F.lit(24 * _HOUR_US)
    inside = F.least(F.unix_micros("until"), midnight(F.add_months("month", 1))) - F.greatest(F.unix_micros("at"), midnight(F.col("month")))
    split = split.withColumn("us", inside).where("us > 0")
    hours = lambda condition: F.sum(F.when(condition, F.col("us")).otherwise(0)) / F.lit(_HOUR_US)
    return split.groupBy(*CONNECTOR, "month").agg(
        hours(F.lit(True)).alias("observed_hours"),
        hours(F.col("offline") > 0).alias("offline_hours"),
        hours(F.col("faulted") > 0).alias("faulted_hours"),
        (F.sum(F.when((F.col("offline") == 0) & (F.col("faulted") == 0), F.col("us")).otherwise(0)) / F.sum("us")).alias("uptime"),
    )


def connector_uptime_monthly(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each connector's share of time without outage or fault, month by month."""
    return connector_uptime(message_log(spark, tables_root))


def nearest_sites(sites: DataFrame) -> DataFrame:
    """For each site the closest other one by great-circle distance; of equally close ones the smallest id.

    ``sites`` has ``site_id, latitude, longitude``. All places travel to the tasks, each of which
    compares its own sites with them. A single site has no neighbour: NULL.
    """
    if sites.count() > MOST_SITES:
        raise ValueError(f"more than {MOST_SITES} sites")
    places = sites.select("site_id", "latitude", "longitude").orderBy("site_id").toPandas()
    shared = sites.sparkSession.sparkContext.broadcast((places["site_id"].to_numpy(), *np.radians(places[["latitude", "longitude"]].to_numpy(float).T)))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, lat, lon = shared.value
        for batch in batches:
            found = []
            for site, own_lat, own_lon in zip(batch["site_id"], np.radians(batch["latitude"]), np.radians(batch["longitude"])):
                half = np.sin((lat - own_lat) / 2) ** 2 + np.cos(lat) * np.cos(own_lat) * np.sin((lon - own_lon) / 2) ** 2
                distance = np.where(ids == site, np.inf, 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1))))
                best = int(np.argmin(distance))
                found.append((site, int(ids[best]), float(distance[best])) if np.isfinite(distance[best]) else (site, None, None))
            frame = pd.DataFrame(found, columns=["site_id", "nearest_site_id", "distance_km"])
            yield frame.astype({"nearest_site_id": "Int64", "distance_km": "Float64"})

    return sites.select("site_id", "latitude", "longitude").mapInPandas(find, "site_id long, nearest_site_id long, distance_km double")


def full_hours(sessions: DataFrame, sites: DataFrame) -> DataFrame:
    """How long each site had no free connector, and how much of that its nearest neighbour could take.

    ``sessions`` has ``site_id, start_timestamp, stop_timestamp``; ``sites`` has ``site_id, connectors,
    latitude, longitude``.
    """
    sites = materialize(sites)
    busy = running_levels(_changes(sessions, ["site_id"], "start_timestamp", "stop_timestamp", "sessions", ["sessions"]), ["site_id"], "at", ["sessions"])
    full = busy.join(F.broadcast(sites.select("site_id", "connectors")), "site_id").where("sessions >= connectors and until is not null")
    full = materialize(full.select("site_id", "at", "until"))
    neighbours = materialize(nearest_sites(sites))
    # A site's own full time and its neighbour's side by side, under the site's id.
    of_neighbour = full.withColumnRenamed("site_id", "nearest_site_id").join(F.broadcast(neighbours), "nearest_site_id")
    names = ["own", "near"]
    changes = _changes(full.withColumnRenamed("at", "from"), ["site_id"], "from", "until", "own", names)
    changes = changes.unionByName(_changes(of_neighbour.withColumnRenamed("at", "from"), ["site_id"], "from", "until", "near", names))
    spans = running_levels(changes, ["site_id"], "at", names).where("own > 0 and until is not null")
    lasted = F.unix_micros("until") - F.unix_micros("at")
    sums = spans.groupBy("site_id").agg(F.sum(lasted).alias("full"), F.sum(F.when(F.col("near") == 0, lasted).otherwise(0)).alias("relieved"))
    hours = lambda name: F.coalesce(F.col(name), F.lit(0)) / F.lit(_HOUR_US)
    return sites.join(neighbours, "site_id").join(sums, "site_id", "left").select(
        "site_id", "connectors", hours("full").alias("full_hours"), "nearest_site_id", "distance_km",
        F.when(F.col("nearest_site_id").isNotNull(), hours("relieved")).alias("relieved_hours"),
    )


def site_full_hours(spark: SparkSession, tables_root: str) -> DataFrame:
    """Hours in which all of a site's connectors were taken, to plan where to build."""
    connectors = registry(spark, tables_root).groupBy("site_id").agg(F.sum(F.coalesce("connector_count", F.lit(0))).alias("connectors"))
    sites = read_input_table(spark, tables_root, "charge_sites").select("site_id", "latitude", "longitude")
    sessions = sessions_with_site(spark, tables_root).where("site_id is not null and stop_timestamp > start_timestamp")
    return full_hours(sessions, sites.join(connectors.where("connectors > 0"), "site_id"))


_NORMAL_LOG = r"(SELECT * REPLACE (upper(regexp_replace(charge_point_id, '^\s+|\s+$', '', 'g')) AS charge_point_id) FROM main.cp_messages)"

# Cuts each connector's observed time at every border of a gap, an episode or a month.
CONNECTOR_UPTIME_MONTHLY_SQL = f"""
WITH cp_messages AS MATERIALIZED {_NORMAL_LOG},
gaps AS MATERIALIZED ({HEARTBEAT_OUTAGES_SQL}),
faults AS MATERIALIZED ({CONNECTOR_FAULT_EPISODES_SQL}),
c AS (
  SELECT DISTINCT charge_point_id, connector_id FROM {STATUS_REPORTS_SQL}
  WHERE charge_point_id IS NOT NULL AND connector_id IS NOT NULL AND status IS NOT NULL AND timestamp IS NOT NULL
), o AS MATERIALIZED (
  SELECT c.*, s, e FROM c JOIN (
    SELECT charge_point_id, min({instant('write_timestamp')}) AS s, max({instant('write_timestamp')}) AS e
    FROM cp_messages WHERE message_type = '2' GROUP BY 1) USING (charge_point_id)
), bad AS MATERIALIZED (
  SELECT charge_point_id, connector_id, gap_start AS s, gap_end AS e, 1 AS off FROM c JOIN gaps USING (charge_point_id)
  UNION ALL SELECT f.charge_point_id, f.connector_id, fault_start, coalesce(fault_end, o.e), 0
  FROM faults f JOIN o ON o.charge_point_id = f.charge_point_id AND o.connector_id = f.connector_id
), cuts AS (
  SELECT charge_point_id, connector_id, s AS t FROM o UNION SELECT charge_point_id, connector_id, e FROM o
  UNION SELECT charge_point_id, connector_id, s FROM bad UNION SELECT charge_point_id, connector_id, e FROM bad
  UNION SELECT charge_point_id, connector_id, m FROM o, unnest(generate_series(date_trunc('month', s), e, INTERVAL 1 MONTH)) x(m)
), p AS (
  SELECT *, lead(t) OVER (PARTITION BY charge_point_id, connector_id ORDER BY t) AS u FROM cuts
), q AS (
  SELECT p.charge_point_id, p.connector_id, p.t, epoch_us(p.u) - epoch_us(p.t) AS us, coalesce(max(off), 0) AS off, coalesce(max(1 - off), 0) AS fault
  FROM p JOIN o ON o.charge_point_id = p.charge_point_id AND o.connector_id = p.connector_id AND p.t >= o.s AND p.u <= o.e
  LEFT JOIN bad b ON b.charge_point_id = p.charge_point_id AND b.connector_id = p.connector_id AND b.s <= p.t AND b.e >= p.u
  GROUP BY ALL
)
SELECT charge_point_id, connector_id, date_trunc('month', t)::DATE AS month, sum(us) / 3.6e9 AS observed_hours, sum(us * off) / 3.6e9 AS offline_hours,
  sum(us * fault) / 3.6e9 AS faulted_hours, sum(us * (1 - off) * (1 - fault)) / sum(us) AS uptime
FROM q GROUP BY ALL HAVING sum(us) > 0
"""

SITE_FULL_HOURS_SQL = f"""
WITH n AS (
  SELECT site_id, sum(coalesce(connector_count, 0))::BIGINT AS connectors FROM ({REGISTRY_LATEST}) GROUP BY 1
), k AS MATERIALIZED (
  SELECT site_id, connectors, radians(latitude) AS lat, radians(longitude) AS lon FROM charge_sites JOIN n USING (site_id) WHERE connectors > 0
), d AS (
  SELECT a.site_id, b.site_id AS other, 2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)) AS km
  FROM k a JOIN k b ON a.site_id <> b.site_id
), near AS (
  SELECT site_id, arg_min(other, (km, other)) AS other, min(km) AS km FROM d GROUP BY 1
), s AS MATERIALIZED (
  SELECT site_id, start_timestamp AS s, stop_timestamp AS e FROM {SESSIONS_WITH_SITE} WHERE stop_timestamp > start_timestamp AND site_id IS NOT NULL
), pairs AS (
  SELECT k.site_id, k.site_id AS busy FROM k UNION ALL SELECT site_id, other FROM near
), cuts AS (
  SELECT site_id, t, lead(t) OVER (PARTITION BY site_id ORDER BY t) AS u
  FROM (SELECT DISTINCT p.site_id, unnest([s.s, s.e]) AS t FROM pairs p JOIN s ON s.site_id = p.busy)
), lv AS (
  SELECT c.site_id, c.t, epoch_us(c.u) - epoch_us(c.t) AS us, count(*) FILTER (s.site_id = c.site_id) AS own, count(*) FILTER (s.site_id <> c.site_id) AS other
  FROM cuts c JOIN pairs p ON p.site_id = c.site_id JOIN s ON s.site_id = p.busy AND s.s <= c.t AND s.e > c.t GROUP BY ALL
), f AS (
  SELECT lv.site_id, sum(us) AS us, sum(us) FILTER (lv.other < o.connectors) AS relieved
  FROM lv JOIN k ON k.site_id = lv.site_id LEFT JOIN near ON near.site_id = lv.site_id LEFT JOIN k o ON o.site_id = near.other
  WHERE own >= k.connectors GROUP BY 1
)
SELECT k.site_id, k.connectors, coalesce(f.us, 0) / 3.6e9 AS full_hours, near.other AS nearest_site_id, near.km AS distance_km,
  CASE WHEN near.other IS NOT NULL THEN coalesce(f.relieved, 0) / 3.6e9 END AS relieved_hours
FROM k LEFT JOIN near USING (site_id) LEFT JOIN f USING (site_id)
"""
