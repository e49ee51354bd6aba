"""Reports over charging sessions, start and stop messages and charging cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeflow.functions.time import utc_date, utc_hour, utc_month_start
from chargeflow.operators import decode
from chargeflow.operators.components import component_labels
from chargeflow.operators.intervals import merge_intervals
from chargeflow.operators.materialize import materialize
from chargeflow.operators.sequences import with_previous
from chargeflow.plans.common import distinct_sessions, message_log, normalised_tag, sessions_with_site
from chargeflow.plans.expected_sql import (
    DISTINCT_SESSIONS,
    START_REQUESTS,
    START_RESPONSES,
    STOP_REQUESTS,
    tag,
)


def open_sessions(spark: SparkSession, tables_root: str) -> DataFrame:
    """Started transactions with no stop message, e.g. sessions still running at log end."""
    log = message_log(spark, tables_root)
    stopped = decode.stop_requests(log).select("transaction_id").where(
        F.col("transaction_id").isNotNull()
    )
    responses = (
        decode.start_responses(log)
        .where(F.col("transaction_id").isNotNull())
        .join(stopped, "transaction_id", "left_anti")
        .select(
            "message_id", "charge_point_id", "transaction_id",
            F.col("id_tag_info_status").alias("status"),
        )
        .distinct()
    )
    first_start = decode.start_requests(log).groupBy("message_id").agg(
        F.min("timestamp").alias("start_timestamp")
    )
    return responses.join(first_start, "message_id", "left").select(
        "message_id", "charge_point_id", "transaction_id", "status", "start_timestamp"
    )


OPEN_SESSIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT message_id, charge_point_id, transaction_id, id_tag_info_status AS status
  FROM ({START_RESPONSES}) WHERE transaction_id IS NOT NULL
    AND transaction_id NOT IN (SELECT transaction_id FROM ({STOP_REQUESTS}) WHERE transaction_id IS NOT NULL)
)
SELECT r.*, (SELECT min(q.timestamp) FROM ({START_REQUESTS}) q WHERE q.message_id = r.message_id) AS start_timestamp
FROM r
"""


def transaction_id_reuse(spark: SparkSession, tables_root: str) -> DataFrame:
    """Transaction ids handed out by more than one start response."""
    return (
        decode.start_responses(message_log(spark, tables_root))
        .where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count_distinct("message_id").alias("responses"),
            F.count_distinct("charge_point_id").alias("chargers"),
            F.min("write_timestamp").alias("first_write"),
            F.max("write_timestamp").alias("last_write"),
        )
        .where(F.col("responses") >= 2)
    )


TRANSACTION_ID_REUSE_SQL = f"""
SELECT transaction_id, count(DISTINCT message_id)::BIGINT AS responses,
  count(DISTINCT charge_point_id)::BIGINT AS chargers, min(write_timestamp) AS first_write,
  max(write_timestamp) AS last_write
FROM ({START_RESPONSES}) WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(DISTINCT message_id) >= 2
"""


def rejected_authorizations(spark: SparkSession, tables_root: str) -> DataFrame:
    """Start responses that refused authorization, per charger and status."""
    return (
        decode.start_responses(message_log(spark, tables_root))
        .where(F.col("id_tag_info_status").isNotNull() & (F.col("id_tag_info_status") != "Accepted"))
        .groupBy("charge_point_id", F.col("id_tag_info_status").alias("status"))
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_distinct("transaction_id").alias("transactions"),
        )
    )


REJECTED_AUTHORIZATIONS_SQL = f"""
SELECT charge_point_id, id_tag_info_status AS status, count(*)::BIGINT AS responses,
  count(DISTINCT transaction_id)::BIGINT AS transactions
FROM ({START_RESPONSES})
WHERE id_tag_info_status IS NOT NULL AND id_tag_info_status <> 'Accepted'
GROUP BY ALL
"""


def id_tag_usage(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per charging card: stops it ended, chargers it used, first and last stop."""
    return (
        decode.stop_requests(message_log(spark, tables_root))
        .where(F.col("id_tag").isNotNull())
        .groupBy(normalised_tag(F.col("id_tag")).alias("id_tag"))
        .agg(
            F.count_distinct("message_id").alias("stops"),
            F.count_distinct("charge_point_id").alias("chargers"),
            F.min("timestamp").alias("first_stop"),
            F.max("timestamp").alias("last_stop"),
        )
    )


ID_TAG_USAGE_SQL = f"""
SELECT {tag('id_tag')} AS id_tag, count(DISTINCT message_id)::BIGINT AS stops,
  count(DISTINCT charge_point_id)::BIGINT AS chargers, min(timestamp) AS first_stop,
  max(timestamp) AS last_stop
FROM ({STOP_REQUESTS}) WHERE id_tag IS NOT NULL GROUP BY 1
"""


def stop_reason_counts(spark: SparkSession, tables_root: str) -> DataFrame:
    """How sessions end: distinct stop messages per reason and their share of all stops."""
    stops = decode.stop_requests(message_log(spark, tables_root))
    total = stops.select(F.count_distinct("message_id")).scalar()
    return (
        stops.groupBy("reason")
        .agg(F.count_distinct("message_id").alias("stops"))
        .select("reason", "stops", (F.col("stops") / total).alias("share"))
    )


STOP_REASON_COUNTS_SQL = f"""
SELECT reason, count(DISTINCT message_id)::BIGINT AS stops,
  count(DISTINCT message_id) / (SELECT count(DISTINCT message_id) FROM ({STOP_REQUESTS})) AS share
FROM ({STOP_REQUESTS}) GROUP BY reason
"""

# Session-duration buckets in hours: label, lower bound (inclusive), upper bound (exclusive).
DURATION_BUCKETS = [
    ("0-0.5", 0.0, 0.5),
    ("0.5-1", 0.5, 1.0),
    ("1-2", 1.0, 2.0),
    ("2-4", 2.0, 4.0),
    ("4-8", 4.0, 8.0),
    ("8-16", 8.0, 16.0),
    ("16+", 16.0, None),
]


def session_duration_histogram(spark: SparkSession, tables_root: str, stored: DataFrame | None = None) -> DataFrame:
    """Sessions per duration bucket; every bucket is reported, empty ones with 0."""
    hours = F.col("total_time")
    bucket = F.when(hours.isNull(), "unknown").when(hours < 0, "negative")
    for label, low, high in DURATION_BUCKETS:
        bucket = bucket.when((hours >= low) & (hours < high) if high is not None else hours >= low, label)
    labels = ["unknown", "negative", *[b[0] for b in DURATION_BUCKETS]]
    counts = distinct_sessions(spark, tables_root, stored).select(bucket.alias("bucket")).groupBy().agg(
        *[F.count_if(F.col("bucket") == b).alias(f"_n{i}") for i, b in enumerate(labels)]
    )
    cells = [F.struct(F.lit(b).alias("bucket"), F.col(f"_n{i}").alias("sessions")) for i, b in enumerate(labels)]
    return counts.select(F.inline(F.array(*cells)))


SESSION_DURATION_HISTOGRAM_SQL = f"""
WITH b AS (
  SELECT CASE WHEN total_time IS NULL THEN 'unknown' WHEN total_time < 0 THEN 'negative'
    WHEN total_time < 0.5 THEN '0-0.5' WHEN total_time < 1 THEN '0.5-1' WHEN total_time < 2 THEN '1-2'
    WHEN total_time < 4 THEN '2-4' WHEN total_time < 8 THEN '4-8' WHEN total_time < 16 THEN '8-16'
    ELSE '16+' END AS bucket
  FROM {DISTINCT_SESSIONS}
), labels AS (
  SELECT * FROM (VALUES ('unknown'), ('negative'), ('0-0.5'), ('0.5-1'), ('1-2'), ('2-4'), ('4-8'), ('8-16'), ('16+')) t(bucket)
)
SELECT l.bucket, count(b.bucket)::BIGINT AS sessions FROM labels l LEFT JOIN b ON l.bucket = b.bucket GROUP BY l.bucket
"""


def daily_kpi(spark: SparkSession, tables_root: str, stored: DataFrame | None = None) -> DataFrame:
    """Network figures per UTC day of session end."""
    return (
        distinct_sessions(spark, tables_root, stored)
        .where(F.col("stop_timestamp").isNotNull())
        .groupBy(utc_date(F.col("stop_timestamp")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("total_energy").alias("energy_kwh"),
            F.avg("total_time").alias("mean_hours"),
            F.avg("total_parking_time").alias("mean_parking_hours"),
            F.count_distinct("charge_point_id").alias("chargers"),
        )
    )


DAILY_KPI_SQL = f"""
SELECT stop_timestamp::DATE AS day, count(*)::BIGINT AS sessions, sum(total_energy) AS energy_kwh,
  avg(total_time) AS mean_hours, avg(total_parking_time) AS mean_parking_hours,
  count(DISTINCT charge_point_id)::BIGINT AS chargers
FROM {DISTINCT_SESSIONS} WHERE stop_timestamp IS NOT NULL GROUP BY 1
"""


def charger_daily_energy(spark: SparkSession, tables_root: str, stored: DataFrame | None = None) -> DataFrame:
    """Sessions, energy, hours and parking hours per charger and UTC start day."""
    return (
        distinct_sessions(spark, tables_root, stored)
        .where(F.col("charge_point_id").isNotNull() & F.col("start_timestamp").isNotNull())
        .groupBy("charge_point_id", utc_date(F.col("start_timestamp")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("total_energy").alias("energy_kwh"),
            F.sum("total_time").alias("hours"),
            F.sum("total_parking_time").alias("parking_hours"),
        )
    )


CHARGER_DAILY_ENERGY_SQL = f"""
SELECT charge_point_id, start_timestamp::DATE AS day, count(*)::BIGINT AS sessions,
  sum(total_energy) AS energy_kwh, sum(total_time) AS hours, sum(total_parking_time) AS parking_hours
FROM {DISTINCT_SESSIONS} WHERE charge_point_id IS NOT NULL AND start_timestamp IS NOT NULL GROUP BY 1, 2
"""


def idle_share_per_session(spark: SparkSession, tables_root: str) -> DataFrame:
    """Share of each session's duration spent parked without charging (can exceed 1)."""
    return (
        distinct_sessions(spark, tables_root)
        .where((F.col("total_time") > 0) & F.col("total_parking_time").isNotNull())
        .select(
            "charge_point_id", "transaction_id", "total_time", "total_parking_time",
            (F.col("total_parking_time") / F.col("total_time")).alias("idle_share"),
        )
    )


IDLE_SHARE_PER_SESSION_SQL = f"""
SELECT charge_point_id, transaction_id, total_time, total_parking_time,
  total_parking_time / total_time AS idle_share
FROM {DISTINCT_SESSIONS} WHERE total_time > 0 AND total_parking_time IS NOT NULL
"""


_TIE_BREAK = ["stop_timestamp", "total_time", "start_timestamp", "meter_start", "meter_stop", "total_energy"]


def longest_parking_top(spark: SparkSession, tables_root: str, k: int = 100) -> DataFrame:
    """The ``k`` sessions with the longest parking time.

    ``orderBy().limit()`` plans a distributed top-k: each partition keeps its best ``k``
    rows and only those are merged, so no task sorts the whole table.
    """
    order = [
        F.col("total_parking_time").desc(),
        F.col("transaction_id").asc_nulls_last(),
        F.col("charge_point_id").asc_nulls_last(),
        # remaining columns only make the order of otherwise tied sessions repeatable
        *[F.col(c).asc_nulls_last() for c in _TIE_BREAK],
    ]
    top = (
        distinct_sessions(spark, tables_root)
        .where(F.col("total_parking_time").isNotNull())
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "charge_point_id", "transaction_id", "stop_timestamp", "total_time", "total_parking_time",
    )


LONGEST_PARKING_TOP_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_parking_time DESC, transaction_id ASC NULLS LAST,
    charge_point_id ASC NULLS LAST, stop_timestamp ASC NULLS LAST, total_time ASC NULLS LAST,
    start_timestamp ASC NULLS LAST, meter_start ASC NULLS LAST, meter_stop ASC NULLS LAST,
    total_energy ASC NULLS LAST)::INTEGER AS rank,
    charge_point_id, transaction_id, stop_timestamp, total_time, total_parking_time
  FROM {DISTINCT_SESSIONS} WHERE total_parking_time IS NOT NULL
) WHERE rank <= 100
"""


def fleet_monthly_energy(spark: SparkSession, tables_root: str) -> DataFrame:
    """Sessions and energy per fleet (the parent tag of the card) and UTC month."""
    log = message_log(spark, tables_root)
    fleets = (
        decode.start_responses(log)
        .where(F.col("id_tag_info_parent_id_tag").isNotNull() & F.col("transaction_id").isNotNull())
        .select("transaction_id", F.col("id_tag_info_parent_id_tag").alias("parent_id_tag"))
        .distinct()
    )
    sessions = distinct_sessions(spark, tables_root).where(
        F.col("transaction_id").isNotNull() & F.col("start_timestamp").isNotNull()
    )
    return (
        sessions.join(fleets, "transaction_id")
        .groupBy("parent_id_tag", utc_month_start(F.col("start_timestamp")).alias("month"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("total_energy").alias("energy_kwh"))
    )


FLEET_MONTHLY_ENERGY_SQL = f"""
WITH f AS (
  SELECT DISTINCT transaction_id, id_tag_info_parent_id_tag AS parent_id_tag FROM ({START_RESPONSES})
  WHERE id_tag_info_parent_id_tag IS NOT NULL AND transaction_id IS NOT NULL
)
SELECT f.parent_id_tag, date_trunc('month', s.start_timestamp)::DATE AS month, count(*)::BIGINT AS sessions,
  sum(s.total_energy) AS energy_kwh
FROM {DISTINCT_SESSIONS} s JOIN f ON s.transaction_id = f.transaction_id
WHERE s.start_timestamp IS NOT NULL GROUP BY 1, 2
"""


def weekday_hour_pivot(spark: SparkSession, tables_root: str) -> DataFrame:
    """Session starts as a grid: one row per ISO weekday (1 Monday .. 7 Sunday), one column
    per UTC hour ``h00`` .. ``h23``."""
    starts = distinct_sessions(spark, tables_root).where(F.col("start_timestamp").isNotNull())
    day = utc_date(F.col("start_timestamp"))
    cells = starts.select(
        (F.pmod(F.dayofweek(day) + 5, F.lit(7)) + 1).cast("int").alias("weekday"),
        utc_hour(F.col("start_timestamp")).alias("hour"),
    )
    hours = [f"h{h:02d}" for h in range(24)]
    grid = cells.groupBy("weekday").agg(
        *[F.count_if(F.col("hour") == h).alias(name) for h, name in enumerate(hours)]
    )
    weekdays = spark.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    return weekdays.join(grid, "weekday", "left").select(
        "weekday", *[F.coalesce(F.col(h), F.lit(0)).cast("long").alias(h) for h in hours]
    )


WEEKDAY_HOUR_PIVOT_SQL = (
    f"""
WITH c AS (SELECT isodow(start_timestamp)::INTEGER AS weekday, hour(start_timestamp) AS hour
           FROM {DISTINCT_SESSIONS} WHERE start_timestamp IS NOT NULL)
SELECT w.weekday, """
    + ", ".join(f"count_if(c.hour = {h})::BIGINT AS h{h:02d}" for h in range(24))
    + """
FROM range(1, 8) w(weekday) LEFT JOIN c ON c.weekday = w.weekday GROUP BY w.weekday
"""
)


def charger_utilization_daily(spark: SparkSession, tables_root: str, stored: DataFrame | None = None) -> DataFrame:
    """Share of each UTC day in which a charger had at least one session in progress.

    Concurrent sessions on one charger are merged first, so overlapping time counts once.
    """
    intervals = materialize(
        distinct_sessions(spark, tables_root, stored)
        .where(
            F.col("charge_point_id").isNotNull()
            & F.col("start_timestamp").isNotNull()
            & F.col("stop_timestamp").isNotNull()
            & (F.col("stop_timestamp") > F.col("start_timestamp"))
        )
        .select("charge_point_id", "start_timestamp", "stop_timestamp")
    )
    merged = merge_intervals(intervals, ["charge_point_id"], "start_timestamp", "stop_timestamp")
    occupied = _overlap_by_day(merged, "merged_start", "merged_end").groupBy("charge_point_id", "day").agg(
        (F.sum("_overlap_us") / F.lit(3_600_000_000)).alias("occupied_hours")
    )
    counted = (
        _overlap_by_day(intervals, "start_timestamp", "stop_timestamp")
        .groupBy("charge_point_id", "day")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    return occupied.join(counted, ["charge_point_id", "day"]).select(
        "charge_point_id", "day", "occupied_hours",
        (F.col("occupied_hours") / 24).alias("utilization"), "sessions",
    )


def _overlap_by_day(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row per interval and UTC day it overlaps for a positive time, with the overlap."""
    days = F.sequence(utc_date(F.col(start)), utc_date(F.col(end)))
    exploded = df.select("*", F.explode(days).alias("day"))
    day_start = F.unix_date("day").cast("long") * F.lit(86_400_000_000)
    overlap = F.least(F.unix_micros(end), day_start + F.lit(86_400_000_000)) - F.greatest(
        F.unix_micros(start), day_start
    )
    return exploded.withColumn("_overlap_us", overlap).where(F.col("_overlap_us") > 0)


CHARGER_UTILIZATION_DAILY_SQL = f"""
WITH i AS (
  SELECT charge_point_id, start_timestamp AS s, stop_timestamp AS e FROM {DISTINCT_SESSIONS}
  WHERE charge_point_id IS NOT NULL AND start_timestamp IS NOT NULL AND stop_timestamp IS NOT NULL
    AND stop_timestamp > start_timestamp
), o AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY charge_point_id ORDER BY s, e
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens FROM i
), g AS (
  SELECT *, sum(opens) OVER (PARTITION BY charge_point_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM o
), m AS (
  SELECT charge_point_id, min(s) AS s, max(e) AS e FROM g GROUP BY charge_point_id, grp
), md AS (
  SELECT charge_point_id, d::DATE AS day,
    epoch_us(least(e, d + INTERVAL 1 DAY)) - epoch_us(greatest(s, d)) AS us
  FROM m, unnest(generate_series(date_trunc('day', s), date_trunc('day', e), INTERVAL 1 DAY)) t(d)
), id AS (
  SELECT charge_point_id, d::DATE AS day,
    epoch_us(least(e, d + INTERVAL 1 DAY)) - epoch_us(greatest(s, d)) AS us
  FROM i, unnest(generate_series(date_trunc('day', s), date_trunc('day', e), INTERVAL 1 DAY)) t(d)
), occ AS (
  SELECT charge_point_id, day, sum(us) / 3.6e9 AS occupied_hours FROM md WHERE us > 0 GROUP BY ALL
), cnt AS (
  SELECT charge_point_id, day, count(*)::BIGINT AS sessions FROM id WHERE us > 0 GROUP BY ALL
)
SELECT occ.charge_point_id, occ.day, occupied_hours, occupied_hours / 24 AS utilization, sessions
FROM occ JOIN cnt ON occ.charge_point_id = cnt.charge_point_id AND occ.day = cnt.day
"""


def card_charger_components(edges: DataFrame) -> DataFrame:
    """Connected components of a card-charger graph given as ``tag, charger`` edges.

    Each node is labelled with the smallest charger id of its component. Node ids carry a prefix
    that keeps cards and chargers apart and sorts chargers first.
    """
    links = edges.select(F.concat(F.lit("0"), "charger").alias("a"), F.concat(F.lit("1"), "tag").alias("b"))
    kind = F.when(F.col("id").startswith("0"), "charger").otherwise("tag")
    return component_labels(links).select(
        kind.alias("node_kind"), F.expr("substring(id, 2)").alias("node_id"), F.expr("substring(component, 2)").alias("component")
    )


def id_tag_charger_components(spark: SparkSession, tables_root: str) -> DataFrame:
    """Connected communities of charging cards and the chargers where they ended sessions."""
    edges = (
        decode.stop_requests(message_log(spark, tables_root))
        .where(F.col("id_tag").isNotNull() & F.col("charge_point_id").isNotNull())
        .select(normalised_tag(F.col("id_tag")).alias("tag"), F.col("charge_point_id").alias("charger"))
    )
    return card_charger_components(edges)


def stratified_session_sample(
    spark: SparkSession, tables_root: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the sessions of every site.

    Whether a session is kept depends only on a hash of its own columns and ``seed``, so the
    draw is independent per session, the same on every run, and never needs to see a whole
    site at once.
    """
    sessions = sessions_with_site(spark, tables_root).where(F.col("charge_point_id").isNotNull())
    columns = [
        "site_id", "charge_point_id", "transaction_id", "meter_start", "meter_stop",
        "start_timestamp", "stop_timestamp", "total_time", "total_energy", "total_parking_time",
    ]
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return sessions.where(draw < fraction).select(*columns)


def charger_idle_gaps(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per charger: sessions, hours with a session in progress, and the longest stretch with
    none, to spot chargers that silently stopped being used.

    Concurrent sessions are merged first, so a gap is time in which no connector was busy.
    """
    intervals = materialize(
        distinct_sessions(spark, tables_root)
        .where(
            F.col("charge_point_id").isNotNull()
            & F.col("start_timestamp").isNotNull()
            & F.col("stop_timestamp").isNotNull()
            & (F.col("stop_timestamp") > F.col("start_timestamp"))
        )
        .select("charge_point_id", "start_timestamp", "stop_timestamp")
    )
    merged = materialize(merge_intervals(intervals, ["charge_point_id"], "start_timestamp", "stop_timestamp"))
    steps = with_previous(merged, ["charge_point_id"], "merged_start", [], ["merged_end"])
    gap_hours = (F.unix_micros("merged_start") - F.unix_micros("prev_merged_end")) / F.lit(3_600_000_000)
    gaps = (
        steps.where(F.col("prev_merged_end").isNotNull())
        .groupBy("charge_point_id")
        .agg(
            F.max(gap_hours).alias("longest_idle_hours"),
            F.max_by(F.col("prev_merged_end"), F.struct(gap_hours, -F.unix_micros("prev_merged_end"))).alias(
                "longest_idle_start"
            ),
        )
    )
    busy = merged.groupBy("charge_point_id").agg(
        (F.sum(F.unix_micros("merged_end") - F.unix_micros("merged_start")) / F.lit(3_600_000_000)).alias("busy_hours"),
        F.max("merged_end").alias("last_activity"),
    )
    counts = intervals.groupBy("charge_point_id").agg(F.count(F.lit(1)).alias("sessions"))
    return (
        counts.join(busy, "charge_point_id")
        .join(gaps, "charge_point_id", "left")
        .select("charge_point_id", "sessions", "busy_hours", "longest_idle_hours", "longest_idle_start", "last_activity")
    )


CHARGER_IDLE_GAPS_SQL = f"""
WITH i AS (
  SELECT charge_point_id, start_timestamp AS s, stop_timestamp AS e FROM {DISTINCT_SESSIONS}
  WHERE charge_point_id IS NOT NULL AND start_timestamp IS NOT NULL AND stop_timestamp IS NOT NULL
    AND stop_timestamp > start_timestamp
), o AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY charge_point_id ORDER BY s, e
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens FROM i
), g AS (
  SELECT *, sum(opens) OVER (PARTITION BY charge_point_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM o
), m AS (
  SELECT charge_point_id, min(s) AS s, max(e) AS e FROM g GROUP BY charge_point_id, grp
), gaps AS (
  SELECT charge_point_id, lag(e) OVER (PARTITION BY charge_point_id ORDER BY s) AS prev_e, s FROM m
)
SELECT c.charge_point_id, c.sessions, b.busy_hours, x.longest_idle_hours, x.longest_idle_start, b.last_activity
FROM (SELECT charge_point_id, count(*)::BIGINT AS sessions FROM i GROUP BY 1) c
JOIN (SELECT charge_point_id, sum(epoch_us(e) - epoch_us(s)) / 3.6e9 AS busy_hours, max(e) AS last_activity
      FROM m GROUP BY 1) b ON b.charge_point_id = c.charge_point_id
LEFT JOIN (SELECT charge_point_id, max((epoch_us(s) - epoch_us(prev_e)) / 3.6e9) AS longest_idle_hours,
             arg_max(prev_e, ((epoch_us(s) - epoch_us(prev_e)), -epoch_us(prev_e))) AS longest_idle_start
           FROM gaps WHERE prev_e IS NOT NULL GROUP BY 1) x ON x.charge_point_id = c.charge_point_id
"""
