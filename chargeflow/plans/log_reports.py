"""Reports over the raw message log: traffic, copies, pairing, lateness, schema drift, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.functions.json_text import is_json_object, json_object
from chargeflow.functions.time import parse_instant
from chargeflow.operators.kinds import KNOWN_ACTIONS, SILVER_KINDS
from chargeflow.operators.materialize import materialize, shuffles_grow_with
from chargeflow.operators.sequences import with_previous
from chargeflow.plans.common import message_log
from chargeflow.plans import expected_sql
from chargeflow.plans.expected_sql import instant, json_text
from chargeflow.sources.store import read_table, shared_work_dir, write_table
from chargeflow.sources.tables import LOG_COLUMNS, read_input_table

MESSAGE_KEY = ["message_id", "message_type", "charge_point_id", "action", "body"]


def message_kind_counts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Rows and distinct message ids per raw (action, message_type) pair."""
    return (
        message_log(spark, tables_root)
        .groupBy("action", "message_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("message_id").alias("messages"))
    )


MESSAGE_KIND_COUNTS_SQL = """
SELECT action, message_type, count(*)::BIGINT AS rows, count(DISTINCT message_id)::BIGINT AS messages
FROM cp_messages GROUP BY action, message_type
"""


def duplicate_messages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Log rows stored more than once, identical in all six columns, with their copy count."""
    log = message_log(spark, tables_root)
    copies = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    with shuffles_grow_with(log):
        return materialize(copies)


DUPLICATE_MESSAGES_SQL = """
SELECT message_id, message_type, charge_point_id, action, write_timestamp, body, count(*)::BIGINT AS copies
FROM cp_messages GROUP BY ALL HAVING count(*) >= 2
"""


def dedup_messages(log: DataFrame) -> DataFrame:
    """One row per message (same id, type, charger, action and body): its earliest logged copy.

    Write times share one fixed-width ISO format, so the smallest text is the earliest time.
    """
    return log.groupBy(*MESSAGE_KEY).agg(F.min("write_timestamp").alias("write_timestamp")).select(
        *LOG_COLUMNS
    )


def dedup_log(spark: SparkSession, tables_root: str) -> DataFrame:
    """Store the deduplicated message log and return it."""
    out = f"{shared_work_dir(spark, 'dedup_log')}/log"
    log = message_log(spark, tables_root)
    with shuffles_grow_with(log):
        write_table(dedup_messages(log), out)
    return read_table(spark, out)


DEDUP_LOG_SQL = """
SELECT message_id, message_type, charge_point_id, action, min(write_timestamp) AS write_timestamp, body
FROM cp_messages GROUP BY message_id, message_type, charge_point_id, action, body
"""


def unmatched_messages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Message ids with requests but no response, or responses but no request."""
    log = message_log(spark, tables_root).where(F.col("message_type").isin("2", "3"))
    per_id = log.groupBy("message_id").agg(
        F.count_if(F.col("message_type") == "2").alias("_requests"),
        F.count_if(F.col("message_type") == "3").alias("_responses"),
        F.min("action").alias("action"),
    )
    return per_id.where((F.col("_requests") == 0) | (F.col("_responses") == 0)).select(
        "message_id",
        (F.col("_requests") > 0).alias("has_request"),
        "action",
        (F.col("_requests") + F.col("_responses")).alias("rows"),
    )


UNMATCHED_MESSAGES_SQL = """
SELECT message_id, count_if(message_type = '2') > 0 AS has_request, min(action) AS action,
  count(*)::BIGINT AS rows
FROM cp_messages WHERE message_type IN ('2', '3')
GROUP BY message_id HAVING count_if(message_type = '2') = 0 OR count_if(message_type = '3') = 0
"""

_TIMED_ACTIONS = ("StartTransaction", "StopTransaction", "StatusNotification", "MeterValues")


def _event_and_write_times(log: DataFrame) -> DataFrame:
    """Requests that report an event time, with that time and the log's write time."""
    timed = log.where((F.col("message_type") == "2") & F.col("action").isin(*_TIMED_ACTIONS))
    body = json_object(F.col("body"), "timestamp string, meter_value array<struct<timestamp string>>")
    reading_times = F.transform(body["meter_value"], lambda r: parse_instant(r["timestamp"]))
    event_time = F.when(F.col("action") == "MeterValues", F.array_max(reading_times)).otherwise(
        parse_instant(body["timestamp"])
    )
    return timed.select(
        "message_id",
        "charge_point_id",
        "action",
        event_time.alias("event_time"),
        parse_instant(F.col("write_timestamp")).alias("write_time"),
    ).where(F.col("event_time").isNotNull() & F.col("write_time").isNotNull())


def late_arrivals(spark: SparkSession, tables_root: str) -> DataFrame:
    """Messages logged more than an hour after the event they report."""
    delay = F.floor(
        (F.unix_micros("write_time") - F.unix_micros("event_time")) / F.lit(1_000_000)
    ).cast("long")
    return (
        _event_and_write_times(message_log(spark, tables_root))
        .withColumn("delay_seconds", delay)
        .where(F.col("delay_seconds") > 3600)
    )


def clock_skew_per_charger(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per charger: how far reported event times sit from the central write times."""
    offset = (F.unix_micros("write_time") - F.unix_micros("event_time")) / F.lit(1_000_000)
    return (
        _event_and_write_times(message_log(spark, tables_root))
        .withColumn("_offset", offset)
        .groupBy("charge_point_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.avg("_offset").alias("mean_offset_seconds"),
            F.max("_offset").alias("max_offset_seconds"),
            F.count_if(F.col("event_time") > F.col("write_time")).alias("ahead_count"),
        )
    )


_EVENT_TIMES_SQL = f"""
WITH t AS (
  SELECT *, {expected_sql.json_object('body')} AS j FROM cp_messages
  WHERE message_type = '2' AND action IN ('StartTransaction', 'StopTransaction', 'StatusNotification', 'MeterValues')
), e AS (
  SELECT message_id, charge_point_id, action,
    CASE WHEN action = 'MeterValues' THEN
      CASE WHEN json_type(j, '$.meter_value') = 'ARRAY' THEN
        list_max(list_transform(json_extract(j, '$.meter_value[*]'),
          lambda r: CASE WHEN json_type(r) = 'OBJECT' THEN {instant(json_text('r', 'timestamp'))} END))
      END
    ELSE {instant(json_text('j', 'timestamp'))} END AS event_time,
    {instant('write_timestamp')} AS write_time
  FROM t
)
SELECT * FROM e WHERE event_time IS NOT NULL AND write_time IS NOT NULL
"""

LATE_ARRIVALS_SQL = f"""
SELECT *, ((epoch_us(write_time) - epoch_us(event_time)) // 1000000)::BIGINT AS delay_seconds
FROM ({_EVENT_TIMES_SQL}) WHERE (epoch_us(write_time) - epoch_us(event_time)) // 1000000 > 3600
"""

CLOCK_SKEW_PER_CHARGER_SQL = f"""
SELECT charge_point_id, count(*)::BIGINT AS messages,
  avg((epoch_us(write_time) - epoch_us(event_time)) / 1e6) AS mean_offset_seconds,
  max((epoch_us(write_time) - epoch_us(event_time)) / 1e6) AS max_offset_seconds,
  count_if(event_time > write_time)::BIGINT AS ahead_count
FROM ({_EVENT_TIMES_SQL}) GROUP BY charge_point_id
"""


def unknown_body_keys(spark: SparkSession, tables_root: str) -> DataFrame:
    """Top-level body keys the decoders do not read, per routed message kind (schema drift)."""
    log = message_log(spark, tables_root)
    routed = None
    for kind in SILVER_KINDS:
        known = T.StructType.fromDDL(kind.body_schema).fieldNames()
        rows = log.where(kind.matches()).select(
            F.lit(kind.action).alias("action"),
            F.lit(kind.message_type).alias("message_type"),
            "charge_point_id",
            F.explode(
                F.array_except(
                    F.array_distinct(F.when(is_json_object(F.col("body")), F.json_object_keys("body"))),
                    F.array(*[F.lit(k) for k in known]),
                )
            ).alias("json_key"),
        )
        routed = rows if routed is None else routed.unionByName(rows)
    return routed.groupBy("action", "message_type", "json_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("charge_point_id").alias("chargers")
    )


UNKNOWN_BODY_KEYS_SQL = """
WITH k AS (
  SELECT action, TRY_CAST(message_type AS INTEGER) AS message_type, charge_point_id,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN json_keys(body) END END AS keys
  FROM cp_messages
  WHERE (action = 'StartTransaction' AND TRY_CAST(message_type AS INTEGER) IN (2, 3))
     OR (action = 'StopTransaction' AND TRY_CAST(message_type AS INTEGER) = 2)
     OR (action = 'MeterValues' AND TRY_CAST(message_type AS INTEGER) = 2)
), e AS (
  SELECT action, message_type, charge_point_id, unnest(list_distinct(keys)) AS json_key FROM k
)
SELECT action, message_type, json_key, count(*)::BIGINT AS rows, count(DISTINCT charge_point_id)::BIGINT AS chargers
FROM e
WHERE NOT (
  (action = 'StartTransaction' AND message_type = 2 AND json_key IN ('connector_id', 'id_tag', 'meter_start', 'timestamp', 'reservation_id'))
  OR (action = 'StartTransaction' AND message_type = 3 AND json_key IN ('transaction_id', 'id_tag_info'))
  OR (action = 'StopTransaction' AND json_key IN ('meter_stop', 'timestamp', 'transaction_id', 'reason', 'id_tag', 'transaction_data'))
  OR (action = 'MeterValues' AND json_key IN ('connector_id', 'transaction_id', 'meter_value')))
GROUP BY ALL
"""


def validation_problem():
    """The first failing check of a log row, or NULL for a clean row."""
    return (
        F.when(~F.coalesce(F.col("message_type").isin("2", "3", "4"), F.lit(False)), "bad_type")
        .when(~F.coalesce(F.col("action").isin(*KNOWN_ACTIONS), F.lit(False)), "bad_action")
        .when(F.coalesce(F.col("charge_point_id"), F.lit("")) == "", "no_charger")
        .when(~is_json_object(F.col("body")), "bad_body")
    )


def log_validation_quarantine(spark: SparkSession, tables_root: str) -> DataFrame:
    """Label every row with its first problem; store clean and quarantined rows apart."""
    labelled = message_log(spark, tables_root).withColumn("problem", validation_problem())
    root = shared_work_dir(spark, "validation")
    write_table(labelled.where(F.col("problem").isNull()).drop("problem"), f"{root}/clean_log")
    write_table(labelled.where(F.col("problem").isNotNull()), f"{root}/quarantine")
    clean = read_table(spark, f"{root}/clean_log").withColumn("problem", F.lit(None).cast("string"))
    return clean.unionByName(read_table(spark, f"{root}/quarantine"))


LOG_VALIDATION_QUARANTINE_SQL = """
SELECT *, CASE
  WHEN message_type IS NULL OR message_type NOT IN ('2', '3', '4') THEN 'bad_type'
  WHEN action IS NULL OR action NOT IN ('Authorize', 'BootNotification', 'DataTransfer', 'Heartbeat',
    'MeterValues', 'StartTransaction', 'StatusNotification', 'StopTransaction') THEN 'bad_action'
  WHEN charge_point_id IS NULL OR charge_point_id = '' THEN 'no_charger'
  WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
  WHEN json_type(body) <> 'OBJECT' THEN 'bad_body'
  END AS problem
FROM cp_messages
"""


def heartbeat_gaps(log: DataFrame, hours: float = 12.0) -> DataFrame:
    """Stretches of more than ``hours`` between consecutive requests of a charger."""
    times = (
        log.where((F.col("message_type") == "2") & F.col("charge_point_id").isNotNull())
        .select("charge_point_id", parse_instant(F.col("write_timestamp")).alias("t"))
        .where(F.col("t").isNotNull())
        .distinct()
    )
    pairs = with_previous(times, ["charge_point_id"], "t", [], ["t"])
    gap_hours = (F.unix_micros("t") - F.unix_micros("prev_t")) / F.lit(3_600_000_000)
    return pairs.where(gap_hours > hours).select(
        "charge_point_id",
        F.col("prev_t").alias("gap_start"),
        F.col("t").alias("gap_end"),
        gap_hours.alias("gap_hours"),
    )


def heartbeat_outages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Periods of more than twelve hours in which a charger sent no request."""
    return heartbeat_gaps(message_log(spark, tables_root))


HEARTBEAT_OUTAGES_SQL = f"""
WITH t AS (
  SELECT DISTINCT charge_point_id, {instant('write_timestamp')} AS t
  FROM cp_messages WHERE message_type = '2' AND charge_point_id IS NOT NULL
), p AS (
  SELECT charge_point_id, lag(t) OVER (PARTITION BY charge_point_id ORDER BY t) AS gap_start, t AS gap_end
  FROM t WHERE t IS NOT NULL
)
SELECT charge_point_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM p WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 > 12
"""


def heavy_hitter_chargers(spark: SparkSession, tables_root: str, share: float = 0.01) -> DataFrame:
    """Chargers producing at least ``share`` of all log rows (with a charger), with counts.

    Counts are exact: a grouped count is combined map-side, so it costs no more than a
    sketch would, and the share threshold is applied to the true totals.
    """
    log = message_log(spark, tables_root).where(F.col("charge_point_id").isNotNull())
    total = log.groupBy().count().scalar()
    counts = log.groupBy("charge_point_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.where(F.col("rows_estimate") >= F.lit(share) * total)


def data_transfer_volume(spark: SparkSession, tables_root: str) -> DataFrame:
    """Vendor-specific data-transfer requests per vendor: messages, chargers and characters."""
    body = json_object(F.col("body"), "vendor_id string, data string")
    rows = (
        message_log(spark, tables_root)
        .where((F.col("action") == "DataTransfer") & (F.col("message_type") == "2"))
        .select("charge_point_id", body["vendor_id"].alias("vendor_id"), body["data"].alias("data"))
    )
    return rows.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("charge_point_id").alias("chargers"),
        F.sum(F.length("data")).cast("long").alias("total_chars"),
        F.max(F.length("data")).cast("int").alias("max_chars"),
    )


DATA_TRANSFER_VOLUME_SQL = f"""
WITH d AS (
  SELECT charge_point_id, {json_text('j', 'vendor_id')} AS vendor_id, {json_text('j', 'data')} AS data
  FROM (SELECT *, {expected_sql.json_object('body')} AS j FROM cp_messages
        WHERE action = 'DataTransfer' AND message_type = '2')
)
SELECT vendor_id, count(*)::BIGINT AS messages, count(DISTINCT charge_point_id)::BIGINT AS chargers,
  sum(length(data))::BIGINT AS total_chars, max(length(data))::INTEGER AS max_chars
FROM d GROUP BY vendor_id
"""


def unregistered_chargers(spark: SparkSession, tables_root: str) -> DataFrame:
    """Charger ids in the log that no registry row carries (compared exactly)."""
    per_charger = (
        message_log(spark, tables_root)
        .where(F.col("charge_point_id").isNotNull())
        .groupBy("charge_point_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("write_timestamp").alias("first_write"),
            F.max("write_timestamp").alias("last_write"),
        )
    )
    known = read_input_table(spark, tables_root, "charge_points").select("charge_point_id")
    return per_charger.join(known, "charge_point_id", "left_anti")


UNREGISTERED_CHARGERS_SQL = """
SELECT charge_point_id, count(*)::BIGINT AS rows, min(write_timestamp) AS first_write,
  max(write_timestamp) AS last_write
FROM cp_messages
WHERE charge_point_id IS NOT NULL
  AND charge_point_id NOT IN (SELECT charge_point_id FROM charge_points WHERE charge_point_id IS NOT NULL)
GROUP BY charge_point_id
"""


def event_time_parse_audit(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many start, stop and reading event times parse, fail to parse, or are missing."""
    log = message_log(spark, tables_root)
    from chargeflow.operators.kinds import METER_REQUEST, START_REQUEST, STOP_REQUEST

    def texts(kind, source):
        return log.where(kind.matches()).select(
            F.lit(source).alias("source"), json_object(F.col("body"), "timestamp string")["timestamp"].alias("text")
        )

    readings = (
        log.where(METER_REQUEST.matches())
        .select(F.explode(json_object(F.col("body"), "meter_value array<struct<timestamp string>>")["meter_value"]).alias("r"))
        .select(F.lit("reading").alias("source"), F.col("r.timestamp").alias("text"))
    )
    items = texts(START_REQUEST, "start").unionByName(texts(STOP_REQUEST, "stop")).unionByName(readings)
    outcome = (
        F.when(F.col("text").isNull(), "missing")
        .when(parse_instant(F.col("text")).isNull(), "unparseable")
        .otherwise("parsed")
    )
    counts = items.groupBy("source").agg(
        *[F.count_if(outcome == o).alias(o) for o in ("parsed", "unparseable", "missing")]
    )
    every_source = items.sparkSession.createDataFrame(
        [("start",), ("stop",), ("reading",)], "source string"
    )
    return (
        every_source.join(counts, "source", "left")
        .unpivot("source", ["parsed", "unparseable", "missing"], "outcome", "rows")
        .select("source", "outcome", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    )


EVENT_TIME_PARSE_AUDIT_SQL = f"""
WITH items AS (
  SELECT 'start' AS source, {json_text('j', 'timestamp')} AS text
  FROM (SELECT {expected_sql.json_object('body')} AS j FROM cp_messages
        WHERE action = 'StartTransaction' AND TRY_CAST(message_type AS INTEGER) = 2)
  UNION ALL
  SELECT 'stop', {json_text('j', 'timestamp')}
  FROM (SELECT {expected_sql.json_object('body')} AS j FROM cp_messages
        WHERE action = 'StopTransaction' AND TRY_CAST(message_type AS INTEGER) = 2)
  UNION ALL
  SELECT 'reading', CASE WHEN json_type(r) = 'OBJECT' THEN {json_text('r', 'timestamp')} END
  FROM (SELECT unnest(json_extract(j, '$.meter_value[*]')) AS r
        FROM (SELECT {expected_sql.json_object('body')} AS j FROM cp_messages
              WHERE action = 'MeterValues' AND TRY_CAST(message_type AS INTEGER) = 2)
        WHERE json_type(j, '$.meter_value') = 'ARRAY')
), o AS (
  SELECT source, CASE WHEN text IS NULL THEN 'missing'
    WHEN ({instant('text')}) IS NULL THEN 'unparseable' ELSE 'parsed' END AS outcome FROM items
), grid AS (
  SELECT * FROM (VALUES ('start'), ('stop'), ('reading')) s(source),
    (VALUES ('parsed'), ('unparseable'), ('missing')) o(outcome)
)
SELECT g.source, g.outcome, count(o.source)::BIGINT AS rows
FROM grid g LEFT JOIN o ON g.source = o.source AND g.outcome = o.outcome
GROUP BY g.source, g.outcome
"""
