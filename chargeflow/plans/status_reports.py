"""Reports over connector status notifications and boot notifications, and the registry merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.time import parse_instant
from chargeflow.operators import decode
from chargeflow.operators.materialize import materialize
from chargeflow.operators.runs import state_runs
from chargeflow.operators.sequences import carry_forward_asof, with_previous
from chargeflow.plans.common import REGISTRY_COLUMNS, message_log, registry
from chargeflow.plans.expected_sql import (
    REGISTRY_LATEST,
    TOTAL_POWER_SAMPLES,
    instant,
    json_int,
    json_object,
    json_text,
)
from chargeflow.sources.store import read_table, shared_work_dir, write_table

CONNECTOR = ["charge_point_id", "connector_id"]


def connector_statuses(log: DataFrame) -> DataFrame:
    """Status reports with a connector, a status and a readable event time."""
    return decode.status_reports(log).where(
        F.col("connector_id").isNotNull() & F.col("status").isNotNull() & F.col("timestamp").isNotNull()
    )


def samples_with_status_asof(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each total-power sample with the connector status last reported at or before it."""
    log = message_log(spark, tables_root)
    samples = decode.total_power_samples(decode.meter_samples(log)).where(
        F.col("charge_point_id").isNotNull() & F.col("connector_id").isNotNull() & F.col("timestamp").isNotNull()
    ).select("message_id", "charge_point_id", "connector_id", "timestamp", "value")
    reports = connector_statuses(log).where(F.col("charge_point_id").isNotNull()).select(
        *CONNECTOR, F.col("timestamp").alias("status_time"), "status"
    )
    joined = carry_forward_asof(samples, reports, CONNECTOR, "timestamp", "status_time", ["status"])
    return joined.select(
        "message_id", "charge_point_id", "connector_id", "timestamp", "value", "status",
        F.col("asof_time").alias("status_time"),
    )


STATUS_REPORTS_SQL = f"""
(SELECT message_id, charge_point_id, write_timestamp, {json_int('j', 'connector_id')} AS connector_id,
   {json_text('j', 'status')} AS status, {json_text('j', 'error_code')} AS error_code,
   {instant(json_text('j', 'timestamp'))} AS timestamp
 FROM (SELECT *, {json_object('body')} AS j FROM cp_messages
       WHERE action = 'StatusNotification' AND TRY_CAST(message_type AS INTEGER) = 2))
"""

_CONNECTORSTATUS_REPORTS_SQL = f"""
(SELECT * FROM {STATUS_REPORTS_SQL} WHERE connector_id IS NOT NULL AND status IS NOT NULL AND timestamp IS NOT NULL)
"""

# Ties between reports at the matched time are open; this statement takes the largest status.
SAMPLES_WITH_STATUS_ASOF_SQL = f"""
SELECT s.message_id, s.charge_point_id, s.connector_id, s.timestamp, s.value,
  (SELECT max(r.status) FROM {_CONNECTORSTATUS_REPORTS_SQL} r WHERE r.charge_point_id = s.charge_point_id
     AND r.connector_id = s.connector_id AND r.timestamp = (
       SELECT max(r2.timestamp) FROM {_CONNECTORSTATUS_REPORTS_SQL} r2 WHERE r2.charge_point_id = s.charge_point_id
         AND r2.connector_id = s.connector_id AND r2.timestamp <= s.timestamp)) AS status,
  (SELECT max(r2.timestamp) FROM {_CONNECTORSTATUS_REPORTS_SQL} r2 WHERE r2.charge_point_id = s.charge_point_id
     AND r2.connector_id = s.connector_id AND r2.timestamp <= s.timestamp) AS status_time
FROM ({TOTAL_POWER_SAMPLES}) s
WHERE s.charge_point_id IS NOT NULL AND s.connector_id IS NOT NULL AND s.timestamp IS NOT NULL
"""


def connector_status_durations(spark: SparkSession, tables_root: str) -> DataFrame:
    """Hours each connector spent in each reported status.

    A status lasts until the connector's next report (by time, then status text); the last
    report of a connector lasts no time.
    """
    reports = materialize(
        connector_statuses(message_log(spark, tables_root))
        .select(*CONNECTOR, "timestamp", "status")
        .distinct()
    )
    steps = with_previous(reports, CONNECTOR, "timestamp", ["status"], ["timestamp", "status"])
    spent = (
        steps.where(F.col("prev_timestamp").isNotNull())
        .groupBy(*CONNECTOR, F.col("prev_status").alias("status"))
        .agg(F.sum(F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")).alias("_us"))
    )
    counts = reports.groupBy(*CONNECTOR, "status").agg(F.count(F.lit(1)).alias("reports"))
    on = (
        counts["charge_point_id"].eqNullSafe(spent["charge_point_id"])
        & (counts["connector_id"] == spent["connector_id"])
        & (counts["status"] == spent["status"])
    )
    return counts.join(spent, on, "left").select(
        counts["charge_point_id"], counts["connector_id"], counts["status"],
        (F.coalesce(spent["_us"], F.lit(0)) / F.lit(3_600_000_000)).alias("hours"),
        "reports",
    )


CONNECTOR_STATUS_DURATIONS_SQL = f"""
WITH r AS (SELECT DISTINCT charge_point_id, connector_id, timestamp, status FROM {_CONNECTORSTATUS_REPORTS_SQL}),
n AS (SELECT *, lead(timestamp) OVER (PARTITION BY charge_point_id, connector_id ORDER BY timestamp, status) AS nxt FROM r)
SELECT charge_point_id, connector_id, status,
  coalesce(sum(epoch_us(nxt) - epoch_us(timestamp)), 0) / 3.6e9 AS hours, count(*)::BIGINT AS reports
FROM n GROUP BY ALL
"""


def fault_episodes(log: DataFrame) -> DataFrame:
    """Fault episodes per connector: opened by a report with an error other than
    ``NoError`` and closed by the next ``NoError`` report (still open: no end)."""
    reports = (
        connector_statuses(log)
        .where(F.col("error_code").isNotNull())
        .select(
            *CONNECTOR, "timestamp", "error_code",
            (F.col("error_code") != "NoError").cast("int").alias("fault"),
        )
        .distinct()
    )
    runs = materialize(state_runs(reports, CONNECTOR, "timestamp", "fault", carry_first=["error_code"]))
    faults = runs.where(F.col("fault") == 1).alias("f")
    closers = runs.where(F.col("fault") == 0).select(
        F.struct(*CONNECTOR).alias("_closing"), (F.col("run_id") - 1).alias("_run"),
        F.col("first_timestamp").alias("fault_end"),
    )
    joined = faults.withColumn("_opening", F.struct(*CONNECTOR)).join(
        closers, (F.col("_opening") == F.col("_closing")) & (F.col("run_id") == F.col("_run")), "left"
    )
    return joined.select(
        F.col("f.charge_point_id").alias("charge_point_id"),
        F.col("f.connector_id").alias("connector_id"),
        "error_code",
        F.col("first_timestamp").alias("fault_start"),
        "fault_end",
        ((F.unix_micros("fault_end") - F.unix_micros("first_timestamp")) / F.lit(3_600_000_000)).alias(
            "duration_hours"
        ),
    )


def connector_fault_episodes(spark: SparkSession, tables_root: str) -> DataFrame:
    """When each connector was faulty, and with which error."""
    return fault_episodes(message_log(spark, tables_root))


CONNECTOR_FAULT_EPISODES_SQL = f"""
WITH r AS (
  SELECT DISTINCT charge_point_id, connector_id, timestamp, error_code, (error_code <> 'NoError')::INT AS fault
  FROM {_CONNECTORSTATUS_REPORTS_SQL} WHERE error_code IS NOT NULL
), c AS (
  SELECT *, CASE WHEN fault <> coalesce(lag(fault) OVER w, 0) THEN 1 ELSE 0 END AS chg
  FROM r WINDOW w AS (PARTITION BY charge_point_id, connector_id ORDER BY timestamp, fault)
), g AS (
  SELECT *, sum(chg) OVER (PARTITION BY charge_point_id, connector_id ORDER BY timestamp, fault ROWS UNBOUNDED PRECEDING) AS run_id FROM c
), runs AS (
  SELECT charge_point_id, connector_id, run_id, max(fault) AS fault, min(timestamp) AS s,
    arg_min(error_code, (timestamp, fault, error_code)) AS error_code
  FROM g GROUP BY ALL
)
SELECT f.charge_point_id, f.connector_id, f.error_code, f.s AS fault_start, o.s AS fault_end,
  (epoch_us(o.s) - epoch_us(f.s)) / 3.6e9 AS duration_hours
FROM runs f LEFT JOIN runs o ON f.charge_point_id IS NOT DISTINCT FROM o.charge_point_id
  AND f.connector_id = o.connector_id AND o.run_id = f.run_id + 1
WHERE f.fault = 1
"""


def latest_boots(log: DataFrame) -> DataFrame:
    """Per charger: the hardware of its latest boot, the boot's write time and boot count."""
    boots = decode.boot_reports(log).where(F.col("charge_point_id").isNotNull())
    latest = F.struct("vendor", "model", "firmware_version", "serial", "write_timestamp")
    return (
        boots.groupBy("charge_point_id")
        .agg(F.max_by(latest, F.col("write_timestamp")).alias("_b"), F.count(F.lit(1)).alias("boots"))
        .select("charge_point_id", "_b.*", "boots")
    )


def latest_boot_info(spark: SparkSession, tables_root: str) -> DataFrame:
    """Latest reported hardware and firmware per charger, checked against the registry."""
    boots = latest_boots(message_log(spark, tables_root))
    current = registry(spark, tables_root).select(
        F.col("charge_point_id").alias("_id"), F.col("firmware_version").alias("registry_firmware")
    )
    joined = boots.join(current, boots["charge_point_id"] == current["_id"], "left")
    mismatch = F.when(
        F.col("firmware_version").isNotNull() & F.col("registry_firmware").isNotNull(),
        F.col("firmware_version") != F.col("registry_firmware"),
    )
    return joined.select(
        "charge_point_id", "vendor", "model", "firmware_version", "serial", "boots",
        "registry_firmware", mismatch.alias("firmware_mismatch"),
    )


_BOOTS_SQL = f"""
(SELECT charge_point_id, write_timestamp, {json_text('j', 'charge_point_vendor')} AS vendor,
   {json_text('j', 'charge_point_model')} AS model, {json_text('j', 'firmware_version')} AS firmware_version,
   {json_text('j', 'charge_point_serial_number')} AS serial
 FROM (SELECT *, {json_object('body')} AS j FROM cp_messages
       WHERE action = 'BootNotification' AND TRY_CAST(message_type AS INTEGER) = 2 AND charge_point_id IS NOT NULL)
 WHERE j IS NOT NULL)
"""

LATEST_BOOT_INFO_SQL = f"""
WITH b AS (
  SELECT charge_point_id, arg_max(vendor, write_timestamp) AS vendor, arg_max(model, write_timestamp) AS model,
    arg_max(firmware_version, write_timestamp) AS firmware_version, arg_max(serial, write_timestamp) AS serial,
    count(*)::BIGINT AS boots
  FROM {_BOOTS_SQL} GROUP BY 1
)
SELECT b.*, r.firmware_version AS registry_firmware,
  CASE WHEN b.firmware_version IS NOT NULL AND r.firmware_version IS NOT NULL
       THEN b.firmware_version <> r.firmware_version END AS firmware_mismatch
FROM b LEFT JOIN ({REGISTRY_LATEST}) r ON b.charge_point_id = r.charge_point_id
"""


def merge_boot_info(current: DataFrame, boots: DataFrame) -> DataFrame:
    """Upsert the registry with what chargers report at boot.

    Known chargers take vendor, model and firmware from the boot where it reports them, and
    ``updated_at`` becomes the boot's write time only if one of them changed; unknown chargers
    are inserted with those three values. Applying the same boots again changes nothing.
    """
    b = boots.select(
        F.col("charge_point_id").alias("_id"),
        F.col("vendor").alias("_vendor"),
        F.col("model").alias("_model"),
        F.col("firmware_version").alias("_firmware"),
        parse_instant(F.col("write_timestamp")).alias("_boot_time"),
    )
    joined = current.join(b, current["charge_point_id"] == b["_id"], "full")
    changed = None
    for reported, column in (("_vendor", "vendor"), ("_model", "model"), ("_firmware", "firmware_version")):
        differs = F.col(reported).isNotNull() & ~F.col(reported).eqNullSafe(F.col(column))
        changed = differs if changed is None else changed | differs
    known = F.col("charge_point_id").isNotNull()
    merged = {
        "charge_point_id": F.coalesce("charge_point_id", "_id"),
        "vendor": F.coalesce("_vendor", "vendor"),
        "model": F.coalesce("_model", "model"),
        "firmware_version": F.coalesce("_firmware", "firmware_version"),
        "updated_at": F.when(known & F.coalesce(changed, F.lit(False)), F.col("_boot_time"))
        .when(known, F.col("updated_at"))
        .otherwise(F.col("_boot_time")),
    }
    return joined.select(*[merged.get(c, F.col(c)).alias(c) for c in REGISTRY_COLUMNS])


def registry_merge(spark: SparkSession, tables_root: str) -> DataFrame:
    """Store the current registry, merge the latest boot reports into it and store the result."""
    table = f"{shared_work_dir(spark, 'registry')}/registry"
    write_table(registry(spark, tables_root).select(*REGISTRY_COLUMNS), table)
    boots = latest_boots(message_log(spark, tables_root))
    write_table(merge_boot_info(read_table(spark, table), boots), table)
    return read_table(spark, table)


REGISTRY_MERGE_SQL = f"""
WITH t AS ({REGISTRY_LATEST}),
s AS (
  SELECT charge_point_id, arg_max(vendor, write_timestamp) AS vendor, arg_max(model, write_timestamp) AS model,
    arg_max(firmware_version, write_timestamp) AS firmware_version,
    {instant('max(write_timestamp)')} AS boot_time
  FROM {_BOOTS_SQL} GROUP BY 1
)
SELECT coalesce(t.charge_point_id, s.charge_point_id) AS charge_point_id, t.site_id,
  coalesce(s.vendor, t.vendor) AS vendor, coalesce(s.model, t.model) AS model,
  coalesce(s.firmware_version, t.firmware_version) AS firmware_version, t.max_power_kw, t.connector_count,
  t.current_type, t.commissioned_at,
  CASE WHEN t.charge_point_id IS NULL THEN s.boot_time
       WHEN (s.vendor IS NOT NULL AND s.vendor IS DISTINCT FROM t.vendor)
         OR (s.model IS NOT NULL AND s.model IS DISTINCT FROM t.model)
         OR (s.firmware_version IS NOT NULL AND s.firmware_version IS DISTINCT FROM t.firmware_version)
       THEN s.boot_time ELSE t.updated_at END AS updated_at,
  t.is_public, t.notes
FROM t FULL JOIN s ON t.charge_point_id = s.charge_point_id
"""
