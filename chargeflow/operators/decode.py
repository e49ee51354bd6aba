"""Route messages of one kind out of the log and decode their JSON bodies.

Every decoder keeps one row per routed log row (repeats included), except the meter decoder,
which unnests each message into one row per sampled value. Decoding never fails a batch:
a body that is NULL or not JSON keeps its row with NULL fields, and an integer that is
quoted, fractional or beyond 32 bits nulls only that field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.json_text import is_json_object, json_object
from chargeflow.functions.numbers import double_text, int_text, round2
from chargeflow.functions.time import parse_instant
from chargeflow.operators.kinds import (
    BOOT_REPORT,
    METER_REQUEST,
    STATUS_REPORT,
    START_REQUEST,
    START_RESPONSE,
    STOP_REQUEST,
    MessageKind,
)

ENVELOPE = ["message_id", "message_type", "charge_point_id", "action", "write_timestamp"]


def route(log: DataFrame, kind: MessageKind) -> DataFrame:
    """Rows of the log that belong to ``kind``."""
    return log.where(kind.matches())


def _envelope():
    return [
        F.col("message_id"),
        int_text(F.col("message_type").cast("string")).alias("message_type"),
        F.col("charge_point_id"),
        F.col("action"),
        F.col("write_timestamp"),
    ]


def _decoded(log: DataFrame, kind: MessageKind) -> DataFrame:
    return route(log, kind).select(*_envelope(), json_object(F.col("body"), kind.body_schema).alias("b"))


def start_requests(log: DataFrame) -> DataFrame:
    """Start-transaction requests with connector, tag, meter start, start time, reservation."""
    return _decoded(log, START_REQUEST).select(
        *ENVELOPE,
        F.col("b.connector_id").alias("connector_id"),
        F.col("b.id_tag").alias("id_tag"),
        F.col("b.meter_start").alias("meter_start"),
        parse_instant(F.col("b.timestamp")).alias("timestamp"),
        F.col("b.reservation_id").alias("reservation_id"),
    )


def start_responses(log: DataFrame) -> DataFrame:
    """Start-transaction responses: the transaction id handed out and the authorization info."""
    return _decoded(log, START_RESPONSE).select(
        *ENVELOPE,
        F.col("b.transaction_id").alias("transaction_id"),
        F.col("b.id_tag_info.status").alias("id_tag_info_status"),
        F.col("b.id_tag_info.parent_id_tag").alias("id_tag_info_parent_id_tag"),
        F.col("b.id_tag_info.expiry_date").alias("id_tag_info_expiry_date"),
    )


def stop_requests(log: DataFrame) -> DataFrame:
    """Stop-transaction requests: meter stop, stop time, transaction, reason, tag and data."""
    return _decoded(log, STOP_REQUEST).select(
        *ENVELOPE,
        F.col("b.meter_stop").alias("meter_stop"),
        parse_instant(F.col("b.timestamp")).alias("timestamp"),
        F.col("b.transaction_id").alias("transaction_id"),
        F.col("b.reason").alias("reason"),
        F.col("b.id_tag").alias("id_tag"),
        F.col("b.transaction_data").alias("transaction_data"),
    )


def meter_readings(log: DataFrame) -> DataFrame:
    """One row per reading (``meter_value`` element) of each decodable meter message."""
    return _decoded(log, METER_REQUEST).select(
        *ENVELOPE,
        F.col("b.transaction_id").alias("transaction_id"),
        F.col("b.connector_id").alias("connector_id"),
        F.explode("b.meter_value").alias("reading"),
    )


def meter_samples(log: DataFrame) -> DataFrame:
    """One typed row per sampled value; units, context and format are dropped."""
    # The time is parsed once a reading, not once a sample.
    readings = meter_readings(log).select(
        *ENVELOPE,
        "transaction_id",
        "connector_id",
        parse_instant(F.col("reading.timestamp")).alias("timestamp"),
        F.col("reading.sampled_value").alias("sampled_value"),
    )
    return readings.withColumn("s", F.explode("sampled_value")).select(
        *ENVELOPE,
        "transaction_id",
        "connector_id",
        "timestamp",
        F.col("s.measurand").alias("measurand"),
        F.col("s.phase").alias("phase"),
        round2(double_text(F.col("s.value"))).alias("value"),
    )


TOTAL_POWER = "Power.Active.Import"
ENERGY_REGISTER = "Energy.Active.Import.Register"


def total_power_samples(samples: DataFrame) -> DataFrame:
    """Total active-power samples: the power measurand with no phase; units as reported."""
    return samples.where((F.col("measurand") == TOTAL_POWER) & F.col("phase").isNull()).select(
        "message_id", "charge_point_id", "transaction_id", "connector_id", "timestamp", "value"
    )


def status_reports(log: DataFrame) -> DataFrame:
    """Connector status notifications: connector, status, error code and event time."""
    return _decoded(log, STATUS_REPORT).select(
        "message_id",
        "charge_point_id",
        "write_timestamp",
        F.col("b.connector_id").alias("connector_id"),
        F.col("b.status").alias("status"),
        F.col("b.error_code").alias("error_code"),
        parse_instant(F.col("b.timestamp")).alias("timestamp"),
    )


def boot_reports(log: DataFrame) -> DataFrame:
    """Boot notifications whose body is a JSON object, with the hardware they report."""
    return (
        route(log, BOOT_REPORT)
        .where(is_json_object(F.col("body")))
        .select(
            "message_id",
            "charge_point_id",
            "write_timestamp",
            json_object(F.col("body"), BOOT_REPORT.body_schema).alias("b"),
        )
        .select(
            "message_id",
            "charge_point_id",
            "write_timestamp",
            F.col("b.charge_point_vendor").alias("vendor"),
            F.col("b.charge_point_model").alias("model"),
            F.col("b.firmware_version").alias("firmware_version"),
            F.col("b.charge_point_serial_number").alias("serial"),
        )
    )
