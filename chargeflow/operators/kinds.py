"""The message kinds that the silver layer routes and decodes.

A kind is an ``(action, message_type)`` pair. Matching is exact: ``metervalues`` or
``MeterValues `` are not meter messages, and a message type must read as the integer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeflow.functions.numbers import int_text

REQUEST = 2
RESPONSE = 3
ERROR = 4


@dataclass(frozen=True)
class MessageKind:
    table: str
    action: str
    message_type: int
    body_schema: str

    def matches(self) -> Column:
        return (F.col("action") == F.lit(self.action)) & (
            int_text(F.col("message_type").cast("string")) == F.lit(self.message_type)
        )


# Body schemas: the keys each decoder reads. Keys are matched case-sensitively and any
# other key is ignored.
START_REQUEST = MessageKind(
    "StartTransactionRequest",
    "StartTransaction",
    REQUEST,
    "connector_id int, id_tag string, meter_start int, timestamp string, reservation_id int",
)
START_RESPONSE = MessageKind(
    "StartTransactionResponse",
    "StartTransaction",
    RESPONSE,
    "transaction_id int, id_tag_info struct<status string, parent_id_tag string, expiry_date string>",
)
STOP_REQUEST = MessageKind(
    "StopTransactionRequest",
    "StopTransaction",
    REQUEST,
    "meter_stop int, timestamp string, transaction_id int, reason string, id_tag string, "
    "transaction_data array<string>",
)
METER_REQUEST = MessageKind(
    "MeterValuesRequest",
    "MeterValues",
    REQUEST,
    "connector_id int, transaction_id int, meter_value array<struct<timestamp string, "
    "sampled_value array<struct<value string, measurand string, phase string>>>>",
)

SILVER_KINDS = (START_REQUEST, START_RESPONSE, STOP_REQUEST, METER_REQUEST)

# Kinds read by the operational reports rather than the silver tables.
STATUS_REPORT = MessageKind(
    "StatusNotificationRequest",
    "StatusNotification",
    REQUEST,
    "connector_id int, error_code string, status string, timestamp string",
)
BOOT_REPORT = MessageKind(
    "BootNotificationRequest",
    "BootNotification",
    REQUEST,
    "charge_point_vendor string, charge_point_model string, firmware_version string, "
    "charge_point_serial_number string",
)

# Every action the protocol log carries, as spelled by the chargers.
KNOWN_ACTIONS = (
    "Authorize",
    "BootNotification",
    "DataTransfer",
    "Heartbeat",
    "MeterValues",
    "StartTransaction",
    "StatusNotification",
    "StopTransaction",
)
