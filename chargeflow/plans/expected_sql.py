"""DuckDB SQL that states independently what the silver decoders and sessions compute.

Tests run these statements over the input tables (registered as views under their own
names) and compare the results with the Spark jobs. The fragments restate the decoding
rules: exact kind routing, JSON integers only when they are 32-bit integers, JSON text of
non-string values, ISO-8601 instants with no zone meaning UTC, and rounding half away from
zero on the decimal text of a double.
"""

from __future__ import annotations

_ZONE = r"(?i)\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(z|utc|gmt|[+-]\d{2}(:?\d{2})?)$"


def json_object(body: str) -> str:
    return (
        f"CASE WHEN json_valid({body}) THEN CASE WHEN json_type({body}) = 'OBJECT' "
        f"THEN {body}::JSON END END"
    )


def json_int(obj: str, key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (
        f"CASE WHEN json_type({obj}, {path}) IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string({obj}, {path}) AS INTEGER) END"
    )


def json_text(obj: str, key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (
        f"CASE WHEN json_type({obj}, {path}) = 'VARCHAR' THEN json_extract_string({obj}, {path}) "
        f"WHEN json_type({obj}, {path}) = 'NULL' THEN NULL "
        f"ELSE json_extract({obj}, {path})::VARCHAR END"
    )


def instant(text: str) -> str:
    """Naive UTC timestamp of an ISO-8601 text."""
    return (
        f"CASE WHEN regexp_matches({text}, '{_ZONE}') "
        f"THEN TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
        f"ELSE TRY_CAST({text} AS TIMESTAMP) END"
    )


def round2(x: str) -> str:
    return (
        f"CASE WHEN isfinite({x}) AND abs({x}) < 1e15 "
        f"THEN round(({x})::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE ELSE {x} END"
    )


def epoch_s(ts: str) -> str:
    return f"(epoch_us({ts}) // 1000000)"


def kind(action: str, message_type: int) -> str:
    return f"action = '{action}' AND TRY_CAST(message_type AS INTEGER) = {message_type}"


ENVELOPE = (
    "message_id, TRY_CAST(message_type AS INTEGER) AS message_type, charge_point_id, "
    "action, write_timestamp"
)

START_REQUESTS = f"""
SELECT {ENVELOPE},
  {json_int('j', 'connector_id')} AS connector_id,
  {json_text('j', 'id_tag')} AS id_tag,
  {json_int('j', 'meter_start')} AS meter_start,
  {instant(json_text('j', 'timestamp'))} AS timestamp,
  {json_int('j', 'reservation_id')} AS reservation_id
FROM (SELECT *, {json_object('body')} AS j FROM cp_messages
      WHERE {kind('StartTransaction', 2)})
"""

START_RESPONSES = f"""
SELECT {ENVELOPE},
  {json_int('j', 'transaction_id')} AS transaction_id,
  {json_text('i', 'status')} AS id_tag_info_status,
  {json_text('i', 'parent_id_tag')} AS id_tag_info_parent_id_tag,
  {json_text('i', 'expiry_date')} AS id_tag_info_expiry_date
FROM (SELECT *, CASE WHEN json_type(j, '$.id_tag_info') = 'OBJECT'
                     THEN json_extract(j, '$.id_tag_info') END AS i
      FROM (SELECT *, {json_object('body')} AS j FROM cp_messages
            WHERE {kind('StartTransaction', 3)}))
"""

STOP_REQUESTS = f"""
SELECT {ENVELOPE},
  {json_int('j', 'meter_stop')} AS meter_stop,
  {instant(json_text('j', 'timestamp'))} AS timestamp,
  {json_int('j', 'transaction_id')} AS transaction_id,
  {json_text('j', 'reason')} AS reason,
  {json_text('j', 'id_tag')} AS id_tag,
  CASE WHEN json_type(j, '$.transaction_data') = 'ARRAY' THEN
    list_transform(json_extract(j, '$.transaction_data[*]'),
      lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$')
                WHEN json_type(x) = 'NULL' THEN NULL ELSE x::VARCHAR END)
  END AS transaction_data
FROM (SELECT *, {json_object('body')} AS j FROM cp_messages
      WHERE {kind('StopTransaction', 2)})
"""

METER_SAMPLES = f"""
WITH m AS (
  SELECT *, {json_object('body')} AS j FROM cp_messages WHERE {kind('MeterValues', 2)}
), readings AS (
  SELECT *, unnest(json_extract(j, '$.meter_value[*]')) AS r
  FROM m WHERE json_type(j, '$.meter_value') = 'ARRAY'
), samples AS (
  SELECT *, unnest(json_extract(r, '$.sampled_value[*]')) AS s
  FROM readings WHERE json_type(r, '$.sampled_value') = 'ARRAY'
)
SELECT {ENVELOPE},
  {json_int('j', 'transaction_id')} AS transaction_id,
  {json_int('j', 'connector_id')} AS connector_id,
  {instant(json_text('r', 'timestamp'))} AS timestamp,
  {json_text('s', 'measurand')} AS measurand,
  {json_text('s', 'phase')} AS phase,
  {round2('TRY_CAST(' + json_text('s', 'value') + ' AS DOUBLE)')} AS value
FROM samples
"""

TOTAL_POWER_SAMPLES = f"""
SELECT message_id, charge_point_id, transaction_id, connector_id, timestamp, value
FROM ({METER_SAMPLES}) WHERE measurand = 'Power.Active.Import' AND phase IS NULL
"""

START_PAIRS = f"""
SELECT r.charge_point_id, r.transaction_id, q.meter_start, q.timestamp AS start_timestamp
FROM ({START_RESPONSES}) r LEFT JOIN ({START_REQUESTS}) q ON r.message_id = q.message_id
"""


def _duration(start: str, stop: str) -> str:
    return round2(f"{epoch_s(stop)} / 3600 - {epoch_s(start)} / 3600")


def _energy(start: str, stop: str) -> str:
    return round2(f"(({stop})::BIGINT - ({start})::BIGINT) / 1000")


SESSION_MEASURES = f"""
SELECT s.charge_point_id, s.transaction_id, s.meter_start, p.meter_stop,
  s.start_timestamp, p.timestamp AS stop_timestamp,
  {_duration('s.start_timestamp', 'p.timestamp')} AS total_time,
  {_energy('s.meter_start', 'p.meter_stop')} AS total_energy
FROM ({STOP_REQUESTS}) p LEFT JOIN ({START_PAIRS}) s ON p.transaction_id = s.transaction_id
"""

# Runs by the textbook gaps-and-islands form over the whole transaction.
CHARGING_STATE_RUNS = f"""
WITH p AS (
  SELECT transaction_id, timestamp, CASE WHEN value > 0 OR isnan(value) THEN 1 ELSE 0 END AS charging
  FROM ({TOTAL_POWER_SAMPLES}) WHERE transaction_id IS NOT NULL AND timestamp IS NOT NULL
), c AS (
  SELECT *, CASE WHEN charging <> coalesce(lag(charging) OVER w, 0) THEN 1 ELSE 0 END AS chg
  FROM p WINDOW w AS (PARTITION BY transaction_id ORDER BY timestamp, charging)
), r AS (
  SELECT *, sum(chg) OVER (PARTITION BY transaction_id ORDER BY timestamp, charging
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM c
)
SELECT transaction_id, run_id::BIGINT AS run_id, max(charging)::INTEGER AS charging,
  min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, count(*)::BIGINT AS sample_count
FROM r GROUP BY transaction_id, run_id
"""

IDLE_RUN_DURATIONS = f"""
SELECT transaction_id, run_id,
  ({epoch_s('last_timestamp')} - {epoch_s('first_timestamp')})::BIGINT AS group_duration
FROM ({CHARGING_STATE_RUNS}) WHERE charging = 0
"""

TRANSACTION_PARKING_TIME = f"""
SELECT transaction_id, {round2('sum(group_duration)::BIGINT / 3600')} AS total_parking_time
FROM ({IDLE_RUN_DURATIONS}) GROUP BY transaction_id
"""

GOLD_CHARGE_SESSIONS = f"""
SELECT m.*, k.total_parking_time
FROM ({SESSION_MEASURES}) m LEFT JOIN ({TRANSACTION_PARKING_TIME}) k
  ON m.transaction_id = k.transaction_id
"""

# Export lines whose field count (commas outside quoted stretches, plus one) is not six, or
# that end inside an unclosed quote; the header line and empty lines are not counted.
MALFORMED_EXPORT_LINES = r"""
WITH l AS (
  SELECT DISTINCT file_name, line_no, line FROM cp_log_lines WHERE line_no <> 1 AND line <> ''
), c AS (
  SELECT *, regexp_replace(line, '"(?:[^"\\]|\\.)*(?:"|\\?$)', '', 'g') AS bare,
    regexp_matches(line, '^(?:[^"]|"(?:[^"\\]|\\.)*")*"(?:[^"\\]|\\.)*\\?$') AS open_quote
  FROM l
)
SELECT file_name, line_no, (length(bare) - length(replace(bare, ',', '')) + 1)::INTEGER AS fields, line
FROM c WHERE (length(bare) - length(replace(bare, ',', '')) + 1) <> 6 OR open_quote
"""

SILVER_FANOUT = f"""
SELECT 'StartTransactionRequest' AS table_name, count(*)::BIGINT AS row_count FROM ({START_REQUESTS})
UNION ALL SELECT 'StartTransactionResponse', count(*)::BIGINT FROM ({START_RESPONSES})
UNION ALL SELECT 'StopTransactionRequest', count(*)::BIGINT FROM ({STOP_REQUESTS})
UNION ALL SELECT 'MeterValuesRequest', count(*)::BIGINT FROM ({METER_SAMPLES})
"""

DISTINCT_SESSIONS = f"(SELECT DISTINCT * FROM ({GOLD_CHARGE_SESSIONS}))"

REGISTRY_LATEST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY charge_point_id ORDER BY updated_at DESC) AS rn,
    count(*) OVER (PARTITION BY charge_point_id) AS n
  FROM (SELECT DISTINCT * FROM charge_points)
) WHERE rn = 1
"""

REGISTRY_LATEST_WITH_VERSIONS = f"""
SELECT * EXCLUDE (n), n::BIGINT AS versions FROM ({REGISTRY_LATEST})
"""

SESSIONS_WITH_SITE = f"""
(SELECT s.*, r.site_id FROM {DISTINCT_SESSIONS} s
 LEFT JOIN ({REGISTRY_LATEST}) r ON s.charge_point_id = r.charge_point_id)
"""


def tag(x: str) -> str:
    return f"upper(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"
