from __future__ import annotations

import json

from chargeflow.sources.tables import LOG_COLUMNS
from chargeflow.streaming.live_sessions import LIVE_SESSIONS_SQL, live_sessions, stream_live_sessions
from tests.compare import assert_same, duckdb_views

COLUMNS = ["charge_point_id", "transaction_id", "start_timestamp", "last_reading", "power", "energy_kwh"]


def test_same_as_sql_after_a_stop_and_a_restart(spark, odd_dir, sf_dir, tmp_path):
    for name, data in (("odd", odd_dir), ("plain", sf_dir)):
        landing, facts, checkpoint = (f"{tmp_path}/{name}/{part}" for part in ("log", "facts", "checkpoint"))
        spark.read.parquet(f"{data}/cp_messages.parquet").repartition(4).write.parquet(landing)
        for max_batches in (1, None):
            stream_live_sessions(spark, landing, facts, checkpoint, files_per_batch=1, max_batches=max_batches)
        assert_same(duckdb_views(data), LIVE_SESSIONS_SQL, live_sessions(spark, facts), COLUMNS)


def test_a_stopped_session_never_returns(spark, tmp_path):
    # Made-up messages of two sessions; the stop of the first comes before its start.
    def message(message_id, kind, action, body):
        return (message_id, kind, " cp1", action, "2026-03-01T10:00:00Z", json.dumps(body))

    power = {"measurand": "Power.Active.Import", "value": "7.5"}
    reading = {"timestamp": "2026-03-01T10:05:00Z", "sampled_value": [power]}
    batches = [
        [message("s", 2, "StopTransaction", {"transaction_id": 1, "meter_stop": 5, "timestamp": "2026-03-01T11:00:00Z"})],
        [message(f"m{t}", 3, "StartTransaction", {"transaction_id": t, "id_tag_info": {"status": "Accepted"}}) for t in (1, 2)],
        [message(f"v{t}", 2, "MeterValues", {"transaction_id": t, "connector_id": 1, "meter_value": [reading]}) for t in (1, 2)],
    ]
    listed = []
    for n, rows in enumerate(batches):
        log = spark.createDataFrame(rows, LOG_COLUMNS)
        log.select(*[log[c].cast("string") for c in LOG_COLUMNS]).coalesce(1).write.parquet(f"{tmp_path}/log/{n}")
        stream_live_sessions(spark, f"{tmp_path}/log/*", f"{tmp_path}/facts", f"{tmp_path}/checkpoint")
        listed.append([(r.charge_point_id, r.transaction_id, r.power) for r in live_sessions(spark, f"{tmp_path}/facts").collect()])
    assert listed == [[], [("CP1", 2, None)], [("CP1", 2, 7.5)]]
