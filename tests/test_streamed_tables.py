"""Tables kept from the live log hold no state but what they store. The messages are made up for the tests."""

from __future__ import annotations

import json
import os

import pandas as pd

from chargeflow.sources.tables import LOG_COLUMNS
from chargeflow.sources.store import current_version_dir
from chargeflow.streaming import alerts, connector_state, sessions, site_power


def _arrive(spark, folder, batches):
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LOG_COLUMNS)).coalesce(1).write.parquet(f"{folder}/{n}")
    return f"{folder}/*"


def test_late_reports_replace_nothing_and_no_state_is_held(spark, tmp_path):
    def report(hour, status, connector=1):
        body = {"connector_id": connector, "status": status, "timestamp": hour and f"2026-03-01T{hour}:00:00Z"}
        return ("m", "2", "cp1", "StatusNotification", "2026-03-01T23:00:00Z", json.dumps(body))

    batches = [
        [report("10", "Charging"), report("09", "Preparing"), report(None, "Faulted"), report("11", "Faulted", None)],
        [report("08", "Unavailable"), report("07", "Available", 2), report("12", None)],
    ]
    log = _arrive(spark, f"{tmp_path}/log", batches)
    state, checkpoint = f"{tmp_path}/state", f"{tmp_path}/checkpoint"
    connector_state.stream_connector_state(spark, log, state, checkpoint, files_per_batch=1)
    found = connector_state.connector_state_table(spark, state).collect()
    assert {(r.connector_id, r.status, r.status_time.hour) for r in found} == {(1, "Charging", 10), (2, "Available", 7)}
    assert not os.path.exists(f"{checkpoint}/state")


def test_gaps_of_many_chargers_are_found_in_one_call():
    class Shelf:
        """Stands for the state that Spark keeps."""

        exists = False

        def update(self, value):
            self.exists, self.get = True, value

    hour, state = 3_600_000_000, Shelf()
    first = pd.DataFrame({"charge_point_id": ["a", "b", "a", "a"], "_us": [hour, hour, 20 * hour, 20 * hour]})
    then = pd.DataFrame({"charge_point_id": ["c", "b", "a", "a"], "_us": [5 * hour, 14 * hour, 2 * hour, 32 * hour]})
    found = [[(r.charge_point_id, r.gap_hours) for f in alerts._gaps((0,), iter([rows]), state) for r in f.itertuples()] for rows in (first, then)]
    assert found == [[("a", 19.0)], [("b", 13.0)]]


def test_the_registry_is_computed_once_for_all_batches(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def site(rows):
        for frame in rows:
            computed.add(len(frame))
            yield frame

    registry = spark.createDataFrame([("cp1", 7)], "charge_point_id string, site_id long").coalesce(1)
    registry = registry.mapInPandas(site, registry.schema)
    reading = {"timestamp": "2026-03-01T10:05:00Z", "sampled_value": [{"measurand": "Power.Active.Import", "value": "7.5"}]}
    body = json.dumps({"transaction_id": 1, "connector_id": 1, "meter_value": [reading]})
    log = _arrive(spark, f"{tmp_path}/log", [[("m", "2", "cp1", "MeterValues", "2026-03-01T10:05:01Z", body)]] * 3)
    site_power.stream_site_power(spark, log, registry, f"{tmp_path}/windows", f"{tmp_path}/checkpoint", files_per_batch=1)
    assert [(r.site_id, r.samples, r.mean_w) for r in site_power.site_power_table(spark, f"{tmp_path}/windows").collect()] == [(7, 3, 7.5)]
    assert computed.value == 1


def test_a_batch_of_many_files_leaves_few_and_each_stop_meets_its_start(spark, tmp_path):
    def message(n, kind, action, hour, **body):
        return (f"{action}{n}", kind, "cp1", action, f"2026-03-01T{hour:02}:00:00Z", json.dumps(body))

    def transaction(n):
        return [
            message(n, "2", "StartTransaction", 1, meter_start=1000 * n, timestamp="2026-03-01T01:00:00Z"),
            message(n, "3", "StartTransaction", 1, transaction_id=n),
            message(n, "2", "StopTransaction", 3, transaction_id=n, meter_stop=3000 * n, timestamp="2026-03-01T03:00:00Z"),
        ]

    # A later message ends the wait of the first stops; the last stop still waits at the end.
    log = _arrive(spark, f"{tmp_path}/log", [*map(transaction, range(1, 9)), [message(0, "2", "Heartbeat", 12)], [message(9, "2", "StopTransaction", 12, transaction_id=9)]])
    root = f"{tmp_path}/sessions"
    sessions.stream_session_completion(spark, log, root, f"{tmp_path}/checkpoint", files_per_batch=8)
    assert {r.transaction_id: r.total_energy for r in sessions.emitted_sessions(spark, root).collect()} == {n: 2.0 * n for n in range(1, 9)}
    sessions.flush_pending_stops(spark, root)
    assert sessions.emitted_sessions(spark, root).count() == 9
    for part in ("starts/000000000000/requests", "starts/000000000000/responses", "waiting/000000000000/pending"):
        files = os.listdir(current_version_dir(spark, f"{root}/{part}"))
        assert len([f for f in files if f.endswith(".parquet")]) == 1
