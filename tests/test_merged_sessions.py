"""Merging a day reads the power samples of earlier days, and not all their samples. The messages are made up for the test."""

from __future__ import annotations

import json

from chargeflow.plans import incremental
from chargeflow.sources.tables import LOG_COLUMNS


def test_parking_time_of_a_session_over_two_days(spark, tmp_path, monkeypatch):
    def message(day, kind, action, body):
        return (f"{action}{day}", str(kind), "cp1", action, f"2026-03-0{day}T12:00:00Z", json.dumps(body))

    def idle(day, hour):
        power = {"measurand": "Power.Active.Import", "value": "0"}
        current = {"measurand": "Current.Import", "value": "3"}
        reading = {"timestamp": f"2026-03-0{day}T{hour}:00:00Z", "sampled_value": [power, current]}
        return message(day, 2, "MeterValues", {"transaction_id": 1, "connector_id": 1, "meter_value": [reading]})

    start = [message(1, 3, "StartTransaction", {"transaction_id": 1, "id_tag_info": {"status": "Accepted"}})]
    stop = [message(2, 2, "StopTransaction", {"transaction_id": 1, "meter_stop": 5, "timestamp": "2026-03-02T11:00:00Z"})]
    days = {"2026-03-01": [*start, idle(1, 20)], "2026-03-02": [idle(2, "06"), *stop]}
    read, sources = [], {}
    monkeypatch.setattr(incremental, "write_table", lambda df, at, inner=incremental.write_table: sources.update({at: df.inputFiles()}) or inner(df, at))
    monkeypatch.setattr(incremental, "read_table", lambda s, at, inner=incremental.read_table: read.append(at) or inner(s, at))
    for day, rows in days.items():
        read.clear()
        log = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LOG_COLUMNS))
        merged = incremental.merge_log_batch(spark, log, day, str(tmp_path))
    assert [r.total_parking_time for r in merged.collect()] == [10.0]
    assert not any("MeterValues" in at and at.endswith("2026-03-01") for at in read)
    stored = spark.read.parquet(incremental.current_version_dir(spark, f"{tmp_path}/power/2026-03-01"))
    assert stored.columns == ["transaction_id", "timestamp", "value"] and stored.count() == 1
    # The day's ids are computed once; the joins that need them don't read its samples again.
    assert not any("MeterValues" in file for file in sources[f"{tmp_path}/gold/2026-03-02"])
