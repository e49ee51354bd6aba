"""Streams keep messages that arrive out of order. The messages are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from chargeflow.sources.store import shared_work_dir
from chargeflow.sources.tables import LOG_COLUMNS
from chargeflow.streaming import dedup
from chargeflow.streaming.dedup import stream_dedup
from chargeflow.streaming.site_power import site_power_table, stream_site_power


def _arrive(spark, root, batches):
    for i, rows in enumerate(batches):
        log = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LOG_COLUMNS))
        log.coalesce(1).write.parquet(f"{root}/arrivals/{i}")
    return f"{root}/arrivals/*"


def _reading(mid, written, read, watts):
    body = f'{{"meter_value":[{{"timestamp":"{read}","sampled_value":[{{"value":"{watts}","measurand":"Power.Active.Import"}}]}}]}}'
    return (mid, "2", "CP-1", "MeterValues", written, body)


def test_a_message_written_earlier_than_the_newest_is_kept_once(spark):
    root = shared_work_dir(spark, "test_late_dedup")
    late = ("late", "2", "CP-1", "Heartbeat", "2026-03-02T11:25:00Z", "{}")
    first, second = (("a", *late[1:4], "2026-03-02T11:00:00Z", "{}"), ("b", *late[1:4], "2026-03-02T12:00:00Z", "{}"))
    landing = _arrive(spark, root, [[first], [second], [late], [late, first]])
    stream_dedup(spark, landing, f"{root}/log", f"{root}/checkpoint", files_per_batch=1)
    assert sorted(r.message_id for r in spark.read.parquet(f"{root}/log").collect()) == ["a", "b", "late"]


def test_messages_with_unreadable_write_times_stay(spark):
    root = shared_work_dir(spark, "test_unreadable_times")
    row = lambda mid, written: (mid, "2", "CP-1", "Heartbeat", written, "{}")
    landing = _arrive(spark, root, [[row("a", "x"), row("b", "2026-03-02T11:00:00Z")], [row("b", None), row("b", "2026-03-02T11:00:00Z")]])
    stream_dedup(spark, landing, f"{root}/log", f"{root}/checkpoint", files_per_batch=1)
    kept = sorted((r.message_id, r.write_timestamp or "") for r in spark.read.parquet(f"{root}/log").collect())
    assert kept == [("a", "x"), ("b", ""), ("b", "2026-03-02T11:00:00Z")]


def test_a_charger_clock_that_runs_ahead_loses_no_samples(spark):
    root = shared_work_dir(spark, "test_late_power")
    batches = [
        [_reading("1", "2026-03-02T12:00:30Z", "2026-03-02T12:00:10Z", 1000)],
        [_reading("2", "2026-03-02T12:01:00Z", "2026-03-03T12:01:00Z", 7000)],
        [_reading("3", "2026-03-02T12:02:00Z", "2026-03-02T12:01:50Z", 2000)],
        [_reading("4", "2026-03-02T12:03:00Z", "2026-03-02T12:02:50Z", 6000)],
    ]
    registry = spark.createDataFrame([("CP-1", 7)], "charge_point_id string, site_id long")
    stream_site_power(spark, _arrive(spark, root, batches), registry, f"{root}/windows", f"{root}/checkpoint", files_per_batch=1)
    got = sorted(tuple(r) for r in site_power_table(spark, f"{root}/windows").collect())
    assert got == [(7, dt.datetime(2026, 3, 2, 12), 3, 3000.0), (7, dt.datetime(2026, 3, 3, 12), 1, 7000.0)]


def test_copies_are_told_apart_by_nulls_and_by_24_hours_since_the_latest_copy(spark):
    root = shared_work_dir(spark, "test_copies")
    row = lambda charger, action, written: ("m", "2", charger, action, written, "{}")
    batches = [
        [row("x", None, "2026-03-02T00:00:00Z"), row(None, "x", "2026-03-02T00:00:00Z")],
        [row("x", None, "2026-03-02T23:00:00Z"), row("x", None, "2026-03-03T22:00:00Z")],
        [row("x", None, "2026-03-04T22:00:01Z"), row(None, "x", "2026-03-04T22:00:01Z")],
    ]
    stream_dedup(spark, _arrive(spark, root, batches), f"{root}/log", f"{root}/checkpoint", files_per_batch=1)
    kept = sorted((r.charge_point_id or "", r.write_timestamp) for r in spark.read.parquet(f"{root}/log").collect())
    assert kept == [(c, t) for c in ("", "x") for t in ("2026-03-02T00:00:00Z", "2026-03-04T22:00:01Z")]


def test_messages_are_looked_up_many_at_a_time():
    rows = pd.DataFrame({c: [f"{c}{i}" for i in range(1000)] for c in LOG_COLUMNS})
    rows = rows.assign(_hash=range(1000), _hash2=0, _us=range(1000))

    class Shelf:
        """Stands for the state that Spark keeps."""

        exists, hasTimedOut = False, False
        getCurrentWatermarkMs = staticmethod(lambda: 0)
        setTimeoutTimestamp = staticmethod(lambda ms: None)

        def update(self, value):
            self.exists, self.get = True, value

    state = Shelf()
    assert [len(kept) for kept in dedup._keep_first_arrivals((0,), iter([rows]), state)] == [1000]
    assert list(dedup._keep_first_arrivals((0,), iter([rows]), state)) == []
