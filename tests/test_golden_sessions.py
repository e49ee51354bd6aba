"""Hand-worked sessions: duration, energy and parking time for the edge cases of the rules.

All messages below are made up for the tests. Times are on 2024-03-01 UTC; unless a case
says otherwise a session starts at 08:00 with meter 1000 and stops at 10:00 with meter 13345.
"""

from __future__ import annotations

import json

import pytest

from chargeflow.plans.common import session_table
from chargeflow.sources.tables import LOG_COLUMNS

DAY = "2024-03-01T"


def _log(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LOG_COLUMNS))


def _session(txn, samples=(), start=True, request=True, stop=("10:00:00", 13345), meters=(1000,),
             responses=1):
    rows = []
    mid = f"S-{txn}"
    if request:
        body = {"connector_id": 1, "id_tag": "TAG", "meter_start": meters[0], "timestamp": f"{DAY}08:00:00Z"}
        rows.append((mid, "2", "CP-1", "StartTransaction", f"{DAY}08:00:00Z", json.dumps(body)))
    if start:
        for _ in range(responses):
            body = {"transaction_id": txn, "id_tag_info": {"status": "Accepted"}}
            rows.append((mid, "3", "CP-1", "StartTransaction", f"{DAY}08:00:01Z", json.dumps(body)))
    if stop is not None:
        body = {"meter_stop": stop[1], "timestamp": f"{DAY}{stop[0]}Z", "transaction_id": txn, "id_tag": "TAG"}
        rows.append((f"E-{txn}", "2", "CP-1", "StopTransaction", f"{DAY}{stop[0]}Z", json.dumps(body)))
    for i, (time, value) in enumerate(samples):
        reading = {
            "timestamp": None if time is None else f"{DAY}{time}Z",
            "sampled_value": [{"value": value, "measurand": "Power.Active.Import", "unit": "W"}],
        }
        if time is None:
            del reading["timestamp"]
        body = {"connector_id": 1, "transaction_id": txn, "meter_value": [reading]}
        rows.append((f"M-{txn}-{i}", "2", "CP-1", "MeterValues", f"{DAY}10:00:00Z", json.dumps(body)))
    return rows


CASES = {
    # name: (session arguments, expected (total_time, total_energy, total_parking_time) rows)
    "two idle runs": (
        dict(samples=[("08:00:00", "7000"), ("08:30:00", "0"), ("08:45:00", "0"), ("09:00:00", "7000"),
                      ("09:15:00", "0"), ("09:45:00", "0")]),
        [(2.0, 12.35, 0.75)],
    ),
    "never idle": (dict(samples=[("08:00:00", "7000"), ("09:00:00", "7000")]), [(2.0, 12.35, None)]),
    "lone idle sample": (
        dict(samples=[("08:00:00", "7000"), ("08:30:00", "0"), ("09:00:00", "7000")]),
        [(2.0, 12.35, 0.0)],
    ),
    "other idle values": (
        dict(samples=[("08:00:00", "0.004"), ("08:10:00", "-5"), ("08:30:00", None), ("08:40:00", "7000")]),
        [(2.0, 12.35, 0.5)],
    ),
    "idle past the stop": (dict(samples=[("09:30:00", "0"), ("10:30:00", "0")]), [(2.0, 12.35, 1.0)]),
    "no start request": (
        dict(request=False, samples=[("08:00:00", "0"), ("09:00:00", "0")]),
        [(None, None, 1.0)],
    ),
    "start response sent twice": (dict(responses=2), [(2.0, 12.35, None), (2.0, 12.35, None)]),
    "clock and meter go back": (dict(stop=("07:30:00", 500)), [(-0.5, -0.5, None)]),
    "rounding ties": (dict(stop=("08:02:06", 2005)), [(0.03, 1.01, None)]),
    "register overflow": (dict(meters=(-1,), stop=("10:00:00", 2147483647)), [(2.0, 2147483.65, None)]),
    "tied samples": (
        dict(samples=[("08:00:00", "0"), ("08:30:00", "0"), ("08:30:00", "7000"), ("09:00:00", "7000")]),
        [(2.0, 12.35, 0.5)],
    ),
    "null sample time": (
        dict(samples=[(None, "0"), ("08:00:00", "0"), ("08:30:00", "0")]),
        [(2.0, 12.35, 0.5)],
    ),
}


@pytest.mark.parametrize("name", list(CASES))
def test_golden_session(spark, name):
    args, expected = CASES[name]
    rows = session_table(_log(spark, _session(1, **args))).select(
        "total_time", "total_energy", "total_parking_time"
    ).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


def test_stop_without_start_response_keeps_only_its_own_values(spark):
    rows = session_table(_log(spark, _session(1, start=False, samples=[("08:00:00", "0"), ("09:00:00", "0")]))).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row.charge_point_id is None and row.transaction_id is None
    assert row.meter_stop == 13345 and row.stop_timestamp is not None
    assert row.total_time is None and row.total_energy is None and row.total_parking_time is None


def test_open_session_has_no_row(spark):
    assert session_table(_log(spark, _session(1, stop=None, samples=[("08:00:00", "0")]))).count() == 0


def test_result_ignores_partitioning(spark):
    rows = []
    for txn in range(1, 30):
        rows += _session(txn, samples=[("08:00:00", "0"), (f"08:{txn:02d}:00", "0"), ("09:00:00", "7000")])
    log = _log(spark, rows)
    one = sorted(map(tuple, session_table(log.coalesce(1)).collect()), key=repr)
    many = sorted(map(tuple, session_table(log.repartition(7)).collect()), key=repr)
    assert one == many
    assert len(one) == 29


def test_session_columns_and_types(spark):
    df = session_table(_log(spark, _session(1)))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("charge_point_id", "string"),
        ("transaction_id", "int"),
        ("meter_start", "int"),
        ("meter_stop", "int"),
        ("start_timestamp", "timestamp"),
        ("stop_timestamp", "timestamp"),
        ("total_time", "double"),
        ("total_energy", "double"),
        ("total_parking_time", "double"),
    ]
