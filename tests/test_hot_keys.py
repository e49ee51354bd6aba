"""A key holding a third of all rows still gives exact results.

The samples are made up for the test: one transaction id carries a third of them, spread
over weeks, so it crosses many chunks; the rest belong to many small transactions.
"""

from __future__ import annotations

import datetime as dt
import random

from chargeflow.operators.runs import state_runs
from chargeflow.operators.sequences import with_previous


def _samples(seed: int = 5):
    rng = random.Random(seed)
    start = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(6000):
        rows.append((1, start + dt.timedelta(minutes=7 * i + rng.randint(0, 3)), int(rng.random() < 0.4)))
    for txn in range(2, 2002):
        base = start + dt.timedelta(hours=txn % 500)
        for j in range(6):
            rows.append((txn, base + dt.timedelta(minutes=15 * j), int(rng.random() < 0.5)))
    rng.shuffle(rows)
    return rows


def _runs_by_scan(rows):
    by_key = {}
    for key, t, state in rows:
        by_key.setdefault(key, []).append((t, state))
    runs = {}
    for key, series in by_key.items():
        series.sort()
        run_id, previous = 0, 0
        for t, state in series:
            if state != previous:
                run_id += 1
                previous = state
            first, last, n, s = runs.get((key, run_id), (t, t, 0, state))
            runs[(key, run_id)] = (min(first, t), max(last, t), n + 1, s)
    return {k: (v[3], v[0], v[1], v[2]) for k, v in runs.items()}


def test_state_runs_with_a_hot_key_match_a_plain_scan(spark):
    rows = _samples()
    df = spark.createDataFrame(rows, "transaction_id int, timestamp timestamp, charging int").repartition(8)
    got = {
        (r.transaction_id, r.run_id): (r.charging, r.first_timestamp, r.last_timestamp, r.sample_count)
        for r in state_runs(df, chunk_seconds=6 * 3600).collect()
    }
    assert got == _runs_by_scan(rows)


def test_previous_row_with_a_hot_key_matches_a_plain_scan(spark):
    rows = _samples(9)
    df = spark.createDataFrame(rows, "transaction_id int, timestamp timestamp, charging int").repartition(8)
    got = with_previous(df, ["transaction_id"], "timestamp", ["charging"], ["timestamp"], chunk_seconds=6 * 3600)
    expected = {}
    by_key = {}
    for key, t, state in rows:
        by_key.setdefault(key, []).append((t, state))
    for key, series in by_key.items():
        series.sort()
        for i, (t, state) in enumerate(series):
            expected.setdefault((key, t, state), []).append(series[i - 1][0] if i else None)
    actual = {}
    for r in got.collect():
        actual.setdefault((r.transaction_id, r.timestamp, r.charging), []).append(r.prev_timestamp)
    assert {k: sorted(v, key=repr) for k, v in actual.items()} == {k: sorted(v, key=repr) for k, v in expected.items()}
