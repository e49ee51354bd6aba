"""The chunked (skew-safe) operators give the same answer whatever the chunk size.

A chunk of many years makes each key one chunk, which is the plain window; a chunk of a few
minutes forces nearly every row through the cross-chunk repair. Both must agree.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chargeflow.operators import decode
from chargeflow.operators.intervals import merge_intervals, peak_concurrency
from chargeflow.operators.runs import state_runs
from chargeflow.operators.sequences import carry_forward_asof, top_k_per_group, with_previous
from chargeflow.operators.sessions import charging_flag
from chargeflow.sources.tables import read_input_table

HUGE = 10 * 365 * 86_400
TINY = 300


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def power(spark, sf_dir):
    log = read_input_table(spark, sf_dir, "cp_messages")
    return (
        decode.total_power_samples(decode.meter_samples(log))
        .where(F.col("transaction_id").isNotNull() & F.col("timestamp").isNotNull())
        .cache()
    )


def test_state_runs(power):
    samples = power.select("transaction_id", "timestamp", charging_flag(F.col("value")).alias("charging"))
    assert _rows(state_runs(samples, chunk_seconds=TINY)) == _rows(state_runs(samples, chunk_seconds=HUGE))


def test_state_runs_carry_first(power):
    samples = power.select(
        "transaction_id", "timestamp", charging_flag(F.col("value")).alias("charging"), "message_id"
    ).dropDuplicates(["transaction_id", "timestamp"])
    tiny = state_runs(samples, chunk_seconds=TINY, carry_first=["message_id"])
    huge = state_runs(samples, chunk_seconds=HUGE, carry_first=["message_id"])
    assert _rows(tiny) == _rows(huge)


def test_with_previous(power):
    df = power.select("charge_point_id", "timestamp", "value").where(~F.isnan("value"))
    args = (["charge_point_id"], "timestamp", ["value"], ["timestamp", "value"])
    assert _rows(with_previous(df, *args, chunk_seconds=TINY)) == _rows(with_previous(df, *args, chunk_seconds=HUGE))


def test_with_previous_null_key_is_its_own_group(spark):
    t = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame(
        [(None, t), (None, t + dt.timedelta(days=3)), ("a", t + dt.timedelta(days=1))],
        "k string, t timestamp",
    )
    rows = {(r.k, r.t): r.prev_t for r in with_previous(df, ["k"], "t", [], ["t"], chunk_seconds=3600).collect()}
    assert rows[(None, t + dt.timedelta(days=3))] == t
    assert rows[("a", t + dt.timedelta(days=1))] is None


def test_asof(power, spark, sf_dir):
    from chargeflow.plans.status_reports import connector_statuses

    log = read_input_table(spark, sf_dir, "cp_messages")
    reports = connector_statuses(log).select("charge_point_id", "connector_id", F.col("timestamp").alias("t"), "status")
    # distinct report times make the matched status unique, so both runs must agree exactly
    reports = reports.dropDuplicates(["charge_point_id", "connector_id", "t"])
    left = power.select("message_id", "charge_point_id", "connector_id", "timestamp")
    keys = ["charge_point_id", "connector_id"]
    tiny = carry_forward_asof(left, reports, keys, "timestamp", "t", ["status"], chunk_seconds=TINY)
    huge = carry_forward_asof(left, reports, keys, "timestamp", "t", ["status"], chunk_seconds=HUGE)
    assert _rows(tiny) == _rows(huge)
    assert tiny.count() == left.count()


def test_merge_intervals_and_peaks(power):
    spans = power.groupBy("charge_point_id", "transaction_id").agg(
        F.min("timestamp").alias("s"), F.max("timestamp").alias("e")
    ).where(F.col("e") > F.col("s"))
    for op in (merge_intervals, peak_concurrency):
        assert _rows(op(spans, ["charge_point_id"], "s", "e", chunk_seconds=TINY)) == _rows(
            op(spans, ["charge_point_id"], "s", "e", chunk_seconds=HUGE)
        )


def test_merge_intervals_brute_force(spark):
    base = dt.datetime(2026, 3, 2)
    spans = [(0, 5), (5, 7), (8, 9), (2, 3), (20, 30), (25, 26), (29, 31), (40, 41)]
    df = spark.createDataFrame(
        [("a", base + dt.timedelta(hours=s), base + dt.timedelta(hours=e)) for s, e in spans],
        "k string, s timestamp, e timestamp",
    )
    got = sorted((r.merged_start, r.merged_end) for r in merge_intervals(df, ["k"], "s", "e", chunk_seconds=3600).collect())
    hours = [(0, 7), (8, 9), (20, 31), (40, 41)]
    assert got == [(base + dt.timedelta(hours=s), base + dt.timedelta(hours=e)) for s, e in hours]
    peak = peak_concurrency(df, ["k"], "s", "e", chunk_seconds=3600).collect()[0]
    assert peak.peak == 2 and peak.peak_start == base + dt.timedelta(hours=2)


def test_top_k_per_group_matches_a_full_sort(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("g"), F.col("id"), (F.col("id") * 7919 % 1000).alias("v")
    )
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {(r.g, r.rank): r.id for r in top_k_per_group(df, ["g"], order, 5, buckets=16).collect()}
    expected = {}
    for g in range(7):
        ranked = sorted(((r.v, r.id) for r in df.where(F.col("g") == g).collect()), key=lambda x: (-x[0], x[1]))
        for i, (_, ident) in enumerate(ranked[:5], start=1):
            expected[(g, i)] = ident
    assert got == expected
