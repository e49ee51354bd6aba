"""Queries whose answer is approximate, random or iterative, checked against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chargeflow.operators import decode
from chargeflow.plans import log_reports, meter_reports, session_reports, site_reports
from chargeflow.plans.common import normalised_tag, sessions_with_site, with_site, registry
from chargeflow.sources.tables import read_input_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_components_match_union_find(spark, root):
    log = read_input_table(spark, root, "cp_messages")
    edges = (
        decode.stop_requests(log)
        .where(F.col("id_tag").isNotNull() & F.col("charge_point_id").isNotNull())
        .select(normalised_tag(F.col("id_tag")).alias("t"), "charge_point_id")
        .distinct()
        .collect()
    )
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t, c in edges:
        parent[find(("tag", t))] = find(("charger", c))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        smallest = min(n[1].encode() for n in nodes if n[0] == "charger").decode()
        for kind, ident in nodes:
            expected[(kind, ident)] = smallest
    got = {(r.node_kind, r.node_id): r.component for r in session_reports.id_tag_charger_components(spark, root).collect()}
    assert got == expected


def test_stratified_sample(spark, root):
    first = session_reports.stratified_session_sample(spark, root)
    rows = [tuple(r) for r in first.collect()]
    assert len(rows) == len(set(rows))
    assert sorted(rows, key=repr) == sorted(map(tuple, session_reports.stratified_session_sample(spark, root).collect()), key=repr)
    population = Counter(r.site_id for r in sessions_with_site(spark, root).where(F.col("charge_point_id").isNotNull()).collect())
    kept = Counter(r[0] for r in rows)
    for site, n in population.items():
        assert abs(kept[site] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    other = {tuple(r) for r in session_reports.stratified_session_sample(spark, root, seed=7).collect()}
    assert other != set(rows) or not rows


def test_heavy_hitters(spark, root):
    log = read_input_table(spark, root, "cp_messages").where(F.col("charge_point_id").isNotNull())
    counts = {r.charge_point_id: r["count"] for r in log.groupBy("charge_point_id").count().collect()}
    n = sum(counts.values())
    got = {r.charge_point_id: r.rows_estimate for r in log_reports.heavy_hitter_chargers(spark, root).collect()}
    for charger, count in counts.items():
        if count >= 0.01 * n:
            assert charger in got
        if count < 0.005 * n:
            assert charger not in got
    for charger, estimate in got.items():
        assert abs(estimate - counts[charger]) <= 0.001 * n


def test_power_quantiles_within_rank_bounds(spark, root):
    log = read_input_table(spark, root, "cp_messages")
    values = defaultdict(list)
    for r in decode.total_power_samples(decode.meter_samples(log)).collect():
        if r.charge_point_id is not None and r.value is not None and not math.isnan(r.value):
            values[r.charge_point_id].append(r.value)
    got = {r.charge_point_id: r for r in meter_reports.approx_power_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for charger, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[charger].samples == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            estimate = got[charger][name]
            ranks = [i + 1 for i, v in enumerate(vals) if v == estimate]
            assert ranks and ranks[0] <= exact + slack and ranks[-1] >= exact - slack


def test_distinct_tags_estimate(spark, root):
    starts = decode.start_requests(read_input_table(spark, root, "cp_messages")).where(
        F.col("id_tag").isNotNull() & F.col("timestamp").isNotNull()
    )
    exact = {
        (r.site_id, r.day): r.n
        for r in with_site(starts, registry(spark, root))
        .groupBy("site_id", F.to_date("timestamp").alias("day"))
        .agg(F.count_distinct(normalised_tag(F.col("id_tag"))).alias("n"))
        .collect()
    }
    got = {(r.site_id, r.day): r.distinct_tags for r in site_reports.approx_distinct_tags_per_site_day(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (1 if n < 20 else 0.05 * n)


def test_components_of_a_long_chain(spark):
    # made-up cards: card i was used at chargers i and i+1, so all nodes form one chain
    edges = [(f"T{i:04d}", f"C{i:04d}") for i in range(1000)] + [(f"T{i:04d}", f"C{i + 1:04d}") for i in range(1000)]
    edges += [("LONE", "Z9"), ("LONE", "Z9")]
    df = spark.createDataFrame(edges, "tag string, charger string")
    got = {(r.node_kind, r.node_id): r.component for r in session_reports.card_charger_components(df).collect()}
    assert got[("charger", "C1000")] == "C0000" and got[("tag", "T0999")] == "C0000"
    assert got[("tag", "LONE")] == "Z9" and got[("charger", "Z9")] == "Z9"
    assert len(got) == 1000 + 1001 + 2
