"""Physical plans keep the properties the jobs are designed for."""

from __future__ import annotations

from chargeflow.operators import decode
from chargeflow.plans.gold import sessions_from_silver
from chargeflow.plans.silver import read_silver_tables, write_silver_tables
from chargeflow.sources.store import shared_work_dir
from chargeflow.sources.tables import read_input_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_decoding_is_one_pipelined_stage_with_pushed_filters(spark, sf_dir):
    log = read_input_table(spark, sf_dir, "cp_messages")
    for decoder, action in (
        (decode.start_requests, "StartTransaction"),
        (decode.start_responses, "StartTransaction"),
        (decode.stop_requests, "StopTransaction"),
        (decode.meter_samples, "MeterValues"),
    ):
        plan = _plan(decoder(log))
        assert "Exchange" not in plan
        assert f"EqualTo(action,{action})" in plan
        assert not any(node in plan for node in PYTHON_NODES)


def test_gold_has_no_python_and_joins_parking_without_a_new_exchange(spark, sf_dir):
    root = shared_work_dir(spark, "test_plans") + "/silver"
    write_silver_tables(read_input_table(spark, sf_dir, "cp_messages"), root).collect()
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(sessions_from_silver(read_silver_tables(spark, root))).splitlines()
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    assert not any(node in line for line in lines for node in PYTHON_NODES)
    joins = [i for i, line in enumerate(lines) if "SortMergeJoin" in line]
    parking_join = next(i for i in joins if "parked_transaction_id" in lines[i])
    # its left input is the stop/start join itself, with no exchange in between
    assert "SortMergeJoin [stop_transaction_id" in lines[parking_join + 1]


def test_power_samples_are_read_narrowly(spark, sf_dir):
    root = shared_work_dir(spark, "test_plans") + "/silver"
    write_silver_tables(read_input_table(spark, sf_dir, "cp_messages"), root).collect()
    meter = read_silver_tables(spark, root)["MeterValuesRequest"]
    power = decode.total_power_samples(meter).select("transaction_id", "timestamp", "value")
    scan = next(line for line in _plan(power).splitlines() if "FileScan parquet" in line)
    read = {c.split("#")[0] for c in scan.split("FileScan parquet [")[1].split("]")[0].split(",")}
    assert read == {"transaction_id", "timestamp", "measurand", "phase", "value"}
    assert "EqualTo(measurand,Power.Active.Import)" in scan and "IsNull(phase)" in scan
