"""Emit each session's record once its stop message has arrived, from the live log.

A stop is joined, as the batch session measures are, to the start responses and start
requests that arrived at most ``wait_hours`` of write time after it (or any time before).
Each micro-batch:

1. stores the batch's start requests and responses as tables of their own (append-only);
2. advances the log's high-water mark (the largest write time seen);
3. emits the pending stops whose wait is over, joined to all stored starts within the bound;
4. stores the stops still waiting and the mark under the batch id.

Starts are kept for good: a transaction id can be reused, and a stop days later still joins
the earlier start, exactly as the batch job does. Only the waiting stops are rewritten per
batch. All writes go per batch id through the versioned store, so a batch replayed after a
restart rewrites the same tables. ``flush_pending_stops`` emits what is still waiting once the
log has ended.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.time import parse_instant
from chargeflow.operators import decode
from chargeflow.operators.kinds import START_REQUEST, START_RESPONSE, STOP_REQUEST
from chargeflow.operators.sessions import session_duration, session_energy
from chargeflow.sources.store import (
    child_dirs,
    committed_children,
    current_version_dir,
    is_committed,
    read_table,
    write_table,
)
from chargeflow.streaming.source import log_stream, run_to_end

REQUESTS = "message_id string, meter_start int, start_timestamp timestamp, write_time timestamp"
RESPONSES = "message_id string, charge_point_id string, transaction_id int, write_time timestamp"
STOPS = "transaction_id int, meter_stop int, stop_timestamp timestamp, write_time timestamp"
MARK = "high_water timestamp"
WAITING = {"pending": STOPS, "mark": MARK}


def _tables_of(spark: SparkSession, parent: str, part: str, schema: str, before: str | None) -> DataFrame:
    names = [n for n in child_dirs(spark, parent) if before is None or n < before]
    dirs = [f"{parent}/{n}/{part}" for n in names if is_committed(spark, f"{parent}/{n}/{part}")]
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[current_version_dir(spark, d) for d in dirs])


def _waiting(spark: SparkSession, root: str, before: str | None) -> dict[str, DataFrame]:
    names = [n for n in child_dirs(spark, f"{root}/waiting") if before is None or n < before]
    complete = [n for n in names if all(is_committed(spark, f"{root}/waiting/{n}/{p}") for p in WAITING)]
    if not complete:
        return {p: spark.createDataFrame([], schema) for p, schema in WAITING.items()}
    return {p: read_table(spark, f"{root}/waiting/{complete[-1]}/{p}") for p in WAITING}


def _starts(spark: SparkSession, root: str, upto: str | None) -> tuple[DataFrame, DataFrame]:
    """Stored start requests and responses of every batch up to and including ``upto``."""
    after = None if upto is None else upto + "~"
    return (
        _tables_of(spark, f"{root}/starts", "requests", REQUESTS, after),
        _tables_of(spark, f"{root}/starts", "responses", RESPONSES, after),
    )


def _emit(stops: DataFrame, responses: DataFrame, requests: DataFrame, wait_hours: float) -> DataFrame:
    bound = F.expr(f"INTERVAL {int(wait_hours * 3600)} SECONDS")
    s = stops.alias("s")
    p = responses.alias("p")
    q = requests.alias("q")
    matched = s.join(
        p,
        (F.col("s.transaction_id") == F.col("p.transaction_id"))
        & (F.col("p.write_time") <= F.col("s.write_time") + bound),
        "left",
    ).join(
        q,
        (F.col("p.message_id") == F.col("q.message_id"))
        & (F.col("q.write_time") <= F.col("s.write_time") + bound),
        "left",
    )
    return matched.select(
        F.col("p.charge_point_id").alias("charge_point_id"),
        F.col("p.transaction_id").alias("transaction_id"),
        F.col("q.meter_start").alias("meter_start"),
        F.col("s.meter_stop").alias("meter_stop"),
        F.col("q.start_timestamp").alias("start_timestamp"),
        F.col("s.stop_timestamp").alias("stop_timestamp"),
        session_duration(F.col("q.start_timestamp"), F.col("s.stop_timestamp")).alias("total_time"),
        session_energy(F.col("q.meter_start"), F.col("s.meter_stop")).alias("total_energy"),
    )


def _completion_step(root: str, wait_hours: float):
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"{batch_id:012d}"
        write_time = parse_instant(F.col("write_timestamp")).alias("write_time")
        waiting = _waiting(spark, root, name)
        # Starts and stops are a small part of the log, so one pass over the batch sets them aside.
        told = batch.where(START_REQUEST.matches() | START_RESPONSE.matches() | STOP_REQUEST.matches()).persist()
        new_stops = decode.stop_requests(told).select(
            "transaction_id", "meter_stop", F.col("timestamp").alias("stop_timestamp"), write_time
        )
        pending = waiting["pending"].unionByName(new_stops).persist()
        new = {
            f"{root}/starts/{name}/requests": decode.start_requests(told).select(
                "message_id", "meter_start", F.col("timestamp").alias("start_timestamp"), write_time
            ),
            f"{root}/starts/{name}/responses": decode.start_responses(told).select(
                "message_id", "charge_point_id", "transaction_id", write_time
            ),
            f"{root}/waiting/{name}/mark": waiting["mark"]
            .unionByName(batch.select(write_time.alias("high_water")))
            .agg(F.max("high_water").alias("high_water")),
        }
        try:
            _write_small(new)
            high_water = read_table(spark, f"{root}/waiting/{name}/mark").first()["high_water"]
            if high_water is None:
                ready_flag = F.lit(False)
            else:
                ready_flag = F.col("write_time") + F.expr(f"INTERVAL {int(wait_hours * 3600)} SECONDS") <= F.lit(high_water)
            requests, responses = _starts(spark, root, name)
            emitted = _emit(pending.where(ready_flag), responses, requests, wait_hours)
            _write_small({f"{root}/emitted/{name}": emitted, f"{root}/waiting/{name}/pending": pending.where(~ready_flag)})
        finally:
            pending.unpersist()
            told.unpersist()

    return step


def _write_small(tables: dict[str, DataFrame]) -> None:
    """Write the tables side by side, each in as few files as its size needs: later batches open them all."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for job in [pool.submit(write_table, df.hint("rebalance"), folder) for folder, df in tables.items()]:
            job.result()


def stream_session_completion(
    spark: SparkSession,
    log_location: str,
    output_root: str,
    checkpoint_dir: str,
    wait_hours: float = 6.0,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> None:
    """Emit session records under ``output_root/emitted`` as stops arrive and their wait ends."""
    writer = (
        log_stream(spark, log_location, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_completion_step(output_root, wait_hours))
    )
    run_to_end(writer, max_batches)


def flush_pending_stops(spark: SparkSession, output_root: str, wait_hours: float = 6.0) -> None:
    """At the end of the log, emit every stop still waiting with the starts stored so far."""
    waiting = _waiting(spark, output_root, None)
    names = child_dirs(spark, f"{output_root}/waiting")
    name = f"{names[-1] if names else ''}~flush"
    requests, responses = _starts(spark, output_root, None)
    write_table(_emit(waiting["pending"], responses, requests, wait_hours), f"{output_root}/emitted/{name}")
    write_table(waiting["pending"].limit(0), f"{output_root}/waiting/{name}/pending")
    write_table(waiting["mark"], f"{output_root}/waiting/{name}/mark")


def emitted_sessions(spark: SparkSession, output_root: str) -> DataFrame:
    """All session rows emitted so far."""
    names = committed_children(spark, f"{output_root}/emitted")
    if not names:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in [
            ("charge_point_id", "string"), ("transaction_id", "int"), ("meter_start", "int"),
            ("meter_stop", "int"), ("start_timestamp", "timestamp"), ("stop_timestamp", "timestamp"),
            ("total_time", "double"), ("total_energy", "double")]))
    return spark.read.parquet(*[current_version_dir(spark, f"{output_root}/emitted/{n}") for n in names])
