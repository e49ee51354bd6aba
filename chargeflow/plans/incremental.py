"""Incremental loads: new export files into bronze, new log batches into the session table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import decode, sessions
from chargeflow.operators.kinds import METER_REQUEST, START_REQUEST, START_RESPONSE, STOP_REQUEST
from chargeflow.plans.silver import DECODERS
from chargeflow.sources.export_csv import BRONZE_SCHEMA, LINE_OPTIONS, number_lines, parse_export_lines
from chargeflow.sources.store import child_dirs, committed_children, current_version_dir, is_committed, read_table, write_table
from chargeflow.streaming.source import MAX_FILE_AGE, run_to_end
from chargeflow.streaming.upserts import stored_batches


def append_new_exports(
    spark: SparkSession, export_glob: str, bronze_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Append every export file not loaded before to the bronze table, exactly once.

    A file stream source remembers in its checkpoint which files it has read, so files
    arriving in any order and in any number of runs are each parsed once, and a file offered
    again under the same path is skipped. Each batch of files is stored under its own number and
    published only when complete, so a run stopped midway leaves no partial file and the next
    run replaces that batch. Returns the bronze table as stored.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        write_table(parse_export_lines(number_lines(batch)), f"{bronze_dir}/{batch_id:012d}")

    files = spark.readStream.options(maxFileAge=MAX_FILE_AGE, **LINE_OPTIONS).text(export_glob)
    writer = files.select("value", "_metadata").writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(store)
    run_to_end(writer)
    stored = stored_batches(spark, bronze_dir)
    return spark.createDataFrame([], BRONZE_SCHEMA) if stored is None else stored


def _silver_upto(spark: SparkSession, silver_root: str, table: str, upto: str) -> DataFrame:
    parent = f"{silver_root}/{table}"
    dirs = [
        current_version_dir(spark, f"{parent}/{n}")
        for n in child_dirs(spark, parent)
        if n <= upto and is_committed(spark, f"{parent}/{n}")
    ]
    return spark.read.parquet(*dirs)


def _power_upto(spark: SparkSession, root: str, batch_name: str) -> DataFrame:
    """Times and values of the total-power samples of all batches up to ``batch_name``.

    They are a small part of the stored samples and all that parking time needs, so each batch keeps
    them in a table of their own; later batches read those and not all samples again.
    """
    samples, power = f"{root}/silver/{METER_REQUEST.table}", f"{root}/power"
    names = [n for n in child_dirs(spark, samples) if n <= batch_name and is_committed(spark, f"{samples}/{n}")]
    stored = set(committed_children(spark, power)) - {batch_name}
    for name in names:
        if name not in stored:
            total = decode.total_power_samples(read_table(spark, f"{samples}/{name}"))
            write_table(total.select("transaction_id", "timestamp", "value"), f"{power}/{name}")
    return spark.read.parquet(*[current_version_dir(spark, f"{power}/{n}") for n in names])


def merge_log_batch(spark: SparkSession, batch: DataFrame, batch_name: str, root: str) -> DataFrame:
    """Merge one batch of log rows into the stored session table under ``root``.

    The batch is decoded into per-batch silver tables. The transactions it touches are
    those of its start responses, stops and samples, plus those whose start request it
    brings. Only the stops of those transactions are recomputed (parking time included)
    from all stored silver; every other stored session row is kept as it is. Batches are
    named in delivery order; rerunning a batch rebuilds its tables from the state before it,
    so it changes nothing. Returns the current session table.
    """
    silver_root = f"{root}/silver"
    with ThreadPoolExecutor(max_workers=len(DECODERS)) as pool:
        jobs = [pool.submit(write_table, decoder(batch), f"{silver_root}/{name}/{batch_name}") for name, decoder in DECODERS.items()]
        for job in jobs:
            job.result()
    silver = {k.table: _silver_upto(spark, silver_root, k.table, batch_name) for k in (START_REQUEST, START_RESPONSE, STOP_REQUEST)}
    new = {name: read_table(spark, f"{silver_root}/{name}/{batch_name}") for name in DECODERS}

    responses = silver[START_RESPONSE.table]
    touched = (
        new[START_RESPONSE.table].select("transaction_id")
        .unionByName(new[STOP_REQUEST.table].select("transaction_id"))
        .unionByName(new[METER_REQUEST.table].select("transaction_id"))
        .unionByName(
            responses.join(new[START_REQUEST.table].select("message_id"), "message_id", "left_semi").select(
                "transaction_id"
            )
        )
        .where(F.col("transaction_id").isNotNull())
        .distinct()
        .persist()
    )
    # Counted, its size is known: joins then send these few ids to the stored tables, and not all of those through a shuffle.
    touched.count()
    stops = silver[STOP_REQUEST.table].join(touched, "transaction_id", "left_semi")
    starts = sessions.start_pairs(
        responses.join(touched, "transaction_id", "left_semi"), silver[START_REQUEST.table]
    )
    power = _power_upto(spark, root, batch_name).join(touched, "transaction_id", "left_semi")
    parking = sessions.parking_time(sessions.idle_run_durations(sessions.power_state_runs(power)))
    recomputed = sessions.charge_sessions(stops, starts, parking, keep_stop_key=True)
    unmatched_new = sessions.charge_sessions(
        new[STOP_REQUEST.table].where(F.col("transaction_id").isNull()), starts.limit(0), parking.limit(0),
        keep_stop_key=True,
    )
    fresh = recomputed.unionByName(unmatched_new).withColumn("_batch", F.lit(batch_name))

    earlier = [n for n in child_dirs(spark, f"{root}/gold") if n < batch_name and is_committed(spark, f"{root}/gold/{n}")]
    if earlier:
        previous = read_table(spark, f"{root}/gold/{earlier[-1]}")
        kept = previous.join(
            touched.withColumnRenamed("transaction_id", "stop_transaction_id"), "stop_transaction_id", "left_anti"
        ).where(~(F.col("stop_transaction_id").isNull() & (F.col("_batch") == batch_name)))
        fresh = kept.unionByName(fresh)
    write_table(fresh, f"{root}/gold/{batch_name}")
    touched.unpersist()
    return current_sessions(spark, root)


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of the stored session table after the latest merged batch."""
    names = [n for n in child_dirs(spark, f"{root}/gold") if is_committed(spark, f"{root}/gold/{n}")]
    return read_table(spark, f"{root}/gold/{names[-1]}").select(*sessions.SESSION_COLUMNS).distinct()
