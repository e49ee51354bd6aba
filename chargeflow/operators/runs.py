"""Maximal runs of equal state in per-key time series (gaps and islands), skew-safe.

A run is a maximal stretch of consecutive samples, in ``(time, state)`` order within a key,
that share a state. Its id counts the state changes up to it, starting from an imagined
idle state (0) before the first sample, so idle runs get even ids and active runs odd ids.

A plain window partitioned by the key would send all samples of one key to one task. Keys
can be hot (a reused id may collect a large share of all samples), so the series is cut into
fixed time chunks first:

1. a window over ``(key, chunk)`` numbers the local runs inside each chunk;
2. local runs are aggregated into pieces, one row per ``(key, chunk, local run)``;
3. a small window over one summary row per ``(key, chunk)`` turns local run numbers into
   global run ids, carrying the state across chunk borders;
4. pieces with the same global id (a run crossing a border) are merged.

The result is exact; no task ever holds more than one chunk of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.operators.keys import KEY, pack, unpack
from chargeflow.operators.materialize import materialize

DEFAULT_CHUNK_SECONDS = 6 * 3600


def state_runs(
    samples: DataFrame,
    keys: str | Sequence[str] = "transaction_id",
    time: str = "timestamp",
    state: str = "charging",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    carry_first: Sequence[str] = (),
) -> DataFrame:
    """Runs of ``samples(keys..., time, state)`` with state 0/1 and non-NULL time.

    Returns ``keys..., run_id, <state>, first_timestamp, last_timestamp, sample_count`` and,
    for each column in ``carry_first``, its value at the run's first sample (the smallest
    value when several samples share the first time).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    carry_first = list(carry_first)
    chunked = pack(
        samples.select(
            *keys,
            time,
            F.col(state).cast("int").alias(state),
            *carry_first,
            F.floor(F.unix_micros(time) / F.lit(chunk_seconds * 1_000_000)).alias("_chunk"),
        ),
        keys,
    )
    in_chunk = Window.partitionBy(KEY, "_chunk").orderBy(time, state)
    changed = F.coalesce((F.col(state) != F.lag(state).over(in_chunk)).cast("int"), F.lit(0))
    local = chunked.withColumn("_changed", changed).withColumn(
        "_local_run",
        F.sum("_changed").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    firsts = (
        [F.min_by(F.struct(*carry_first), F.struct(time, state, *carry_first)).alias("_first")]
        if carry_first
        else []
    )
    pieces = local.groupBy(KEY, "_chunk", "_local_run").agg(
        F.max(state).alias(state),
        F.min(time).alias("first_timestamp"),
        F.max(time).alias("last_timestamp"),
        F.count(F.lit(1)).alias("sample_count"),
        *firsts,
    )
    # pieces feed both the chunk summaries and the final merge: compute them once
    pieces = materialize(pieces)
    edges = pieces.groupBy(KEY, "_chunk").agg(
        F.min_by(state, "_local_run").alias("_first_state"),
        F.max_by(state, "_local_run").alias("_last_state"),
        F.max("_local_run").alias("_local_changes"),
    )
    across = Window.partitionBy(KEY).orderBy("_chunk")
    entry_change = (F.col("_first_state") != F.lag("_last_state", 1, 0).over(across)).cast("long")
    bases = edges.select(
        KEY,
        "_chunk",
        (
            F.sum(entry_change + F.col("_local_changes")).over(
                across.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - F.col("_local_changes")
        ).alias("_base"),
    )
    merged_firsts = (
        [F.min_by("_first", F.col("first_timestamp")).alias("_first")] if carry_first else []
    )
    runs = (
        pieces.join(bases, [KEY, "_chunk"])
        .groupBy(KEY, (F.col("_base") + F.col("_local_run")).cast("long").alias("run_id"))
        .agg(
            F.max(state).cast("int").alias(state),
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
            F.sum("sample_count").cast("long").alias("sample_count"),
            *merged_firsts,
        )
    )
    if carry_first:
        runs = runs.select("*", *[F.col("_first").getField(c).alias(c) for c in carry_first]).drop("_first")
    return unpack(runs, keys)
