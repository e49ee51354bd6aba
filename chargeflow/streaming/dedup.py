"""Drop repeated and re-sent rows from the live log, with bounded state."""

from __future__ import annotations

from collections.abc import Iterator

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chargeflow.functions.time import parse_instant
from chargeflow.sources.tables import LOG_COLUMNS
from chargeflow.streaming.source import log_stream, run_to_end

# The per-key state functions below run in Python workers; shipping them by value means the
# workers need pandas and pyspark, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_KEY = ["message_id", "message_type", "charge_point_id", "action", "body"]
#: Two 64-bit hashes stand for a message, and pick its shelf: messages are looked up many at a time.
FINGERPRINT = ["_hash", "_hash2"]
ARRIVAL = [*FINGERPRINT, "_us"]
SHELVES = 128
WINDOW_US = 24 * 3600 * 1_000_000
#: How far behind the newest write time a message may arrive; Spark drops later ones.
MOST_DISORDER = "24 hours"


def _find_copies(seen: np.ndarray, timed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the arrivals ``timed``, in order of time, are copies; and the latest arrival of every message."""
    arrivals = np.concatenate([seen, timed])
    order = np.lexsort((arrivals[:, 1], arrivals[:, 0]))  # stable: a message's arrivals stay in order
    ordered = arrivals[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (ordered[1:, :2] != ordered[:-1, :2]).any(axis=1)
    # Only the arrival seen before this batch can be later than those that follow it.
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    times = ordered[:, 2].copy()
    ordered[:, 2] = np.maximum(times, times[first])
    again = np.zeros(len(order), dtype=bool)
    again[order[1:]] = ~new[1:] & (times[1:] - ordered[:-1, 2] <= WINDOW_US)
    return again[len(seen) :], ordered[np.append(new[1:], True)[: len(order)]]


def _keep_first_arrivals(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Keep a row unless a copy of the message arrived at most 24 hours of write time before.

    One call handles all messages of a shelf. State is each one's fingerprint and the write time
    (epoch microseconds) of its latest arrival, forgotten once the watermark is 24 hours past it,
    after which no copy can be dropped anyway. Rows whose write time can't be read are all kept.
    """
    seen = np.frombuffer(state.get[0] if state.exists else b"", dtype=np.int64).reshape(-1, 3)
    if not state.hasTimedOut:
        rows = pd.concat(list(batches), ignore_index=True).sort_values("_us", kind="stable", ignore_index=True)
        timed = rows.loc[rows["_us"].notna(), ARRIVAL].to_numpy(dtype=np.int64)
        again, seen = _find_copies(seen, timed)
        # Rows without a write time come last.
        kept = rows[~np.append(again, np.zeros(len(rows) - len(timed), dtype=bool))]
        if len(kept):
            yield kept[LOG_COLUMNS]
    seen = seen[seen[:, 2] + WINDOW_US > state.getCurrentWatermarkMs() * 1000]
    if len(seen):
        state.update((seen.tobytes(),))
        state.setTimeoutTimestamp(int(seen[:, 2].max() + WINDOW_US) // 1000 + 1)
    elif state.exists:
        state.remove()


def stream_dedup(
    spark: SparkSession,
    log_location: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> None:
    """Append the first arrival of each message to ``output_dir`` as the log streams in."""
    # Hashes pass over NULLs, so that each field's being NULL is hashed too.
    message = [c for name in MESSAGE_KEY for c in (F.col(name), F.col(name).isNull())]
    stream = (
        log_stream(spark, log_location, files_per_batch)
        .withColumn("_write_time", parse_instant(F.col("write_timestamp")))
        .withColumn("_us", F.unix_micros("_write_time"))
        .withColumn("_hash", F.xxhash64(*message))
        .withColumn("_shelf", F.pmod("_hash", F.lit(SHELVES)))
        .withColumn("_hash2", F.xxhash64(F.lit("second"), *message))
        .withWatermark("_write_time", MOST_DISORDER)
    )
    kept = stream.groupBy("_shelf").applyInPandasWithState(
        _keep_first_arrivals,
        outputStructType=", ".join(f"{c} string" for c in LOG_COLUMNS),
        stateStructType="seen binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    writer = (
        kept.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
        .outputMode("append")
    )
    run_to_end(writer, max_batches)
