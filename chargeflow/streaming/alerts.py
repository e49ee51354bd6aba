"""Offline alerts: a charger's request arrives more than twelve hours after its previous one."""

from __future__ import annotations

from collections.abc import Iterator

import json
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chargeflow.functions.time import parse_instant
from chargeflow.streaming.source import log_stream, run_to_end, state_partitions

# The per-key state functions below run in Python workers; shipping them by value means the
# workers need pandas and pyspark, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GAP_US = 12 * 3600 * 1_000_000
ALERT_SCHEMA = "charge_point_id string, gap_start timestamp, gap_end timestamp, gap_hours double"


#: Chargers are handled many at a time: a call for each one would cost more than its work.
SHELVES = 192
#: The state is small, and every partition of it writes a file each batch.
STATE_PARTITIONS = 24


def _gaps(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Compare each new request time with the same charger's previous one, for all chargers of a shelf.

    The state is a JSON object: each charger's last request time in epoch microseconds.
    """
    last = json.loads(state.get[0]) if state.exists else {}
    requests = pd.concat(list(batches), ignore_index=True)
    charger, names = pd.factorize(requests["charge_point_id"])
    times = requests["_us"].to_numpy(dtype=np.int64)
    known = np.array([name in last for name in names], dtype=bool)
    previous = np.array([last.get(name, 0) for name in names], dtype=np.int64)
    new = ~known[charger] | (times > previous[charger])
    charger = np.concatenate([charger[new], np.flatnonzero(known)])
    times = np.concatenate([times[new], previous[known]])
    order = np.lexsort((times, charger))
    charger, times = charger[order], times[order]
    same = charger[1:] == charger[:-1]
    newest = np.append(~same, True)
    last.update(zip(names[charger[newest]], times[newest].tolist()))
    state.update((json.dumps(last),))
    end = np.flatnonzero(same & (np.diff(times) > GAP_US)) + 1
    if len(end):
        yield pd.DataFrame(
            {
                "charge_point_id": names[charger[end]],
                "gap_start": pd.to_datetime(times[end - 1], unit="us", utc=True),
                "gap_end": pd.to_datetime(times[end], unit="us", utc=True),
                "gap_hours": (times[end] - times[end - 1]) / 3_600_000_000,
            }
        )


def stream_offline_alerts(
    spark: SparkSession,
    log_location: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> None:
    """Append an alert row whenever a charger comes back after more than twelve silent hours.

    The only state is each charger's last request time, kept in the checkpointed state
    store, so a restart neither loses nor repeats alerts.
    """
    requests = (
        log_stream(spark, log_location, files_per_batch)
        .where((F.col("message_type") == "2") & F.col("charge_point_id").isNotNull())
        .withColumn("_us", F.unix_micros(parse_instant(F.col("write_timestamp"))))
        .where(F.col("_us").isNotNull())
        .select("charge_point_id", "_us", F.pmod(F.xxhash64("charge_point_id"), F.lit(SHELVES)).alias("_shelf"))
    )
    alerts = requests.groupBy("_shelf").applyInPandasWithState(
        _gaps,
        outputStructType=ALERT_SCHEMA,
        stateStructType="last_us string",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    writer = (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
        .outputMode("append")
    )
    with state_partitions(spark, STATE_PARTITIONS):
        run_to_end(writer, max_batches)
