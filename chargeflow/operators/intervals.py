"""Interval operators: merging overlapping intervals and peak concurrency, skew-safe.

Both are running scans in time order within a key (a running maximum of end times, a
running sum of +1/-1 events). Each key's events are cut into time chunks; the scan runs in
``(key, chunk)`` windows and a window over one summary row per chunk supplies what came
before the chunk. The results equal a single scan over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.operators.keys import KEY, pack, unpack
from chargeflow.operators.materialize import materialize

DEFAULT_CHUNK_SECONDS = 86_400


def _chunk(col: str, chunk_seconds: int):
    return F.floor(F.unix_micros(F.col(col)) / F.lit(chunk_seconds * 1_000_000))


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Merge overlapping or touching ``[start, end)`` intervals per key.

    Returns ``keys..., merged_start, merged_end``. ``start`` and ``end`` must be non-NULL.
    ``df`` is read twice (the scan and the per-chunk reach); pass a materialized input when
    it is expensive to compute.
    """
    keys = list(keys)
    # Equal intervals could change places between two sorts; a union needs each only once.
    intervals = df.select(*keys, F.col(start).alias("_s"), F.col(end).alias("_e")).distinct()
    rows = pack(intervals, keys).withColumn(
        "_chunk", _chunk("_s", chunk_seconds)
    )
    in_chunk = Window.partitionBy(KEY, "_chunk").orderBy("_s", "_e")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_local_reach", F.max("_e").over(before))
    reach = rows.groupBy(KEY, "_chunk").agg(F.max("_e").alias("_chunk_reach"))
    across = Window.partitionBy(KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = reach.select(KEY, "_chunk", F.max("_chunk_reach").over(across).alias("_carried_reach"))
    flagged = local.join(carried, [KEY, "_chunk"]).withColumn(
        "_opens",
        F.coalesce(F.col("_s") > F.greatest("_local_reach", "_carried_reach"), F.lit(True)),
    )
    flagged = materialize(flagged)
    label = F.when(F.col("_opens"), F.col("_s"))
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = flagged.withColumn("_label", F.last(label, ignorenulls=True).over(upto))
    tails = flagged.groupBy(KEY, "_chunk").agg(F.max(label).alias("_tail"))
    entry = tails.select(KEY, "_chunk", F.max("_tail").over(across).alias("_entry"))
    merged = (
        labelled.join(entry, [KEY, "_chunk"])
        .groupBy(KEY, F.coalesce("_label", "_entry").alias("_group"))
        .agg(F.min("_s").alias("merged_start"), F.max("_e").alias("merged_end"))
        .drop("_group")
    )
    return unpack(merged, keys)


def peak_concurrency(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Largest number of ``[start, end)`` intervals holding one instant, and its first instant.

    Returns ``keys..., peak, peak_start``. An interval ending at an instant does not overlap
    one starting at it.
    """
    keys = list(keys)
    events = (
        df.select(*keys, F.col(start).alias("_t"), F.lit(1).alias("_d"))
        .unionByName(df.select(*keys, F.col(end).alias("_t"), F.lit(-1).alias("_d")))
        .groupBy(*keys, "_t")
        .agg(F.sum("_d").cast("long").alias("_d"))
        .withColumn("_chunk", _chunk("_t", chunk_seconds))
    )
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("_t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = events.withColumn("_level", F.sum("_d").over(in_chunk))
    per_chunk = local.groupBy(*keys, "_chunk").agg(
        F.max("_level").alias("_local_peak"),
        F.min_by("_t", F.struct(-F.col("_level"), F.col("_t"))).alias("_local_at"),
        F.sum("_d").alias("_net"),
    )
    across = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    lifted = per_chunk.select(
        *keys,
        "_chunk",
        (F.coalesce(F.sum("_net").over(across), F.lit(0)) + F.col("_local_peak")).alias("_peak"),
        "_local_at",
    )
    return lifted.groupBy(*keys).agg(
        F.max("_peak").alias("peak"),
        F.min_by("_local_at", F.struct(-F.col("_peak"), F.col("_local_at"))).alias("peak_start"),
    )


def running_levels(
    changes: DataFrame,
    keys: Sequence[str],
    time: str,
    levels: Sequence[str],
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Running sums of changes: what holds from each instant on, per key.

    ``changes`` has a row for each change of the ``levels`` columns. Returns ``keys..., <time>, until,
    levels...``: the sums of all changes up to and including ``time``, which hold until the key's
    next change (``until`` is NULL after its last). A load over a whole time range is thus two rows,
    however long the range. Use decimals where sums must return to zero. A NULL key is a key of its
    own; ``time`` must be non-NULL.
    """
    keys, levels = list(keys), list(levels)
    rows = pack(changes.select(*keys, time, *levels), keys)
    events = materialize(rows.groupBy(KEY, time).agg(*[F.sum(c).alias(c) for c in levels]).withColumn("_chunk", _chunk(time, chunk_seconds)))
    in_chunk = Window.partitionBy(KEY, "_chunk").orderBy(time)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = events.select(KEY, "_chunk", time, F.lead(time).over(in_chunk).alias("_next"), *[F.sum(c).over(upto).alias(c) for c in levels])
    chunks = events.groupBy(KEY, "_chunk").agg(F.min(time).alias("_first"), *[F.sum(c).alias(c) for c in levels])
    across = Window.partitionBy(KEY).orderBy("_chunk")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(KEY, "_chunk", F.lead("_first").over(across).alias("_next_chunk"), *[F.sum(c).over(before).alias(f"_before_{c}") for c in levels])
    summed = [(F.col(c) + F.coalesce(F.col(f"_before_{c}"), F.lit(0))).alias(c) for c in levels]
    return unpack(local.join(carried, [KEY, "_chunk"]).select(KEY, time, F.coalesce("_next", "_next_chunk").alias("until"), *summed), keys)
