"""Skew-safe "previous row", "carry forward" and per-group top-k.

``lag`` or ``last(ignorenulls)`` over ``Window.partitionBy(key)`` sends every row of a key to
one task, and one key (a busy charger, a reused id) may hold a large share of the data. The
helpers here cut each key's series into fixed time chunks, work inside ``(key, chunk)``
windows, and then repair the first rows of each chunk from a window over one summary row
per ``(key, chunk)``. Results are exactly those of the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.operators.keys import KEY, pack, unpack
from chargeflow.operators.materialize import materialize

DEFAULT_CHUNK_SECONDS = 86_400


def _chunk(time: str, chunk_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(time)) / F.lit(chunk_seconds * 1_000_000))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    order: Sequence[str],
    carry: Sequence[str],
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value of the row just before, per key.

    Rows are ordered by ``time`` then ``order`` within each key; ``time`` must be non-NULL,
    a NULL key is a key of its own. The first row of a key gets NULLs.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    ordering = [time, *order]
    chunked = pack(df, keys).withColumn("_chunk", _chunk(time, chunk_seconds))
    in_chunk = Window.partitionBy(KEY, "_chunk").orderBy(*ordering)
    local = chunked.withColumn("_pos", F.row_number().over(in_chunk))
    for c in carry:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(in_chunk))
    # the windowed rows feed both the chunk tails and the join back: compute them once
    local = materialize(local)
    last_row = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(ordering)],
        *[F.col(c).alias(f"_v_{c}") for c in carry],
    )
    tails = local.groupBy(KEY, "_chunk").agg(F.max(last_row).alias("_last"))
    across = Window.partitionBy(KEY).orderBy("_chunk")
    entry = tails.select(KEY, "_chunk", F.lag("_last").over(across).alias("_entry"))
    out = local.join(entry, [KEY, "_chunk"], "left")
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_pos") == 1, F.col("_entry").getField(f"_v_{c}")).otherwise(F.col(f"_lag_{c}")),
        )
    out = out.drop("_chunk", "_pos", "_entry", *[f"_lag_{c}" for c in carry])
    return unpack(out, keys)


def carry_forward_asof(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    values: Sequence[str],
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """As-of join: each ``left`` row gets ``values`` of the latest ``right`` row with the same
    keys and ``right_time <= left_time``; NULLs when there is none.

    Adds the matched right time as ``asof_time``. Every left row is kept, repeats included.
    Among right rows tied at the matched time, the one with the largest values is taken.
    """
    keys, values = list(keys), list(values)
    hit_type = F.struct(F.col(right_time).alias("asof_time"), *[F.col(v) for v in values])
    r = pack(right, keys).select(
        KEY, F.col(right_time).alias("_t"), F.lit(0).alias("_side"), hit_type.alias("_hit")
    )
    l = pack(left.select("*", F.struct(*[F.col(c) for c in left.columns]).alias("_row")), keys).select(
        KEY, F.col(left_time).alias("_t"), F.lit(1).alias("_side"), "_row"
    )
    both = (
        l.withColumn("_hit", F.lit(None).cast(r.schema["_hit"].dataType))
        .unionByName(r.withColumn("_row", F.lit(None).cast(l.schema["_row"].dataType)))
        .withColumn("_chunk", _chunk("_t", chunk_seconds))
    )
    # right rows sort before left rows at the same time, and tied right rows by their
    # values, so the match among tied right rows is always the largest one
    in_chunk = Window.partitionBy(KEY, "_chunk").orderBy("_t", "_side", "_hit").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = materialize(both.withColumn("_local", F.last("_hit", ignorenulls=True).over(in_chunk)))
    tails = local.groupBy(KEY, "_chunk").agg(F.max("_hit").alias("_tail"))
    across = Window.partitionBy(KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    entry = tails.select(KEY, "_chunk", F.last("_tail", ignorenulls=True).over(across).alias("_entry"))
    matched = (
        local.where(F.col("_side") == 1)
        .join(entry, [KEY, "_chunk"], "left")
        .select("_row", F.coalesce("_local", "_entry").alias("_hit"))
    )
    return matched.select("_row.*", "_hit.*")


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_name``.

    A group can be large, so rows are first ranked inside ``(group, hash bucket)`` and only
    each bucket's top ``k`` goes on to the final per-group ranking; the result is exact.
    """
    groups = list(groups)
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*df.columns), F.lit(buckets)))
    local = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*groups).orderBy(*order)
    return (
        survivors.withColumn(rank_name, F.row_number().over(final).cast("int"))
        .where(F.col(rank_name) <= k)
        .drop("_bucket", "_r")
    )
