"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.operators.materialize import materialize


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of links; two rounds that differ have the same one by chance only."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(20)"))).first())


def component_labels(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links`` (columns ``a``, ``b``).

    Each round hooks every neighbourhood onto its smallest member: first all larger neighbours
    of an id, then all smaller ones and the id itself. Chains shrink by more than half in a
    round, so the number of rounds grows with the logarithm of the longest chain. Only links
    travel; a hub's links are summed up on the map side, never gathered.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges)
    before, now = None, _digest(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Larger neighbours of an id link to the lowest of its neighbourhood.
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("other")).join(lowest, "a")
        edges = large.select(F.col("other").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        # Then an id and its smaller neighbours link to the smallest of them.
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        small = edges.join(lowest, "a")
        edges = small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
        edges = materialize(edges)
        before, now = now, _digest(edges)
    roots = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
