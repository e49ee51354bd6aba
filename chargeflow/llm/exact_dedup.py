"""Exact duplicate texts, with the most frequent texts handled apart from the rest.

Grouping by digest sends all copies of one text to one task. A Misra-Gries summary names the
few digests that can be that frequent; their groups are summed up on the map side, and the
result, at most ``1 / support`` rows, is broadcast. All other digests are grouped and joined
with ordinary shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.operators.materialize import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised_digest(text: F.Column) -> F.Column:
    """SHA-256 of a text in which every run of white space is one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, " "), 256)


def _groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("text_sha256").agg(F.min("order").alias("winner"), F.count("*").alias("group_size"))


def exact_duplicates(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """One row per row of ``docs``: which row stays of the texts equal to its own.

    Returns ``doc_id``, ``keep_id`` (the smallest ``doc_id`` of the equal texts), ``group_size``,
    ``kept`` and ``text_sha256``. Null and empty texts are equal. Exactly one row of a group is
    kept, also when rows repeat a ``doc_id``; a null ``doc_id`` comes after all others.
    ``support`` is the share of all rows from which a text counts as frequent: it moves work
    between the two ways and never changes the result. Other columns of ``docs`` are ignored.
    """
    row = F.monotonically_increasing_id()
    keyed = materialize(
        docs.select(
            F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").cast("long").alias("doc_id"), row.alias("row")).alias("order"),
            normalised_digest(F.col("text")).alias("text_sha256"),
        )
    )
    suspects = keyed.stat.freqItems(["text_sha256"], support).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    # A suspect may be a false alarm; its true count decides.
    frequent = _groups(keyed.join(F.broadcast(suspects), "text_sha256")).where(F.col("group_size") > 1)
    frequent = materialize(frequent)
    marked = keyed.join(F.broadcast(frequent), "text_sha256", "left")
    done = marked.where(F.col("winner").isNotNull())
    rest = marked.where(F.col("winner").isNull()).select("order", "text_sha256")
    return done.unionByName(rest.join(_groups(rest), "text_sha256")).select(
        F.col("order.doc_id").alias("doc_id"),
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("order") == F.col("winner")).alias("kept"),
        "text_sha256",
    )
