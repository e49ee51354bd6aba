"""A bounded sample of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(modulus: int) -> Column:
    """crc32 of the document's id as text, modulo ``modulus``: splits documents for good."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(modulus))


def sample_per_label(rows: DataFrame, per_label: int, most: int = 20_000) -> DataFrame:
    """About ``per_label`` rows of each ``label``, and about ``most`` in all, chosen by a hash of ``doc_id``.

    All rows of a label that has fewer. Each row is judged by itself, so nothing is sorted or
    gathered; ``most`` matters where there are many labels. Rows without a label are left out.
    """
    counts = rows.where(F.col("label").isNotNull()).groupBy("label").count()
    labels = counts.count()
    share = F.lit(float(min(per_label, most / max(1, labels)))) / F.col("count")
    place = (F.xxhash64("doc_id") / F.lit(2.0**64)) + 0.5
    return rows.join(F.broadcast(counts.select("label", share.alias("share"))), "label").where(place < F.col("share")).drop("share")


def excerpt(text: str, most_chars: int) -> Column:
    """``most_chars`` characters in a row from anywhere in the text, or all of a shorter one."""
    spare = F.greatest(F.length(text) - most_chars, F.lit(0))
    return F.substring(F.col(text), F.pmod(F.xxhash64("doc_id"), spare.cast("long") + 1).cast("int") + 1, F.lit(most_chars))
