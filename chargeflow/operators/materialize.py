"""Compute an intermediate result once when a plan reads it more than once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

#: Whole log rows take about ten times their stored size when they are grouped.
SHUFFLE_PARTS_PER_SPLIT = 8


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` now and keep it in the session's reliable checkpoint folder.

    Spark re-evaluates a DataFrame for every branch that reads it, so an intermediate that
    feeds both a summary and a join back would be scanned, decoded, shuffled and sorted
    twice. Checkpointing writes it once to the shared folder named by
    ``spark.checkpoint.dir``: later stages read the files, an executor lost afterwards
    costs nothing, and their lineage starts from the files.
    """
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_grow_with(df: DataFrame) -> Iterator[None]:
    """While jobs run inside, shuffles have several partitions for every split of ``df``.

    A fixed number of partitions gives each task more rows, and more memory to sort or group
    them in, as the input grows. Adaptive execution joins partitions that turn out small.
    """
    conf, name = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, str(max(int(before), SHUFFLE_PARTS_PER_SPLIT * df.rdd.getNumPartitions())))
    try:
        yield
    finally:
        conf.set(name, before)
