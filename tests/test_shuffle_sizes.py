"""Jobs that group whole log rows use more shuffle partitions for a larger log, and leave the session as it was."""

from __future__ import annotations

from chargeflow.operators.materialize import shuffles_grow_with


def test_partitions_grow_with_the_input_only_inside(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with shuffles_grow_with(spark.range(1000, numPartitions=100)):
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == max(800, int(before))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
