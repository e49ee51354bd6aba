"""Keep the latest versions of the incrementally merged session table, and drop older ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators.sessions import SESSION_COLUMNS
from chargeflow.plans.incremental import merge_log_batch
from chargeflow.sources.store import committed_children, current_version_dir, read_table, remove_version


class SessionVersions:
    """Merges daily batches into the session table under ``root`` and keeps its ``keep`` latest versions.

    Every day's version is complete in itself: no kept one needs a file of an older one. Only
    versions that this object has written are removed; those of earlier runs stay until their own
    job, or an operator, removes them.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 7) -> None:
        self.spark, self.root, self.keep = spark, root, keep
        self._written: list[tuple[str, str]] = []  # (day, folder of the version)

    def merge(self, batch: DataFrame, day: str) -> None:
        """Merge the log rows written on ``day``; merging a day again replaces its version."""
        merge_log_batch(self.spark, batch, day, self.root)
        self._written.append((day, current_version_dir(self.spark, f"{self.root}/gold/{day}")))
        self._expire()

    def days(self) -> list[str]:
        """Days whose version can be read, oldest first."""
        return committed_children(self.spark, f"{self.root}/gold")

    def _expire(self) -> None:
        kept = self.days()[-self.keep :]
        current = {current_version_dir(self.spark, f"{self.root}/gold/{day}") for day in kept}
        expired = [v for v in self._written if v[1] not in current]
        for _, folder in expired:
            remove_version(self.spark, folder)
        self._written = [v for v in self._written if v not in expired]

    def summary(self) -> DataFrame:
        """``version_day``, ``sessions`` and ``energy_kwh`` of every kept version, read back from storage."""
        found = None
        for day in self.days()[-self.keep :]:
            sessions = read_table(self.spark, f"{self.root}/gold/{day}").select(*SESSION_COLUMNS).distinct()
            one = sessions.agg(F.count("*").alias("sessions"), F.sum("total_energy").alias("energy_kwh")).select(F.lit(day).cast("date").alias("version_day"), "sessions", "energy_kwh")
            found = one if found is None else found.unionByName(one)
        return self.spark.createDataFrame([], "version_day date, sessions long, energy_kwh double") if found is None else found
