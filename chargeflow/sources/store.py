"""Tables written as immutable versions with an append-only commit log.

A job never overwrites earlier output. Each write goes to a fresh version folder
``<table>/v-<stamp>`` and becomes current only when an empty marker file
``<table>/_commits/<stamp>`` is created after Spark's own job commit. Readers take the
newest committed version, so

* a job stopped half way leaves an uncommitted folder that nobody reads;
* rerunning the job publishes a complete new version that replaces the old one for readers;
* the location may be on any file system Spark's Hadoop layer can reach.

Old versions stay until the job that wrote them removes them (:func:`remove_version`).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_COMMITS = "_commits"


def _path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _new_stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _shared_location(found: str | None) -> str:
    """Jobs never fall back to a machine-local folder, which executors on other hosts could not see."""
    if not found:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return found.rstrip("/")


def shared_work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the location that the session names in ``spark.checkpoint.dir``."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return "/".join([_shared_location(base), "chargeflow", *parts, _new_stamp()])


def shared_cache_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the same location that later runs and other sessions find again."""
    # A session's own checkpoint folder has a new name in every session, so the setting comes first.
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return "/".join([_shared_location(base), "chargeflow", *parts])


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Stamps of the committed versions of a table, oldest first."""
    fs, path = _path(spark, f"{table_dir.rstrip('/')}/{_COMMITS}")
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def write_table(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current version of ``table_dir``; return the version folder."""
    spark = df.sparkSession
    stamp = _new_stamp()
    version_dir = f"{table_dir.rstrip('/')}/v-{stamp}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_dir)
    fs, marker = _path(spark, f"{table_dir.rstrip('/')}/{_COMMITS}/{stamp}")
    fs.create(marker, False).close()
    return version_dir


def current_version_dir(spark: SparkSession, table_dir: str) -> str:
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version of table {table_dir}")
    return f"{table_dir.rstrip('/')}/v-{versions[-1]}"


def remove_version(spark: SparkSession, version_dir: str) -> None:
    """Remove a version that the calling job wrote itself: first its marker, so that no reader finds it, then its files."""
    table_dir, _, name = version_dir.rpartition("/v-")
    fs, marker = _path(spark, f"{table_dir}/{_COMMITS}/{name}")
    fs.delete(marker, False)
    fs.delete(_path(spark, version_dir)[1], True)


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current committed version of a table written by :func:`write_table`."""
    return spark.read.parquet(current_version_dir(spark, table_dir))


def is_committed(spark: SparkSession, table_dir: str) -> bool:
    return bool(committed_versions(spark, table_dir))


def committed_children(spark: SparkSession, parent_dir: str) -> list[str]:
    """Names of the sub-folders of ``parent_dir`` that hold a committed table, sorted."""
    fs, path = _path(spark, parent_dir)
    if not fs.exists(path):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory())
    return [n for n in names if is_committed(spark, f"{parent_dir.rstrip('/')}/{n}")]


def child_dirs(spark: SparkSession, parent_dir: str) -> list[str]:
    """Names of the sub-folders of ``parent_dir``, sorted."""
    fs, path = _path(spark, parent_dir)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory())
