"""Compare a Spark DataFrame with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import calendar
import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["cp_messages", "cp_log_lines", "charge_points", "charge_sites", "site_tariffs"]


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return calendar.timegm(value.timetuple()) * 1_000_000 + value.microsecond
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.TimestampType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return [tuple(_norm(v) for v in row) for row in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def diff(expected: list[tuple], actual: list[tuple]) -> tuple[Counter, Counter]:
    """Rows of ``expected`` not in ``actual`` and the reverse; floats match within 1e-9."""
    e, a = Counter(expected), Counter(actual)
    missing, extra = e - a, a - e
    if not missing or not extra:
        return missing, extra
    leftover = list(extra.elements())
    unmatched: Counter = Counter()
    for row in missing.elements():
        hit = next((i for i, candidate in enumerate(leftover) if _close(row, candidate)), None)
        if hit is None:
            unmatched[row] += 1
        else:
            leftover.pop(hit)
    return unmatched, Counter(leftover)


def assert_same(con, sql: str, df: DataFrame, columns: list[str] | None = None) -> None:
    if columns is not None:
        assert df.columns == columns, df.columns
    expected = duck_rows(con, sql)
    actual = spark_rows(df)
    missing, extra = diff(expected, actual)
    assert not missing and not extra, (
        f"{len(expected)} expected, {len(actual)} actual; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
