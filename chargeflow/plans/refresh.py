"""Refresh the standing session reports from one stored session table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.plans import session_reports, site_reports
from chargeflow.plans.gold import write_gold
from chargeflow.plans.session import use_utc
from chargeflow.plans.silver import write_silver_tables
from chargeflow.sources.store import read_table, shared_work_dir, write_table
from chargeflow.sources.tables import read_message_log

#: Each takes (session, folder of the registry tables, stored sessions).
STANDING_REPORTS = {
    "charger_daily_energy": session_reports.charger_daily_energy,
    "charger_utilization_daily": session_reports.charger_utilization_daily,
    "site_daily_energy": site_reports.site_daily_energy,
    "energy_rollup_country_site": site_reports.energy_rollup_country_site,
    "session_duration_histogram": session_reports.session_duration_histogram,
    "daily_kpi": session_reports.daily_kpi,
}


def refresh_reports(spark: SparkSession, sessions: DataFrame, tables_root: str, output_root: str) -> DataFrame:
    """Write every standing report of the stored ``sessions`` to ``<output_root>/<report>``.

    Only the registry tables are read under ``tables_root``. Each report replaces its last version
    for readers once it is complete. Returns ``report``, ``row_count`` and ``sessions`` (the sum of the
    report's sessions column, 0 without rows), read back from storage.
    """
    with ThreadPoolExecutor(max_workers=len(STANDING_REPORTS)) as pool:
        jobs = [pool.submit(lambda n, r: write_table(r(spark, tables_root, sessions), f"{output_root}/{n}"), n, r) for n, r in STANDING_REPORTS.items()]
        for job in jobs:
            job.result()
    summary = None
    for name in STANDING_REPORTS:
        one = read_table(spark, f"{output_root}/{name}").agg(F.count("*").alias("row_count"), F.coalesce(F.sum("sessions"), F.lit(0)).cast("long").alias("sessions"))
        one = one.select(F.lit(name).alias("report"), "row_count", "sessions")
        summary = one if summary is None else summary.unionByName(one)
    return summary


def session_reports_refresh(spark: SparkSession, tables_root: str, output_root: str | None = None) -> DataFrame:
    """Build the session table from the message log once, store it, and refresh the reports from it.

    The stored tables are ``<output_root>/sessions`` and ``<output_root>/reports/<report>``, by default in
    the shared working folder.
    """
    use_utc(spark)
    root = output_root or shared_work_dir(spark, "session_reports")
    write_silver_tables(read_message_log(spark, tables_root), f"{root}/silver")
    sessions = write_gold(spark, f"{root}/silver", f"{root}/sessions")
    return refresh_reports(spark, sessions, tables_root, f"{root}/reports")


_REPORT_SQL = {
    "charger_daily_energy": session_reports.CHARGER_DAILY_ENERGY_SQL,
    "charger_utilization_daily": session_reports.CHARGER_UTILIZATION_DAILY_SQL,
    "site_daily_energy": site_reports.SITE_DAILY_ENERGY_SQL,
    "energy_rollup_country_site": site_reports.ENERGY_ROLLUP_COUNTRY_SITE_SQL,
    "session_duration_histogram": session_reports.SESSION_DURATION_HISTOGRAM_SQL,
    "daily_kpi": session_reports.DAILY_KPI_SQL,
}

SESSION_REPORTS_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*)::BIGINT AS row_count, coalesce(sum(sessions), 0)::BIGINT AS sessions FROM ({sql})" for name, sql in _REPORT_SQL.items()
)
