"""Command line: run a layer, the chained job or a report.

    python -m chargeflow chained --exports EXPORT_DIR --output OUTPUT_ROOT
    python -m chargeflow silver --tables TABLES_ROOT --output SILVER_ROOT
    python -m chargeflow gold --silver SILVER_ROOT --output GOLD_DIR
    python -m chargeflow report NAME --tables TABLES_ROOT --output TABLE_DIR

Reports are the functions of (spark, tables_root) in the ``plans`` report modules; the result
is stored as a table version under TABLE_DIR. The session comes from ``spark-submit`` or the
default builder, and must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

REPORT_MODULES = ["log_reports", "session_reports", "site_reports", "meter_reports", "status_reports", "reports", "models"]


def _report(name: str):
    for module in REPORT_MODULES:
        found = getattr(importlib.import_module(f"chargeflow.plans.{module}"), name, None)
        if callable(found) and not name.startswith("_"):
            return found
    raise SystemExit(f"unknown report {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chargeflow")
    sub = parser.add_subparsers(dest="command", required=True)
    chained = sub.add_parser("chained", help="export files -> bronze -> silver -> gold")
    chained.add_argument("--exports", required=True)
    chained.add_argument("--output", required=True)
    silver = sub.add_parser("silver", help="message log table -> four silver tables")
    silver.add_argument("--tables", required=True)
    silver.add_argument("--output", required=True)
    gold = sub.add_parser("gold", help="stored silver tables -> session table")
    gold.add_argument("--silver", required=True)
    gold.add_argument("--output", required=True)
    report = sub.add_parser("report", help="run one report and store its result")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"chargeflow-{args.command}").getOrCreate()
    from chargeflow.plans import gold as gold_layer
    from chargeflow.plans import pipeline
    from chargeflow.plans import silver as silver_layer
    from chargeflow.plans.session import use_utc
    from chargeflow.sources.store import write_table
    from chargeflow.sources.tables import read_message_log

    use_utc(spark)
    if args.command == "chained":
        pipeline.run_chained(spark, args.exports, args.output)
    elif args.command == "silver":
        silver_layer.write_silver_tables(read_message_log(spark, args.tables), args.output).show()
    elif args.command == "gold":
        gold_layer.write_gold(spark, args.silver, args.output)
    else:
        write_table(_report(args.name)(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
