"""Export CSV reading, export-line field counting and versioned table storage."""

from __future__ import annotations

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from chargeflow.plans.bronze import ingest_exports, malformed_lines
from chargeflow.sources.export_csv import csv_field_count, ends_inside_quote, parse_export_lines, read_export_lines
from chargeflow.sources.store import committed_versions, read_table, shared_work_dir, write_table

# Made-up export lines: a header with other names, a good row, a short row, an extra field,
# a non-integer type, an empty line and a row whose body contains commas and escaped quotes.
EXPORT = (
    "id,type,station,msg,written_at,payload\n"
    'm1,2,CP-1,StartTransaction,2026-03-02T09:00:00+00:00,"{\\"a\\":1,\\"b\\":\\"x,y\\"}"\n'
    "m2,3,CP-1,StartTransaction\n"
    "m3,2,CP-1,Heartbeat,2026-03-02T09:00:01+00:00,{},extra\n"
    "m4,two,cp-1,MeterValues ,2026-03-02T09:00:02+00:00,nope\n"
    "\n"
    "m5,2,,Heartbeat,,\n"
)


def _export_dir(tmp: str) -> str:
    folder = os.path.join(tmp, "exports", "2026-03-02")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "ocpp-1.csv.gz"), "wt") as handle:
        handle.write(EXPORT)
    return os.path.join(tmp, "exports")


def test_ingest_exports_reads_by_position(spark):
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bronze = ingest_exports(spark, _export_dir(tmp), shared_work_dir(spark, "test") + "/bronze")
    rows = {r.message_id: r for r in bronze.collect()}
    assert set(rows) == {"m1", "m2", "m3", "m4", "m5"}
    assert rows["m1"].body == '{"a":1,"b":"x,y"}'
    assert rows["m1"].message_type == 2
    assert rows["m2"].write_timestamp is None and rows["m2"].body is None
    assert rows["m3"].body == "{}"
    assert rows["m4"].message_type is None and rows["m4"].action == "MeterValues " and rows["m4"].charge_point_id == "cp-1"
    assert rows["m5"].charge_point_id is None and rows["m5"].body is None
    assert bronze.columns == ["message_id", "message_type", "charge_point_id", "action", "write_timestamp", "body"]


def test_export_lines_and_malformed(spark):
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_export_lines(spark, _export_dir(tmp))
    assert lines.count() == 7
    bad = {r.line_no: r.fields for r in malformed_lines(lines).collect()}
    assert bad == {3: 4, 4: 7}


def test_odd_lines_keep_their_messages(spark):
    """Made-up files: a blank first line, lines of white space, Windows line ends, several splits."""
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    message = "m{},2,CP-1,Heartbeat,2026-03-02T09:00:00+00:00,{{}}"
    files = {
        "blank_first": ["", message.format(0), "  ", "\t", "", message.format(1)],
        "windows": ["header\r", message.format(2) + "\r", "\r", message.format(3) + "\r"],
        "long": ["header", *(message.format(n) for n in range(10, 3000))],
    }
    for name, lines in files.items():
        with open(os.path.join(tmp, f"{name}.csv"), "w", newline="") as handle:
            handle.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_export_lines(spark, tmp)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {(os.path.basename(r.file_name)[:-4], r.line_no): r.line for r in lines.collect()}
    assert found == {(name, n): line.rstrip("\r") for name, ls in files.items() for n, line in enumerate(ls, 1)}
    ids = [r.message_id for r in parse_export_lines(lines).collect()]
    assert sorted(ids) == sorted(["  ", "\t", *(f"m{n}" for n in [0, 1, 2, 3, *range(10, 3000)])])


def _fields(line: str) -> tuple[int, bool]:
    """Field count and open-quote flag by a plain left-to-right scan."""
    fields, quoted, i = 1, False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == "\\":
                i += 1
            elif ch == '"':
                quoted = False
        elif ch == '"':
            quoted = True
        elif ch == ",":
            fields += 1
        i += 1
    return fields, quoted


def test_field_count_matches_a_scanner(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/cp_log_lines.parquet").select("line")
    odd = spark.createDataFrame(
        [('a,"b,c",d',), ('"x\\"y,z",1',), ('a,"open,quote',), ('a,b\\",c',), ('"end\\',), ("",), (",,",)],
        "line string",
    )
    got = lines.unionByName(odd).select(
        "line", csv_field_count(F.col("line")).alias("n"), ends_inside_quote(F.col("line")).alias("open")
    ).collect()
    for row in got:
        assert (row.n, row.open) == _fields(row.line), row.line


def test_store_versions_and_restart(spark):
    table = shared_work_dir(spark, "test") + "/t"
    write_table(spark.range(3), table)
    # a run that stops after writing its files but before committing publishes nothing
    spark.range(100).write.parquet(f"{table}/v-99999999999999999999-stopped")
    assert read_table(spark, table).count() == 3
    write_table(spark.range(5), table)
    assert read_table(spark, table).count() == 5
    assert len(committed_versions(spark, table)) == 2
