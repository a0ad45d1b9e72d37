"""File readers, checked by round trip against the landed-table readers."""

import os
import tempfile

from pyspark.sql import functions as F

from riskflow.plans import scans
from riskflow.rules import RAW_FIELDS
from riskflow.sources import files


def test_csv_files_round_trip(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.read.parquet(f"{odd}/csv_lines.parquet")
    by_file = {}
    for r in lines.select("file_name", "line_no", "line").collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, rows in by_file.items():
        with open(os.path.join(out, os.path.basename(name)), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(rows)) + "\n")
    got = files.read_csv_files(spark, out)
    want = scans.scan_csv_files(spark, odd)
    def key(df):
        return sorted((tuple(r) for r in df.select(*RAW_FIELDS).collect()), key=repr)

    assert key(got) == key(want)


def test_csv_files_with_other_columns(spark):
    """Files with another order of columns, other columns, a byte-order mark and a space in the name; all rows are made up."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = {
        "a.csv": "event_id,company_name,country\n1,Acme,UK\n",
        "b c.csv": "\ufeffcountry,extra,company_name,event_id\nUSA,x,\"Bolt, Inc\",2\n,y,Core,3\n",
        "d.csv": "country,event_id\n", "e.csv": "",
    }
    for name, text in texts.items():
        with open(os.path.join(out, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = files.read_csv_files(spark, out).select("event_id", "company_name", "country", "category").collect()
    assert sorted(map(tuple, got)) == [("1", "Acme", "UK", ""), ("2", "Bolt, Inc", "USA", ""), ("3", "Core", "", "")]


def test_json_array_files_round_trip(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    snaps = spark.read.parquet(f"{odd}/feed_snapshots.parquet").select("snapshot_id", "body").collect()
    for r in snaps:
        with open(os.path.join(out, f"{r.snapshot_id}.json"), "w", encoding="utf-8") as fh:
            fh.write(r.body)
    got = files.read_json_array_files(spark, out)
    parsed = scans.scan_snapshots(spark, odd)
    # Bodies that do not parse give no rows either way; the rest match record for record.
    def key(df):
        return sorted((tuple(r) for r in df.select(*RAW_FIELDS).collect()), key=repr)

    assert key(got) == key(parsed)


def test_missing_folders_give_empty_tables(spark):
    assert files.read_csv_files(spark, "/tmp/no-such-folder-for-riskflow").count() == 0
    assert files.read_json_array_files(spark, "/tmp/no-such-folder-for-riskflow").count() == 0
