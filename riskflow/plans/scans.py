"""Jobs over the landed inputs themselves: pages, snapshots, CSV files and fetch outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.sources import csv_drop, feed, snapshots
from riskflow.rules import RAW_FIELDS
from riskflow.sources.collect import api_records
from riskflow.sources.tables import load_tables


def scan_paged_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of each page's first successful attempt, every run."""
    t = load_tables(spark, root)
    return feed.flatten_pages(feed.first_usable_pages(t.pages))


def scan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every snapshot body that parses as a JSON array."""
    t = load_tables(spark, root)
    return snapshots.snapshot_records(snapshots.parse_bodies(t.snapshots))


def snapshot_parse_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: whether its body parsed and how many records it holds."""
    t = load_tables(spark, root)
    return snapshots.snapshot_parse_report(snapshots.parse_bodies(t.snapshots))


def scan_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per record line of every CSV drop file, with the header's columns."""
    t = load_tables(spark, root)
    return csv_drop.parse_csv_lines(t.csv_lines)


def csv_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV file: lines, records, empty and repeated lines, header checks."""
    t = load_tables(spark, root)
    return csv_drop.audit_csv_files(t.csv_lines)


def feed_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest run: attempts, failures, retried and dead pages, fallback."""
    t = load_tables(spark, root)
    latest = snapshots.latest_snapshots(t.snapshots)
    counts = snapshots.parse_bodies(latest).select(
        "run_id", F.coalesce(F.size("records"), F.lit(0)).cast("long").alias("snapshot_records")
    )
    return feed.fetch_outcomes(t.runs, t.pages, counts)


def scan_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Each run's feed records, or its latest snapshot's records when the feed
    is unhealthy or incomplete, numbered from 1 per run."""
    t = load_tables(spark, root)
    pages = feed.first_usable_pages(t.pages)
    records, _ = api_records(pages, feed.run_feed_decisions(t.runs, pages), t.snapshots)
    return records.select("run_id", F.col("seq").cast("long"), "origin", *RAW_FIELDS)
