"""The five input tables of the ingest, loaded from one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("ingest_runs", "feed_pages", "feed_snapshots", "csv_lines", "api_requests")


@dataclass(frozen=True)
class InputTables:
    """Raw inputs: one row per run, page fetch, snapshot, CSV line and query request."""

    runs: DataFrame
    pages: DataFrame
    snapshots: DataFrame
    csv_lines: DataFrame
    requests: DataFrame


def load_tables(spark: SparkSession, root: str) -> InputTables:
    """Read ``<root>/<table>.parquet`` for each input table."""

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

    return InputTables(
        runs=read("ingest_runs"),
        pages=read("feed_pages"),
        snapshots=read("feed_snapshots"),
        csv_lines=read("csv_lines"),
        requests=read("api_requests"),
    )
