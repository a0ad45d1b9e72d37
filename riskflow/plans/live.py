"""Fetching the paged feed through the live-service data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskflow.session import ship_package
from riskflow.sources.live_feed import PagedFeedDataSource


def read_live_feed(spark: SparkSession, run_ids: list[int], **options: str) -> DataFrame:
    """Fetch the feed of the given runs in parallel; one row per record, plus dead-page rows."""
    ship_package(spark)
    spark.dataSource.register(PagedFeedDataSource)
    reader = spark.read.format(PagedFeedDataSource.name()).option("run_ids", ",".join(str(r) for r in run_ids))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
