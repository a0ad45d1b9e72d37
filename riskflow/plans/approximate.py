"""Approximate monitoring queries over scored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import sketches
from riskflow.plans.context import IngestJob

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_companies_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct companies per country (within a few percent)."""
    scored = IngestJob.from_root(spark, root).scored
    return sketches.approx_distinct_by(scored, "country", "company_name", rsd=0.005).withColumnRenamed(
        "estimate", "companies_estimate")


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Event risk score quantiles with rank error at most 0.0001."""
    return sketches.approx_quantiles(IngestJob.from_root(spark, root).scored, "event_risk_score", QUANTILES)


def approx_heavy_companies(spark: SparkSession, root: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Companies holding at least ``share`` of scored events, estimated within ``error`` x N."""
    found = sketches.heavy_hitters(IngestJob.from_root(spark, root).scored, "company_name", share, error)
    return found.select(
        F.col("item").alias("company_name"),
        F.col("estimate").cast("double").alias("events_estimate"),
        (F.col("estimate") / F.col("total")).alias("share"),
    )
