"""Batch answers to the logged query requests, and request volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions import utc_date
from riskflow.operators import requests as Q
from riskflow.plans.context import IngestJob


def answer_company_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Every logged name lookup answered against the published profiles."""
    job = IngestJob.from_root(spark, root)
    return Q.answer_company_lookups(job.tables.requests, job.profiles)


def answer_company_filters(spark: SparkSession, root: str) -> DataFrame:
    """Every logged company-filter request: valid, and how many profiles it returns."""
    job = IngestJob.from_root(spark, root)
    return Q.answer_company_filters(job.tables.requests, job.profiles, job.scored)


def answer_event_searches(spark: SparkSession, root: str) -> DataFrame:
    """Every logged event search: filters given, accepted, matching events."""
    job = IngestJob.from_root(spark, root)
    return Q.answer_event_searches(job.tables.requests, job.scored)


def answer_event_searches_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and refused event searches per UTC day, and the mean matches of the accepted ones."""
    job = IngestJob.from_root(spark, root)
    days = job.tables.requests.select("request_id", utc_date(F.col("requested_at")).alias("day"))
    answers = Q.answer_event_searches(job.tables.requests, job.scored).join(days, "request_id")
    return answers.groupBy("day").agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("refused"),
        F.avg(F.when(F.col("accepted"), F.col("matches"))).alias("mean_matches"))
