"""The ingest's main outputs: collected, valid, rejected, kept and scored
records, company scores and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import dedup as D
from riskflow.operators import profiles as P
from riskflow.plans.context import IngestJob
from riskflow.schemas import CLEAN_COLUMNS, PROFILE_COLUMNS, RAW_COLUMNS, SCORED_COLUMNS
from riskflow.session import fresh_path
from riskflow.sources import published


def collect_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Every run's raw records in receipt order, origin default applied."""
    return IngestJob.from_root(spark, root).raw.select(*RAW_COLUMNS)


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    """Records passing the five required-field checks, standardised and typed."""
    return IngestJob.from_root(spark, root).valid.select(*CLEAN_COLUMNS)


def quarantine_events(spark: SparkSession, root: str) -> DataFrame:
    """Records failing validation, with raw values and the first failure's message, as written to the quarantine."""
    rejects = IngestJob.from_root(spark, root).rejects.select(*RAW_COLUMNS, "rejection_reason")
    return published.write_rejects(rejects, fresh_path(spark, "outputs"))


def deduplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """The best record of every duplicate key over all runs."""
    return IngestJob.from_root(spark, root).kept.select(*CLEAN_COLUMNS)


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Valid records removed by deduplication and keys that had copies."""
    return D.duplicate_totals(IngestJob.from_root(spark, root).valid)


def scored_events(spark: SparkSession, root: str) -> DataFrame:
    """Kept events scored by severity, confidence and recency, as written by publication month."""
    scored = IngestJob.from_root(spark, root).scored.select(*SCORED_COLUMNS)
    return published.write_scored_events(scored, fresh_path(spark, "outputs")).select(*SCORED_COLUMNS)


def top_events_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Each company's ten highest-scoring events."""
    job = IngestJob.from_root(spark, root)
    return P.top_events(job.scored, job.rules.scoring.top_k).select(
        "company_name", F.col("rank").cast("int"), "event_risk_score", "run_id", "seq"
    )


def company_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each company's top ten event scores, and its risk band."""
    job = IngestJob.from_root(spark, root)
    return P.company_scores(job.scored, job.rules.scoring).select("company_name", "risk_score", "risk_level")


def company_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept events per company and canonical category."""
    return P.category_counts(IngestJob.from_root(spark, root).scored)


def rank_company_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each company's three most frequent categories."""
    job = IngestJob.from_root(spark, root)
    return P.ranked_categories(P.category_counts(job.scored), job.rules.scoring.top_categories)


def company_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The company profiles, as written for the query routes."""
    profiles = IngestJob.from_root(spark, root).profiles.select(*PROFILE_COLUMNS)
    return published.write_profiles(profiles, fresh_path(spark, "outputs"))


def score_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of company risk scores."""
    return P.score_statistics(IngestJob.from_root(spark, root).profiles)


def top_companies(spark: SparkSession, root: str) -> DataFrame:
    """The ten riskiest companies."""
    return P.top_companies(IngestJob.from_root(spark, root).profiles, 10)
