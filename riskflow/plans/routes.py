"""The service's query routes, answered as DataFrame jobs with example arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskflow.operators import search as S
from riskflow.plans.context import IngestJob
from riskflow.schemas import PROFILE_COLUMNS


def _job(spark: SparkSession, root: str) -> IngestJob:
    return IngestJob.from_root(spark, root)


def filter_companies(spark: SparkSession, root: str, risk_level: str | None = "medium",
                     minimum_score: float | None = 45, country: str | None = " India",
                     limit: int | None = 100) -> DataFrame:
    """Profiles matching a risk level, minimum score and country, in name order."""
    job = _job(spark, root)
    return S.filter_companies(job.profiles, job.scored, risk_level, minimum_score, country, limit).select(
        *PROFILE_COLUMNS
    )


def companies_in_country(spark: SparkSession, root: str, country: str = "germany") -> DataFrame:
    """Profiles of companies with at least one scored event in a country."""
    job = _job(spark, root)
    return S.companies_in_country(job.profiles, job.scored, country).select(*PROFILE_COLUMNS)


def lookup_company(spark: SparkSession, root: str, name: str = "  KESTRUNE dynamics Pvt. Ltd.") -> DataFrame:
    """One company's profile by any spelling of its name."""
    return S.lookup_company(_job(spark, root).profiles, name)


def search_events(spark: SparkSession, root: str, company: str | None = "kestrune dynamics, ltd.",
                  category: str | None = "CYBER_SECURITY", min_score: float | None = 30,
                  country: str | None = None, start_date: str | None = None,
                  end_date: str | None = None) -> DataFrame:
    """Scored events matching two or more search filters."""
    out = S.search_events(_job(spark, root).scored, company, category, min_score, country, start_date, end_date)
    return out.select("run_id", "seq", "company_name", "category", "severity", "confidence", "published_at",
                      "country", "event_risk_score")


def events_in_range(spark: SparkSession, root: str, start: str | None = "2026-06-01",
                    end: str | None = "2026-06-30") -> DataFrame:
    """Scored events published within an inclusive date range."""
    out = S.events_in_range(_job(spark, root).scored, start, end)
    return out.select("run_id", "seq", "company_name", "category", "published_at", "event_risk_score")


def limit_companies(spark: SparkSession, root: str, n: int | None = 25) -> DataFrame:
    """The first n profiles in name order."""
    return S.limit_companies(_job(spark, root).profiles, n).select(*PROFILE_COLUMNS)
