"""The query routes as DataFrame filters over profiles and scored events.

Arguments are raw text, as a caller sends them.  Company names are matched on
their lower-cased standard form, categories on their canonical name and, for
event searches, countries on their canonical name ignoring case.  The company
filter's country argument is only trimmed and lower-cased.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions import canonical_category, canonical_country, parse_bound, standardize_company
from riskflow.schemas import PROFILE_COLUMNS

DEFAULT_LIMIT = 100


def name_key(c):
    """Lookup key of a company name: its standard form, lower-cased."""
    return F.lower(standardize_company(c))


def company_country_index(scored: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """company_name, countries (distinct lower-cased, sorted) and events with a country.

    ``scope`` names extra columns that separate independent ingests.

    The distinct set per company is bounded by the number of countries, so
    the partial aggregation stays small even for a very large company.
    """
    with_country = scored.filter(F.col("country") != "")
    return with_country.groupBy(*scope, "company_name").agg(
        F.array_sort(F.collect_set(F.lower("country"))).alias("countries"),
        F.count(F.lit(1)).cast("long").alias("events"),
    )


def companies_in_country(profiles: DataFrame, scored: DataFrame, country: str) -> DataFrame:
    """Profiles of companies with a scored event in ``country`` (trimmed, lower-cased)."""
    target = country.strip().lower()
    hits = scored.filter(F.lower("country") == F.lit(target)).select("company_name")
    return profiles.join(hits, "company_name", "left_semi")


def filter_companies(profiles: DataFrame, scored: DataFrame, risk_level: str | None = None,
                     minimum_score: float | None = None, country: str | None = None,
                     limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """The company filter route: level (any case), minimum score, country, ordered limit."""
    out = profiles
    if risk_level:
        out = out.filter(F.upper("risk_level") == F.lit(risk_level.upper()))
    if minimum_score is not None:
        out = out.filter(F.col("risk_score") >= F.lit(float(minimum_score)))
    if country:
        out = companies_in_country(out, scored, country)
    return limit_companies(out, limit)


def limit_companies(profiles: DataFrame, n: int | None = DEFAULT_LIMIT) -> DataFrame:
    """The first n profiles in name order; zero, negative or None keeps all."""
    ordered = profiles.orderBy(F.col("company_name").asc())
    return ordered.limit(n) if n is not None and n > 0 else ordered


def lookup_company(profiles: DataFrame, name: str) -> DataFrame:
    """The profile whose name has the same key as ``name`` (least name on ties)."""
    matches = profiles.filter(name_key(F.col("company_name")) == name_key(F.lit(name)))
    return matches.orderBy("company_name").limit(1).select(
        F.col("company_name").alias("name"), *PROFILE_COLUMNS[1:]
    )


def count_filters(company, category, min_score, country, start, end) -> int:
    """Number of given event-search filters; the date range counts once."""
    return sum(x is not None for x in (company, category, min_score, country)) + int(
        start is not None or end is not None
    )


def events_in_range(scored: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Scored events published within [start, end]; a date-only end covers its day.

    A bound that is no date or time raises ``ValueError``.
    """
    out = scored
    bounds = [F.lit(None) if not b else parse_bound(F.lit(b), end=False) for b in (start, end)]
    if start or end:
        read = scored.sparkSession.range(1).select(*bounds).first()
        for text, value in zip((start, end), read):
            if text and value is None:
                raise ValueError(f"not a date or time: {text!r}")
    if start:
        out = out.filter(F.col("published_at") >= parse_bound(F.lit(start), end=False))
    if end:
        out = out.filter(F.col("published_at") <= parse_bound(F.lit(end), end=True))
    return out


def search_events(scored: DataFrame, company: str | None = None, category: str | None = None,
                  min_score: float | None = None, country: str | None = None,
                  start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """The event search route: two or more filters, ANDed; '' counts but is not applied."""
    if count_filters(company, category, min_score, country, start_date, end_date) < 2:
        raise ValueError("at least two of company, category, min_score, country and date range are required")
    out = scored
    if company:
        out = out.filter(name_key(F.col("company_name")) == name_key(F.lit(company)))
    if category:
        out = out.filter(F.col("category") == canonical_category(F.lit(category)))
    if min_score is not None:
        out = out.filter(F.col("event_risk_score") >= F.lit(float(min_score)))
    if country:
        out = out.filter(F.lower("country") == F.lower(canonical_country(F.lit(country))))
    return events_in_range(out, start_date or None, end_date or None)
