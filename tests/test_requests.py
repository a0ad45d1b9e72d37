"""Batch answers to logged requests against a per-request brute force on the odd tables."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from riskflow.operators import requests as Q
from riskflow.plans.context import IngestJob

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")


@pytest.fixture(scope="module")
def world(spark, odd):
    job = IngestJob.from_root(spark, odd)
    from riskflow import functions as RF
    from pyspark.sql import functions as F

    reqs = job.tables.requests
    # Lookup keys for every argument, computed with the same column rules.
    keyed = reqs.select(
        "*",
        F.lower(RF.standardize_company(F.col("name"))).alias("name_k"),
        F.lower(RF.standardize_company(F.col("company"))).alias("company_k"),
        RF.canonical_category(F.col("category")).alias("cat_k"),
        F.lower(RF.canonical_country(F.col("country"))).alias("country_k"),
    ).collect()
    profiles = job.profiles.withColumn("k", F.lower(RF.standardize_company(F.col("company_name")))).collect()
    scored = job.scored.withColumn("k", F.lower(RF.standardize_company(F.col("company_name")))).collect()
    return job, keyed, profiles, scored


def test_company_lookups(world):
    job, reqs, profiles, _ = world
    got = {r.request_id: tuple(r)[1:] for r in Q.answer_company_lookups(job.tables.requests, job.profiles).collect()}
    for r in reqs:
        if r.route != "/companies/{name}":
            continue
        hits = sorted((p for p in profiles if r.name and p.k == r.name_k), key=lambda p: p.company_name)
        want = (True, hits[0].company_name, hits[0].risk_score, hits[0].risk_level) if hits else (False, None, None, None)
        assert got[r.request_id] == want


def test_company_filters(world):
    job, reqs, profiles, scored = world
    countries = {}
    for e in scored:
        if e.country:
            countries.setdefault(e.company_name, set()).add(e.country.lower())
    got = {r.request_id: (r.valid, r.returned)
           for r in Q.answer_company_filters(job.tables.requests, job.profiles, job.scored).collect()}
    for r in reqs:
        if r.route != "/companies":
            continue
        valid = (r.minimum_score is None or bool(DECIMAL.match(r.minimum_score.strip()))) and (
            r.row_limit is None or bool(INTEGER.match(r.row_limit.strip())))
        if not valid:
            assert got[r.request_id] == (False, None)
            continue
        rows = profiles
        if r.risk_level:
            rows = [p for p in rows if p.risk_level.upper() == r.risk_level.upper()]
        if r.minimum_score is not None:
            m = Decimal(r.minimum_score.strip())
            rows = [p for p in rows if Decimal(str(p.risk_score)) >= m]
        if r.country:
            target = r.country.strip().lower()
            rows = [p for p in rows if target in countries.get(p.company_name, set())]
        limit = 100 if r.row_limit is None else int(r.row_limit)
        n = min(len(rows), limit) if limit > 0 else len(rows)
        assert got[r.request_id] == (True, n), r


def _bound(text, end):
    text = text.strip()
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        d = dt.datetime.fromisoformat(text)
        return d + dt.timedelta(days=1) - dt.timedelta(microseconds=1) if end else d
    moment = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if moment.tzinfo is not None:
        moment = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return moment


def test_event_searches(world):
    job, reqs, _, scored = world
    got = {r.request_id: tuple(r)[1:] for r in Q.answer_event_searches(job.tables.requests, job.scored).collect()}
    for r in reqs:
        if r.route != "/events":
            continue
        filters = sum(x is not None for x in (r.company, r.category, r.min_score, r.country)) + int(
            r.start_date is not None or r.end_date is not None)
        ok = filters >= 2 and (r.min_score is None or bool(DECIMAL.match(r.min_score.strip())))
        bounds = []
        for text, end in ((r.start_date, False), (r.end_date, True)):
            if text:
                try:
                    bounds.append(_bound(text, end))
                except ValueError:
                    ok = False
            else:
                bounds.append(None)
        if not ok:
            assert got[r.request_id] == (filters, False, None)
            continue
        rows = scored
        if r.company:
            rows = [e for e in rows if e.k == r.company_k]
        if r.category:
            rows = [e for e in rows if r.cat_k is not None and e.category == r.cat_k]
        if r.min_score is not None:
            m = Decimal(r.min_score.strip())
            rows = [e for e in rows if Decimal(str(e.event_risk_score)) >= m]
        if r.country:
            rows = [e for e in rows if e.country.lower() == r.country_k]
        if bounds[0] is not None:
            rows = [e for e in rows if e.published_at >= bounds[0]]
        if bounds[1] is not None:
            rows = [e for e in rows if e.published_at <= bounds[1]]
        assert got[r.request_id] == (filters, True, len(rows)), r


def test_event_searches_with_times_of_day(spark):
    from pyspark.sql import functions as F

    # Made-up scored events and requests for the test: bounds inside days,
    # on day edges and across several days.
    t = dt.datetime
    events = spark.createDataFrame([
        ("Acme", "financial", "Germany", t(2026, 6, 1, 0, 0, 0), 50.0),
        ("Acme", "financial", "Germany", t(2026, 6, 1, 12, 0, 0), 60.0),
        ("Acme", "financial", "Germany", t(2026, 6, 2, 8, 30, 0), 70.0),
        ("Acme", "leadership", "", t(2026, 6, 3, 23, 59, 59), 80.0),
        ("Beta", "financial", "Germany", t(2026, 6, 2, 9, 0, 0), 30.0),
        ("Beta", "financial", "Germany", t(2026, 6, 5, 0, 0, 0), 90.0),
    ], "company_name string, category string, country string, published_at timestamp, event_risk_score double")
    events = events.withColumn("score_cents", F.round(F.col("event_risk_score") * 100).cast("long"))
    reqs = spark.createDataFrame([
        (1, "Acme", None, "55", None, "2026-06-01T06:00:00", "2026-06-02T08:30:00"),
        (2, None, "financial", "0", None, "2026-06-01T12:00:00", "2026-06-01T12:00:00"),
        (3, None, None, "40", "germany", "2026-06-01", "2026-06-02"),
        (4, None, "leadership", None, None, "2026-06-03T23:59:59Z", None),
        (5, "beta", "finance", "30", None, None, "2026-06-04T23:00:00+02:00"),
        (6, "acme", "cyber", None, None, "2026-06-01", None),
    ], "request_id long, company string, category string, min_score string, country string, "
       "start_date string, end_date string").select(
        "request_id", F.lit("/events").alias("route"), "company", "category", "min_score", "country",
        "start_date", "end_date")
    got = {r.request_id: r.matches for r in Q.answer_event_searches(reqs, events).collect()}
    assert got == {1: 2, 2: 1, 3: 3, 4: 1, 5: 1, 6: 0}


def test_huge_thresholds_match_nothing(spark):
    df = spark.createDataFrame([("1e30",), ("-1e30",), ("39.991",), ("100",), ("0",)], "v string")
    from pyspark.sql import functions as F

    assert [r[0] for r in df.select(Q._threshold_cents(F.col("v"))).collect()] == [10_001, 0, 4000, 10_000, 0]


def test_filter_thresholds_are_those_that_occur(spark):
    profiles = spark.createDataFrame([("Aba", "HIGH", 91.5), ("Bel", "LOW", 12.0)], "company_name string, risk_level string, risk_score double")
    scored = spark.createDataFrame([("Aba", "France"), ("Bel", "Peru")], "company_name string, country string")
    asked = spark.createDataFrame([(None, None, 5000), (None, "peru", 1200), ("HIGH", None, 9151)], "level_key string, country_key string, t int")
    counts = Q._profile_threshold_counts(profiles, scored, asked, ()).collect()
    assert len(counts) <= 12
    found = {(r.level_key, r.country_key, r.t): r.at_least for r in counts}
    assert [found[tuple(r)] for r in asked.collect()] == [1, 1, 0]
