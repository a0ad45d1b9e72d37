"""Scoring, company scores, bands, statistics and deduplication on small built rows.

The companies, scores and records below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from riskflow.operators import dedup as D
from riskflow.operators import profiles as P
from riskflow.operators.scoring import as_of_date, score_events

AS_OF = "2026-07-24"


def events(spark, rows):
    return spark.createDataFrame(
        rows, "run_id long, seq long, company_name string, category string, severity int, confidence double, "
              "published_at timestamp",
    )


def day(age):
    return dt.datetime(2026, 7, 24) - dt.timedelta(days=age)


def test_event_scores(spark):
    df = events(spark, [
        (1, 1, "A", "financial", 2, 0.37, day(7)),  # 2 x 20 x 0.37 x 1.0
        (1, 2, "A", "financial", 1, 0.61, day(8)),  # 1 x 20 x 0.61 x 0.8
        (1, 3, "A", "financial", 5, 0.07, day(30)),  # 5 x 20 x 0.07 x 0.8
        (1, 4, "A", "financial", 3, 0.33, day(31)),  # 3 x 20 x 0.33 x 0.6
    ])
    got = [r.event_risk_score for r in score_events(df, as_of_date(AS_OF)).orderBy("seq").collect()]
    assert got == [14.8, 9.76, 5.6, 11.88]


def test_recency_bands(spark):
    ages = [-1, 7, 8, 30, 31]
    df = events(spark, [(1, i, "A", "financial", 5, 1.0, day(a)) for i, a in enumerate(ages)])
    got = [r.recency_weight for r in score_events(df, as_of_date(AS_OF)).orderBy("seq").collect()]
    assert got == [1.0, 1.0, 0.8, 0.8, 0.6]


def scored_rows(spark, company_scores):
    rows = [(1, i, c, "financial", s) for i, (c, s) in enumerate(company_scores)]
    return spark.createDataFrame(rows, "run_id long, seq long, company_name string, category string, "
                                       "event_risk_score double").withColumn(
        "score_cents", F.round(F.col("event_risk_score") * 100).cast("long"))


def test_company_score_top_ten(spark):
    # Thirteen events, of which the three lowest do not count; and a company with three.
    df = scored_rows(spark, [("Quill", 71.0 + k / 4) for k in range(10)] + [("Quill", s) for s in (2.5, 13.0, 70.9)]
                     + [("Tern", s) for s in (12.2, 55.1, 8.0)])
    got = {r.company_name: (r.risk_score, r.risk_level) for r in P.company_scores(df).collect()}
    assert got == {"Quill": (72.13, "HIGH"), "Tern": (25.1, "LOW")}  # 72.125 rounds up


def test_risk_bands_and_half_cent(spark):
    df = scored_rows(spark, [("A", 39.99), ("B", 40.0), ("C", 69.99), ("D", 70.0), ("E", 39.99), ("E", 40.0)])
    got = {r.company_name: (r.risk_score, r.risk_level) for r in P.company_scores(df).collect()}
    assert got == {"A": (39.99, "LOW"), "B": (40.0, "MEDIUM"), "C": (69.99, "MEDIUM"), "D": (70.0, "HIGH"),
                   "E": (40.0, "MEDIUM")}


def test_score_statistics(spark):
    profiles = spark.createDataFrame([(f"c{i}", float(s)) for i, s in enumerate([10, 20, 40, 80])],
                                     "company_name string, risk_score double")
    row = P.score_statistics(profiles).first()
    assert (row.mean, row.median, row.std_dev, row.percentile_90) == (37.5, 30.0, 26.81, 68.0)
    assert P.score_statistics(profiles.limit(0)).count() == 0


def test_top_categories_order(spark):
    rows = [(1, i, "A", c, 10.0) for i, c in enumerate(
        ["legal_regulatory", "financial", "financial", "leadership", "cybersecurity", "leadership"])]
    df = spark.createDataFrame(rows, "run_id long, seq long, company_name string, category string, "
                                     "event_risk_score double").withColumn("score_cents", F.lit(1000).cast("long"))
    prof = P.build_profiles(df).first()
    assert prof.event_count == 6
    assert prof.top_categories == ["financial", "leadership", "cybersecurity"]


def valid_rows(spark, rows):
    return spark.createDataFrame(rows, "run_id long, seq long, origin string, event_id string, company_name string, "
                                       "category string, severity int, confidence double, published_at timestamp, "
                                       "country string, source string, description string, "
                                       "run_requested_at timestamp")


def test_deduplicate_order(spark):
    t0 = dt.datetime(2026, 7, 1)
    r1, r2 = dt.datetime(2026, 7, 2), dt.datetime(2026, 7, 3)
    rows = [
        # confidence decides
        (1, 1, "API", "E1", "Test Company", "financial", 3, 0.8, t0, "", "s", "Same text.", r1),
        (1, 2, "CSV", "E2", "Test Company", "financial", 3, 0.9, t0, "", "s", "same  TEXT", r1),
        # severity decides
        (1, 3, "API", "", "Beta", "fraud_reputation", 2, 0.5, t0, "", "s", "x", r1),
        (1, 4, "API", "", "Beta", "fraud_reputation", 4, 0.5, t0, "", "s", "X!", r1),
        # time decides
        (1, 5, "API", "", "Gamma", "leadership", 2, 0.5, t0, "", "s", "", r1),
        (1, 6, "API", "", "Gamma", "leadership", 2, 0.5, t0 + dt.timedelta(days=1), "", "s", "東京", r1),
        # full tie: the earlier run wins even with a larger run id
        (9, 1, "API", "", "Delta", "financial", 2, 0.5, t0, "", "s", "d", r1),
        (2, 1, "API", "", "Delta", "financial", 2, 0.5, t0, "", "s", "d", r2),
    ]
    df = valid_rows(spark, rows)
    kept = {(r.run_id, r.seq) for r in D.deduplicate(df).collect()}
    assert kept == {(1, 2), (1, 4), (1, 6), (9, 1)}
    totals = D.duplicate_totals(df).first()
    assert (totals.duplicate_records, totals.duplicate_groups) == (4, 4)
    decided = {r.company_key: r.decided_by for r in D.dedup_decisions(df).collect()}
    assert decided == {"test company": "confidence", "beta": "severity", "gamma": "time", "delta": "order"}
    # deduplicating the output changes nothing
    again = {(r.run_id, r.seq) for r in D.deduplicate(D.deduplicate(df)).collect()}
    assert again == kept


def test_dedup_plan_limits_groups_before_shuffle(spark):
    t0 = dt.datetime(2026, 7, 1)
    df = valid_rows(spark, [(1, 1, "API", "", "A", "financial", 2, 0.5, t0, "", "s", "d", t0)])
    plan = D.deduplicate(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_merge_name_case(spark):
    df = scored_rows(spark, [("ACME", 80.0), ("Acme", 20.0), ("Beta", 50.0)])
    merged = P.merge_name_case(df)
    got = {r.company_name: (r.risk_score, r.event_count) for r in P.build_profiles(merged).collect()}
    assert got == {"ACME": (50.0, 2), "Beta": (50.0, 1)}


def test_top_ten_is_limited_before_the_shuffle(spark):
    df = scored_rows(spark, [("Acme", 10.0)])
    plan = P.top_events(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
