"""Record outcomes, served pages, rescoring, outlook and drift, against plain recomputation."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskflow.operators.profiles import build_profiles
from riskflow.operators.scoring import score_events
from riskflow.plans import core, history, ingest, outlook, reports, requests
from riskflow.plans.context import IngestJob
from riskflow.session import fresh_path


def test_every_record_has_one_outcome(spark, odd):
    job = IngestJob.from_root(spark, odd)
    rows = reports.record_outcomes(spark, odd).collect()
    outcome = {(r.run_id, r.seq): r for r in rows}
    assert len(outcome) == len(rows) == job.raw.count()
    kept = {(r.run_id, r.seq): (r.company_name.lower(), r.category) for r in job.kept.collect()}
    assert {k for k, r in outcome.items() if r.outcome == "kept"} == set(kept)
    assert {k: r.rejection_reason for k, r in outcome.items() if r.outcome == "rejected"} == {
        (r.run_id, r.seq): r.rejection_reason for r in job.rejects.collect()}
    for r in job.valid.collect():
        found = outcome[r.run_id, r.seq]
        assert kept[found.kept_run_id, found.kept_seq] == (r.company_name.lower(), r.category)
        assert (found.outcome == "kept") == ((r.run_id, r.seq) == (found.kept_run_id, found.kept_seq))


def test_pages_hold_every_event_in_order(spark, small):
    events = sorted(IngestJob.from_root(spark, small).scored.collect(), key=lambda r: (-r.published_at.timestamp(), r.run_id, r.seq))
    rows = sorted(ingest.publish_event_pages(spark, small).collect(), key=lambda r: (r.page, r.position))
    assert [(r.run_id, r.seq, r.company_name, r.published_at, r.event_risk_score) for r in rows] == [
        (r.run_id, r.seq, r.company_name, r.published_at, r.event_risk_score) for r in events]
    last = -(-len(events) // 50)
    assert [(r.page, r.position) for r in rows] == [(k // 50 + 1, k % 50 + 1) for k in range(len(events))]
    assert {(r.total, r.total_pages) for r in rows} == {(len(events), last)}
    assert all(r.has_more == (r.page < last) for r in rows)


def test_rescoring_stored_events(spark, small):
    job = IngestJob.from_root(spark, small)
    version = ingest.publish(job, fresh_path(spark, "published"))
    same = {tuple(map(str, r)) for r in ingest.rescore(spark, version, "2026-07-24").collect()}
    assert same == {tuple(map(str, r)) for r in core.company_profiles(spark, small).collect()}
    later = {r.company_name: r.risk_score for r in ingest.rescore(spark, version, "2026-07-31").collect()}
    want = build_profiles(score_events(job.kept, F.lit("2026-07-31").cast("date")))
    assert later == {r.company_name: r.risk_score for r in want.collect()}
    with pytest.raises(AnalysisException):
        ingest.rescore(spark, fresh_path(spark, "published"), "2026-07-31")


def test_outlook_matches_day_by_day_scores(spark, small):
    scored = IngestJob.from_root(spark, small).scored
    days = spark.range(0, 60).select(F.date_add(F.lit("2026-07-24").cast("date"), F.col("id").cast("int")).alias("as_of_date"))
    daily = build_profiles(score_events(scored.join(days), F.col("as_of_date")), scope=["as_of_date"]).collect()
    history_of = defaultdict(list)
    for r in sorted(daily, key=lambda r: r.as_of_date):
        history_of[r.company_name].append(r)
    rows = outlook.risk_level_outlook(spark, small).collect()
    assert len(rows) == len(history_of)
    for r in rows:
        own = history_of[r.company_name]
        change = next(((x.as_of_date, x.risk_level) for x in own if x.risk_level != own[0].risk_level), (None, None))
        assert (r.risk_score, r.risk_level, r.change_date, r.next_level, r.settled_score) == (
            own[0].risk_score, own[0].risk_level, *change, own[-1].risk_score)


def test_category_drift(spark, small):
    kept = history.kept_as_of_dates(IngestJob.from_root(spark, small).valid).select("as_of_date", "company_name", "category").collect()
    counts = defaultdict(Counter)
    for r in kept:
        counts[r.as_of_date, r.company_name][r.category] += 1
    top = {k: min(c.items(), key=lambda x: (-x[1], x[0])) for k, c in counts.items()}
    want = {(day, name, top[before][0], *own) for (day, name), own in top.items()
            if (before := (day - dt.timedelta(days=7), name)) in top and top[before][0] != own[0]}
    assert {tuple(r) for r in history.company_category_drift(spark, small).collect()} == want


def test_event_searches_by_day(spark, odd):
    when = {r.request_id: r.day for r in IngestJob.from_root(spark, odd).tables.requests.select(
        "request_id", F.to_date("requested_at").alias("day")).collect()}
    answers = defaultdict(list)
    for r in requests.answer_event_searches(spark, odd).collect():
        answers[when[r.request_id]].append(r.matches if r.accepted else None)
    got = {r.day: (r.accepted, r.refused, r.mean_matches) for r in requests.answer_event_searches_by_day(spark, odd).collect()}
    assert set(got) == set(answers)
    for day, found in answers.items():
        taken = [m for m in found if m is not None]
        assert got[day] == (len(taken), len(found) - len(taken), pytest.approx(sum(taken) / len(taken)) if taken else None)
