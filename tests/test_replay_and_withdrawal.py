"""Requests replayed against their own run's results, and runs taken back from cumulative results."""

import uuid
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from riskflow.operators import requests as Q
from riskflow.operators.dedup import deduplicate
from riskflow.operators.latest import with_latest_before
from riskflow.operators.profiles import build_profiles
from riskflow.plans.context import IngestJob
from riskflow.plans.incremental import ingest_incrementally
from riskflow.plans.replay import replay_api_requests
from riskflow.plans.runs import PerRunIngest
from riskflow.plans.withdrawal import publish_cumulative
from riskflow.session import fresh_path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_version_before(spark):
    """Ties, versions many hours back, rows before any version, and rows without a time."""
    versions = [(5, 10), (7, 10), (6, 10), (1, 90_000), (9, 3_600), (4, None)]
    times = [0, 9, 10, 11, 3_599, 3_600, 3_601, 89_999, 90_000, 500_000, None]
    versions_df = spark.createDataFrame(versions, "id long, s long").select("id", F.timestamp_seconds("s").alias("at"))
    rows_df = spark.createDataFrame(list(enumerate(times)), "n long, s long").select("n", F.timestamp_seconds("s").alias("at"))
    got = {r.n: r.found for r in with_latest_before(rows_df, versions_df, "at", "id", "found").collect()}
    ordered = sorted((s, v) for v, s in versions if s is not None)
    want = {}
    for n, t in enumerate(times):
        i = 0 if t is None else bisect_right(ordered, (t, 1 << 62))
        want[n] = ordered[i - 1][1] if i else None
    assert got == want


def test_replayed_requests_equal_each_run_alone(spark, small):
    got = {r.request_id: (r.serving_run_id, r.accepted, r.returned) for r in replay_api_requests(spark, small).collect()}
    job = IngestJob.from_root(spark, small)
    runs = sorted((r.requested_at, r.run_id) for r in job.tables.runs.collect())
    requests = job.tables.requests.collect()
    serving = {}
    for r in requests:
        i = bisect_right(runs, (r.requested_at, 1 << 62))
        serving[r.request_id] = runs[i - 1][1] if i else None
    assert {k: v[0] for k, v in got.items()} == serving
    per_run = PerRunIngest(job)
    for run_id in sorted({v for v in serving.values() if v is not None})[-2:]:
        mine = job.tables.requests.filter(F.col("request_id").isin([k for k, v in serving.items() if v == run_id]))
        profiles, scored = per_run.profiles.filter(F.col("run_id") == run_id), per_run.scored.filter(F.col("run_id") == run_id)
        want = {r.request_id: (run_id, True, int(r.found)) for r in Q.answer_company_lookups(mine, profiles).collect()}
        want |= {r.request_id: (run_id, r.valid, r.returned) for r in Q.answer_company_filters(mine, profiles, scored).collect()}
        want |= {r.request_id: (run_id, r.accepted, r.matches) for r in Q.answer_event_searches(mine, scored).collect()}
        assert want and {k: got[k] for k in want} == want


@pytest.fixture(scope="module")
def cumulative(spark, small):
    job = IngestJob.from_root(spark, small)
    state, out = fresh_path(spark, "state"), fresh_path(spark, f"cumulative-{uuid.uuid4().hex}")
    ingest_incrementally(job, state)
    return job, publish_cumulative(job, state, out), out
