"""The Spark jobs against independent DuckDB statements on the small and odd tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from riskflow.plans import fields


def norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("ingest_runs", "feed_pages", "feed_snapshots", "csv_lines", "api_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def test_event_search_filters_reach_the_scan(spark, data_dir):
    from riskflow.operators import search as S
    from riskflow.plans.context import IngestJob

    job = IngestJob.from_root(spark, os.path.join(data_dir, "sf0.001"))
    df = S.search_events(job.scored, category="CYBER_SECURITY", min_score=30)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,cybersecurity)" in plan
    assert "PythonUDF" not in plan
