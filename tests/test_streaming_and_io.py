"""Streams, the live feed source, incremental restarts and published outputs,
each checked against the batch jobs on the odd tables."""

import json
import os
import tempfile
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from riskflow.operators.dedup import deduplicate
from riskflow.operators.profiles import build_profiles
from riskflow.operators.scoring import score_events
from riskflow.plans import core, incremental, live, scans, withdrawal
from riskflow.plans.context import IngestJob
from riskflow.rules import RAW_FIELDS
from riskflow.schemas import PROFILE_COLUMNS
from riskflow.sources import collect, live_feed
from riskflow.sources.tables import load_tables
from riskflow.streaming import feed


def rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_late_pages_and_a_restart_of_the_feed_stream(spark, odd):
    """Pages with even numbers come after a restart, one run's last pages never, and one run has no pages."""
    runs, pages, snapshots = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("ingest_runs", "feed_pages", "feed_snapshots"))
    cut = pages.agg(F.min("run_id")).first()[0]
    pages = pages.filter((F.col("run_id") != cut) | (F.col("page") < 3))
    folder, out, checkpoint = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    want = collect.collect_records(replace(load_tables(spark, odd), pages=pages)).filter("origin = 'API'")
    columns = ["run_id", "seq", "origin", *RAW_FIELDS]
    for part in (pages.filter("page % 2 = 1"), pages.filter("page % 2 = 0")):
        part.coalesce(1).write.mode("append").parquet(folder)
        feed.feed_records_stream(spark, folder, pages.schema, runs, snapshots, out, checkpoint)
    open_runs = want.join(feed.released_records(spark, out, want.select(columns).schema), "run_id", "left_anti")
    assert {r[0] for r in open_runs.select("run_id").collect()} <= {cut, *(r[0] for r in runs.select("run_id").subtract(pages.select("run_id")).collect())}
    for _ in range(2):  # closing twice adds nothing
        feed.close_feed_records(spark, pages.schema, runs, snapshots, out)
    assert rows(feed.released_records(spark, out, want.select(columns).schema)) == rows(want, columns)


def test_incremental_ingest_survives_stops(spark, odd):
    job = IngestJob.from_root(spark, odd)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    incremental.ingest_incrementally(job, state, stop_after=1)
    incremental.ingest_incrementally(job, state, stop_after=2)
    final = incremental.ingest_incrementally(job, state)
    assert rows(final) == rows(core.company_profiles(spark, odd))
    rejects = spark.read.json(f"{state}/rejects")
    assert rejects.count() == core.quarantine_events(spark, odd).count()


def test_each_run_leaves_the_profiles_of_the_runs_so_far(spark, odd, monkeypatch):
    """However many runs are worked out together, also when a stop left one half published."""
    job = IngestJob.from_root(spark, odd)
    order = incremental.run_order(job)
    monkeypatch.setattr(incremental, "PARTS", 1)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish, calls = incremental.publish_batch, []

    def stopped(*args):
        calls.append(args)
        if len(calls) == 5:
            raise InterruptedError
        publish(*args)

    monkeypatch.setattr(incremental, "publish_batch", stopped)
    with pytest.raises(InterruptedError):
        incremental.ingest_incrementally(job, state)
    assert os.listdir(f"{state}/progress") and len([f for f in os.listdir(f"{state}/progress") if f.startswith("run-")]) == 1
    monkeypatch.setattr(incremental, "publish_batch", publish)
    incremental.ingest_incrementally(job, state)
    for pos, _ in order:
        so_far = deduplicate(job.valid.filter(F.col("run_id").isin([run_id for p, run_id in order if p <= pos])))
        want = build_profiles(score_events(so_far, job.as_of)).select(*PROFILE_COLUMNS)
        assert rows(incremental.profiles_after(spark, state, pos)) == rows(want)
    assert spark.read.json(f"{state}/rejects").count() == job.rejects.count()


@pytest.mark.parametrize("query", [incremental.publish_profile_changes, withdrawal.withdraw_runs])
def test_waiting_runs_are_written_together(spark, small, monkeypatch, query):
    """Three tables for each part of the runs that wait, not for each run."""
    written, write = [], incremental.write_attempt
    monkeypatch.setattr(incremental, "PARTS", 1)
    monkeypatch.setattr(incremental, "write_attempt", lambda rows, path, fmt: written.append(path) or write(rows, path, fmt))
    assert query(spark, small).count()
    assert [path.rsplit("/", 1)[1] for path in written] == ["clean", "rejects", "profile_changes"]


class FlakyTransport:
    """Made-up responses for the test: page 1 answers 503 then 200, page 2 times out twice, page 3 always fails."""

    def __init__(self):
        self.calls = []

    def fetch(self, run_id, page, attempt):
        self.calls.append((page, attempt))
        if page == 1 and attempt == 1:
            return live_feed.Response(503, 2.0, None)
        if page == 2 and attempt < 3:
            return live_feed.Response(None, None, None)
        if page == 3:
            return live_feed.Response(500, None, None)
        return live_feed.Response(200, None, {"results": [{"event_id": f"E{page}", "severity": 4}],
                                              "has_more": page < 3, "total_pages": 3})


def test_fetch_page_retries_and_waits():
    t, waits = FlakyTransport(), []
    assert live_feed.fetch_page(t, 1, 1, 3, waits.append)[0] == 2
    assert live_feed.fetch_page(t, 1, 2, 3, waits.append)[0] == 3
    attempt, body = live_feed.fetch_page(t, 1, 3, 3, waits.append)
    assert body is None and attempt == 3
    assert waits == [2.0, 0.5, 0.5, 0.5, 0.5]
    dead = list(live_feed._rows(1, 3, 3, None))
    assert dead[0][4] == "dead"
    ok = list(live_feed._rows(1, 1, 2, {"results": [{"event_id": "E1", "severity": 4}]}))
    assert ok[0][5] == "E1" and ok[0][8] == "4"


def test_live_reader_fetches_the_first_page_once(monkeypatch):
    t = FlakyTransport()
    t.healthy = lambda run_id: True
    monkeypatch.setattr(live_feed.PagedFeedReader, "_transport", lambda self: t)
    monkeypatch.setattr(live_feed.time, "sleep", lambda seconds: None)
    reader = live_feed.PagedFeedReader({"run_ids": "7"})
    got = [row[:5] for part in reader.partitions() for row in reader.read(part)]
    assert got == [(7, 1, 1, 2, "ok"), (7, 2, 1, 3, "ok"), (7, 3, None, 3, "dead")]
    assert t.calls == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (3, 2), (3, 3)]


def test_scan_with_fallback_is_the_feed_part_of_collection(spark, odd):
    got = scans.scan_with_fallback(spark, odd)
    assert rows(got) == rows(core.collect_raw_events(spark, odd).filter("origin = 'API'"), got.columns)
