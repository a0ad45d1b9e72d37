"""Reworded events, backups, rolling quantiles, later events and profile changes against plain Python."""

import math
import uuid
from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from riskflow.functions import utc_date
from riskflow.operators.sketches import daily_sketches, rolling_quantiles
from riskflow.plans.context import IngestJob
from riskflow.plans.history import level_hits, weekly_profiles
from riskflow.plans.incremental import ingest_incrementally, published_changes
from riskflow.rules import RAW_FIELDS
from riskflow.schemas import PROFILE_COLUMNS
from riskflow.session import fresh_path
from riskflow.sources.backups import compare_records


def cosines(texts):
    """Cosine of the word weights of any two texts."""
    counts = [Counter(t.split()) for t in texts]
    spread = Counter(w for c in counts for w in c)
    weights = [{w: n * math.log(len(texts) / spread[w]) for w, n in c.items()} for c in counts]
    norms = [math.sqrt(sum(x * x for x in w.values())) for w in weights]

    def cosine(i, j):
        if not norms[i] or not norms[j]:
            return 0.0
        return sum(x * weights[j].get(w, 0.0) for w, x in weights[i].items()) / norms[i] / norms[j]

    return cosine


def merged_one_by_one(events, threshold=0.8):
    """``events`` are (scope, text), best first: the place of the event that stands for each."""
    cosine, kept, stands = cosines([t for _, t in events]), defaultdict(list), []
    for i, (scope, _) in enumerate(events):
        stands.append(next((k for k in kept[scope] if cosine(k, i) >= threshold), i))
        if stands[i] == i:
            kept[scope].append(i)
    return stands


def test_records_of_feed_and_backup(spark):
    """Copies match one to one, numbers by value, null only null."""
    def record(**values):
        return (1, *[values.get(f) for f in RAW_FIELDS])

    schema = "run_id long, " + ", ".join(f"{f} string" for f in RAW_FIELDS)
    feed = [record(severity="3", confidence="0.850")] * 3 + [record(severity="high"), record(country=""), record(severity="-0")]
    backup = [record(severity="3.0", confidence="0.85")] * 2 + [record(severity="High"), record(), record(severity="0")]
    got = compare_records(spark.createDataFrame(feed, schema), spark.createDataFrame(backup, schema)).collect()
    assert sorted((r.severity or "", r.in_feed, r.in_backup) for r in got) == [("", 0, 1), ("", 1, 0), ("-0", 1, 1), ("3", 3, 2), ("High", 0, 1), ("high", 1, 0)]


def test_rolling_quantiles(spark):
    """Small spans are exact; of large ones the rank is within one percent."""
    start, values = date(2026, 1, 1), defaultdict(list)
    for k in range(40_000):
        values[start + timedelta(days=(k * k) % 7 * 9 + (k % 3 == 0))].append((k * 7919 % 10_007) / 100)
    values[start + timedelta(days=200)] = [5.0, 1.0, 1.0, 9.0]
    table = spark.createDataFrame([(d, v) for d, vs in values.items() for v in vs] + [(None, 1.0), (start, None)], "day date, value double")
    got = rolling_quantiles(daily_sketches(table, "day", "value"), 30, {"q50": 0.5, "q90": 0.9}).collect()
    assert {r.day for r in got} == set(values)
    for r in got:
        span = sorted(v for d, vs in values.items() if 0 <= (r.day - d).days < 30 for v in vs)
        assert r.n == len(span)
        for q, found in ((0.5, r.q50), (0.9, r.q90)):
            rank, off = math.ceil(q * len(span)), len(span) // 100
            assert span[max(0, rank - off - 1)] <= found <= span[min(len(span), rank + off) - 1]


def test_events_after_a_risk_level(spark, small):
    job = IngestJob.from_root(spark, small)
    levels = weekly_profiles(job, "2026-05-18", "2026-06-22")
    severe = defaultdict(set)
    for r in job.kept.filter("severity >= 4").select(F.lower("company_name").alias("name"), utc_date(F.col("published_at")).alias("day")).collect():
        severe[r.name].add(r.day)
    want = defaultdict(lambda: [0, 0])
    for r in levels.collect():
        found = want[r.as_of_date, r.risk_level]
        found[0] += 1
        found[1] += any(0 <= (day - r.as_of_date).days <= 27 for day in severe[r.company_name.lower()])
    got = {(r.as_of_date, r.risk_level): [r.companies, r.hit_companies] for r in level_hits(levels, job.kept).collect()}
    assert got == dict(want) and any(hits for _, hits in got.values())


def test_profile_changes_lead_to_the_profiles(spark, small):
    """Applied in order of the runs, also after a stop, the changes give the profiles of all runs."""
    job = IngestJob.from_root(spark, small)
    state = fresh_path(spark, f"changes-{uuid.uuid4().hex}")
    ingest_incrementally(job, state, stop_after=2)
    ingest_incrementally(job, state)
    order = {r.run_id: i for i, r in enumerate(job.tables.runs.orderBy("requested_at", "run_id").collect())}
    profiles = {}
    for r in sorted(published_changes(spark, state).collect(), key=lambda r: order[r.run_id]):
        new = tuple(r[c] for c in PROFILE_COLUMNS)
        assert (r.change == "added") == (r.company_name not in profiles) and profiles.get(r.company_name) != new
        if r.change == "removed":
            del profiles[r.company_name]
        else:
            profiles[r.company_name] = new
    want = {r.company_name: tuple(r) for r in job.profiles.select(*PROFILE_COLUMNS).collect()}
    assert profiles == want
