"""Reports with no SQL statement, checked against brute-force versions on the small tables."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from riskflow.operators import dedup as D
from riskflow.operators import sketches
from riskflow.operators.dedup import deduplicate
from riskflow.operators.graph import connected_components
from riskflow.operators.profiles import build_profiles
from riskflow.operators.scoring import score_events
from riskflow.plans import approximate, graphs, history
from riskflow.plans.context import IngestJob


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_chain(spark):
    # a long chain 0-1-2-...-40 through groups, plus an isolated pair
    links = [(i, f"g{i}") for i in range(41)] + [(i + 1, f"g{i}") for i in range(40)] + [(100, "x"), (101, "x")]
    df = spark.createDataFrame(links, "node long, group string")
    got = {r.node: r.root for r in connected_components(df).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_incident_clusters_match_union_find(spark, odd):
    rows = D.with_duplicate_key(IngestJob.from_root(spark, odd).valid).collect()
    nodes = [(r.run_id, r.seq) for r in rows]
    first, pairs = {}, []
    for r in rows:
        groups = [("key", r.company_key, r.category, r.desc_key)] + ([("id", r.event_id)] if r.event_id else [])
        for g in groups:
            if g in first:
                pairs.append((first[g], (r.run_id, r.seq)))
            else:
                first[g] = (r.run_id, r.seq)
    roots = union_find(pairs, nodes)
    size = Counter(roots.values())
    want = {(n[0], n[1], r[0], r[1], size[r]) for n, r in roots.items()}
    got = {tuple(r) for r in graphs.incident_clusters(spark, odd).collect()}
    assert got == want


def test_weekly_snapshots_match_per_date_recomputation(spark, small):
    job = IngestJob.from_root(spark, small)
    fast = {(r.as_of_date, r.company_name): (r.risk_score, r.risk_level, r.event_count)
            for r in history.weekly_profiles(job).collect()}
    slow = {}
    d = dt.date(2026, 1, 5)
    while d <= dt.date(2026, 7, 20):
        v = job.valid.filter(F.col("run_requested_at") < F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp"))
        for r in build_profiles(score_events(deduplicate(v), F.lit(d.isoformat()).cast("date"))).collect():
            slow[(d, r.company_name)] = (r.risk_score, r.risk_level, r.event_count)
        d += dt.timedelta(days=7)
    assert fast == slow


def test_heavy_hitters_bounds(spark):
    # one item holds a third of the rows; the rest are spread thin
    items = ["hot"] * 3000 + ["warm"] * 100 + [f"c{i}" for i in range(5900)]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(7)
    got = {r.item: (r.estimate, r.total) for r in sketches.heavy_hitters(df, "item", 0.01).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"][0] - 3000) <= 9 and abs(got["warm"][0] - 100) <= 9 and got["hot"][1] == 9000


def test_approx_queries_within_bounds(spark, odd):
    scored = IngestJob.from_root(spark, odd).scored
    exact = {r.country: r.c for r in scored.groupBy("country").agg(F.count_distinct("company_name").alias("c")).collect()}
    est = {r.country: r.companies_estimate for r in approximate.approx_companies_per_country(spark, odd).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
    scores = sorted(r.event_risk_score for r in scored.collect())
    n = len(scores)
    for r in approximate.approx_score_quantiles(spark, odd).collect():
        assert sum(s <= r.value for s in scores) >= (r.q - 0.01) * n
        assert sum(s < r.value for s in scores) <= (r.q + 0.01) * n
    counts = Counter(r.company_name for r in scored.select("company_name").collect())
    heavy = {r.company_name: r.events_estimate for r in approximate.approx_heavy_companies(spark, odd).collect()}
    assert {c for c, m in counts.items() if m >= 0.01 * n} <= set(heavy)
    assert all(counts[c] >= 0.005 * n and abs(heavy[c] - counts[c]) <= 0.001 * n for c in heavy)
