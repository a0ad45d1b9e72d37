"""Misspelt names, bursts, linked countries and backup formats against plain Python."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from riskflow.operators.exposure import country_links, event_bursts
from riskflow.plans.context import IngestJob
from riskflow.rules import RAW_FIELDS
from riskflow.sources.snapshots import schema_drift


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(counts):
    out = {}
    for name, events in counts.items():
        near = [(d, -n, other) for other, n in counts.items() if n > events for d in [edits(name, other)] if d <= 2]
        if near:
            d, n, other = min(near, key=lambda x: (x[0], x[1], x[2].encode()))
            out[name] = (events, other, -n, d)
    return out


def shown(df):
    return {r.name: (r.events, r.suggestion, r.suggestion_events, r.distance) for r in df.collect()}


def test_event_bursts(spark):
    """Bursts over the ends of a month and a year, single days, and days with too few events; all events are made up."""
    start = date(2025, 12, 28)
    offsets = {"A": [0, 1, 2, 3, 4, 5, 9, 9, 9, 12, 13], "B": [0, 0, 2, 2], "a": [0, 1, 1]}
    rows = [(c, datetime.combine(start + timedelta(d), datetime.min.time(), timezone.utc) + timedelta(hours=23 * (i % 2)), f"k{i % 2}", float(i))
            for c, days in offsets.items() for i, d in enumerate(days)]
    scored = spark.createDataFrame(rows, "company_name string, published_at timestamp, category string, event_risk_score double")
    want = []
    for company in offsets:
        days = defaultdict(list)
        for c, at, category, score in rows:
            if c == company:
                days[at.date()].append((category, score))
        for day in days:
            if day - timedelta(1) not in days:
                last, held = day, []
                while last in days:
                    held += days[last]
                    last += timedelta(1)
                if len(held) >= 3:
                    want.append((company, day, last - timedelta(1), len(held), len({c for c, _ in held}), max(s for _, s in held)))
    got = event_bursts(scored).select("company_name", "first_day", "last_day", "events", "categories", "max_score").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_country_links(spark):
    """All companies are made up."""
    places = {"A": ["UK", "uk", "France"], "B": ["UK", "France", "Peru"], "C": ["Peru", ""], "D": ["", None], "E": ["France"]}
    levels = {"A": "HIGH", "B": "LOW", "C": "HIGH", "D": "HIGH", "E": "LOW"}
    scored = spark.createDataFrame([(c, p) for c, ps in places.items() for p in ps], "company_name string, country string")
    got = country_links(scored, spark.createDataFrame(list(levels.items()), "company_name string, risk_level string")).collect()
    sets = defaultdict(set)
    for c, ps in places.items():
        for p in ps:
            if p:
                sets[p.lower()].add(c)
    want = [(a, b, len(sets[a] & sets[b]), sum(levels[c] == "HIGH" for c in sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a in sets for b in sets if a < b and sets[a] & sets[b]]
    assert sorted(map(tuple, got)) == sorted(want)


def test_schema_drift(spark, small):
    def kind(v):
        return {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}.get(type(v), "number")

    snapshots = IngestJob.from_root(spark, small).tables.snapshots
    made_up = [{"event_id": 1, "severity": None, "extra": {"country": 1}, "country": [1]}, {"event_id": "1", "severity": True, "confidence": 1.5e3}, {}]
    row = snapshots.limit(1).withColumn("snapshot_id", F.lit(-1).cast("long")).withColumn("body", F.lit("﻿" + json.dumps(made_up, indent=1)))
    snapshots = snapshots.unionByName(row.select(*snapshots.columns))
    want, first = Counter(), {}
    for r in snapshots.collect():
        try:
            records = json.loads(r.body.lstrip("﻿"))
        except ValueError:
            continue
        for record in records:
            for f in {*record, *RAW_FIELDS}:
                key = (r.saved_at.strftime("%Y-%m-01"), f, kind(record[f]) if f in record else "absent")
                want[key] += 1
                first[key] = min(first.get(key, r.saved_at), r.saved_at)
    got = {(str(r.month), r.field, r.value_type): (r.expected, r.records, r.first_saved_at) for r in schema_drift(snapshots).collect()}
    assert got == {k: (k[1] in RAW_FIELDS, n, first[k]) for k, n in want.items()}
