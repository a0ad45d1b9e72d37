"""Results do not depend on partitioning, including with one very hot company."""

import datetime as dt
import random

from pyspark.sql import functions as F

from riskflow.operators.dedup import deduplicate, duplicate_totals
from riskflow.operators.profiles import build_profiles, top_events
from riskflow.operators.scoring import as_of_date, score_events
from riskflow.plans.context import IngestJob


def rows(df):
    return sorted(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_profiles_do_not_depend_on_partitioning(spark, odd):
    valid = IngestJob.from_root(spark, odd).valid
    as_of = as_of_date("2026-07-24")
    one = build_profiles(score_events(deduplicate(valid.coalesce(1)), as_of))
    many = build_profiles(score_events(deduplicate(valid.repartition(13, "seq")), as_of))
    assert rows(one) == rows(many)


def test_hot_company(spark):
    # Made-up records for the test: one company holds a third of all rows, with
    # many copies of the same blank-description report.
    rnd = random.Random(7)
    start = dt.datetime(2026, 7, 1)
    recs = []
    for i in range(3000):
        hot = i % 3 == 0
        company = "Hot Corp" if hot else f"Company {i % 97}"
        desc = "" if hot and i % 2 == 0 else f"report {i % 211}"
        recs.append((1 + i % 5, i, "API", f"E{i}", company, ["financial", "leadership"][i % 2],
                     1 + rnd.randrange(5), round(rnd.random(), 2), start + dt.timedelta(hours=i),
                     "", "s", desc, start + dt.timedelta(days=i % 5)))
    valid = spark.createDataFrame(recs, "run_id long, seq long, origin string, event_id string, company_name string, "
                                        "category string, severity int, confidence double, published_at timestamp, "
                                        "country string, source string, description string, "
                                        "run_requested_at timestamp").repartition(11)
    kept = deduplicate(valid)
    # every duplicate key keeps exactly its best row
    best = {}
    for r in valid.collect():
        key = (r.company_name.lower(), r.category, r.description.lower().strip())
        rank = (-r.confidence, -r.severity, -r.published_at.timestamp(), r.run_requested_at, r.run_id, r.seq)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, (r.run_id, r.seq))
    assert {(r.run_id, r.seq) for r in kept.collect()} == {v[1] for v in best.values()}
    totals = duplicate_totals(valid).first()
    assert totals.duplicate_records == 3000 - len(best)
    scored = score_events(kept, as_of_date("2026-07-24"))
    top = top_events(scored).filter(F.col("company_name") == "Hot Corp")
    assert top.count() == 10
    scores = sorted((r.event_risk_score for r in scored.filter(F.col("company_name") == "Hot Corp").collect()),
                    reverse=True)[:10]
    assert sorted((r.event_risk_score for r in top.collect()), reverse=True) == scores
