"""Per-run ingests, checked against a batch ingest of each run's tables alone."""

from dataclasses import replace

from riskflow.plans import ingest, runs
from riskflow.plans.context import IngestJob
from riskflow.rules import DEFAULT_AS_OF
from riskflow.schemas import PROFILE_COLUMNS
from riskflow.sources.tables import load_tables


def test_each_run_equals_an_ingest_of_its_own_tables(spark, small):
    tables = load_tables(spark, small)
    listed = sorted(tuple(r) for r in tables.runs.select("run_id", "as_of").collect())
    summaries = {r.run_id: r.asDict() for r in runs.run_ingest_summaries(spark, small).collect()}
    profiles = runs.run_company_profiles(spark, small).collect()
    assert sorted(summaries) == [run_id for run_id, _ in listed]
    for run_id, as_of in listed[:2]:
        own = {name: getattr(tables, name).filter(f"run_id = {run_id}") for name in ("runs", "pages", "snapshots", "csv_lines")}
        alone = IngestJob(spark, replace(tables, **own), as_of=as_of or DEFAULT_AS_OF)
        want = ingest.summary(alone).first().asDict()
        assert {k: summaries[run_id][k] for k in want} == want
        assert str(summaries[run_id]["as_of_date"]) == (as_of or DEFAULT_AS_OF)
        got = sorted((r[1:] for r in profiles if r.run_id == run_id), key=repr)
        assert got == sorted((tuple(r) for r in alone.profiles.select(*PROFILE_COLUMNS).collect()), key=repr)
