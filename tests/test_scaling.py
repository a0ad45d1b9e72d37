"""Jobs over much data share their work among tasks and do each step once."""

import re
import uuid

import pytest

from riskflow.plans import incremental, runs
from riskflow.plans.context import IngestJob
from riskflow.sources.collect import collect_records
from riskflow.sources.feed import first_usable_pages
from riskflow.sources.snapshots import latest_snapshots
from riskflow.sources.tables import load_tables
from riskflow.streaming.common import MICRO_BATCHES, land_as_arrivals


def test_arrivals_fill_the_tasks_of_a_micro_batch(spark):
    folder = land_as_arrivals(spark.range(400_000), "numbers", uuid.uuid4().hex, ["id"])
    assert len(spark.read.parquet(folder).inputFiles()) >= 2 * MICRO_BATCHES


@pytest.mark.parametrize("rows", [lambda t: latest_snapshots(t.snapshots), lambda t: first_usable_pages(t.pages)])
def test_large_rows_are_dealt_out_before_they_are_sorted(spark, small, rows):
    plan = rows(load_tables(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and plan.rfind("Sort") < plan.rfind("Exchange") and plan.rfind("WindowGroupLimit") < plan.rfind("Exchange")


def test_records_are_numbered_where_they_are_read(spark, small):
    """Joins with a row per page or file leave the records in place, whatever Spark thinks of the tables' sizes; bodies are parsed once."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = collect_records(load_tables(spark, small))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not re.search(r"SortMergeJoin \[run_id#\d+L?(, (page|file_name)#\d+L?)?\]", plan)
    assert "from_json" not in plan


def test_few_runs_are_one_part(spark, small, monkeypatch):
    parts, work_out = [], incremental._ingest_runs
    monkeypatch.setattr(incremental, "_ingest_runs", lambda job, state, runs: parts.append(len(runs)) or work_out(job, state, runs))
    assert incremental.publish_profile_changes(spark, small).count()
    assert parts == [load_tables(spark, small).runs.count()] and parts[0] > 1


def test_only_backups_of_runs_without_a_feed_are_parsed(spark, small, monkeypatch):
    parsed, parse = [], runs.parse_bodies
    monkeypatch.setattr(runs, "parse_bodies", lambda bodies: parsed.extend(r.run_id for r in bodies.select("run_id").collect()) or parse(bodies))
    used = {r.run_id: r.source_used for r in runs.PerRunIngest(IngestJob.from_root(spark, small)).source_used().collect()}
    assert "feed" in used.values() and not [run_id for run_id in parsed if used[run_id] == "feed"]


def test_page_choice_moves_no_records_that_nobody_needs(spark, small):
    plan = first_usable_pages(load_tables(spark, small).pages).select("run_id", "page", "n_records")._jdf.queryExecution().optimizedPlan().toString()
    assert "results" not in plan[: plan.index("RepartitionByExpression")]
