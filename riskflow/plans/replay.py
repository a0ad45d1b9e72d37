"""What the service answered when each logged request came in.

Every ingest run replaces the published results with those of its own
records.  A request is therefore answered from the run before it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import requests as Q
from riskflow.operators.latest import with_latest_before
from riskflow.plans.context import IngestJob
from riskflow.plans.runs import SCOPE, PerRunIngest
from riskflow.session import land


def replay_requests(requests: DataFrame, runs: DataFrame, profiles: DataFrame, scored: DataFrame) -> DataFrame:
    """The serving run of each request, whether it was accepted, and the rows returned.

    ``profiles`` and ``scored`` hold every run's own results, told apart by
    run_id.  An accepted request without a serving run, or one that has no
    results, returns 0 rows; other routes are not accepted.
    """
    served = with_latest_before(requests.drop("run_id"), runs.select("run_id", "requested_at"), "requested_at", "run_id", "run_id").checkpoint()
    lookups = Q.answer_company_lookups(served, profiles, SCOPE).select(
        "request_id", F.lit(True).alias("accepted"), F.col("found").cast("long").alias("returned"))
    filters = Q.answer_company_filters(served, profiles, scored, SCOPE).select("request_id", F.col("valid").alias("accepted"), "returned")
    searches = Q.answer_event_searches(served, scored, SCOPE).select("request_id", "accepted", F.col("matches").alias("returned"))
    answers = lookups.unionByName(filters).unionByName(searches)
    return served.select("request_id", F.col("run_id").alias("serving_run_id")).join(answers, "request_id", "left").select(
        "request_id", "serving_run_id", F.coalesce("accepted", F.lit(False)).alias("accepted"), "returned")


def replay_api_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every logged request replayed against the results published at that moment."""
    job = IngestJob.from_root(spark, root)
    per_run = PerRunIngest(job)
    profiles, scored = land(per_run.profiles, "run-profiles"), land(per_run.scored, "run-scored-events")
    return replay_requests(job.tables.requests, job.tables.runs, profiles, scored)
