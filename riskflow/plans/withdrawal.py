"""Taking back the records of faulty runs from the cumulative results.

Deduplication keeps one record per key, so a withdrawn run may have displaced
a record that should now stand in its place.  The validated records of all
runs are still stored; for the keys whose kept record leaves, the best one of
the other runs moves up.  All else is carried over from the published version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import dedup as D
from riskflow.operators.profiles import build_profiles
from riskflow.operators.scoring import score_events
from riskflow.plans.context import IngestJob
from riskflow.plans.incremental import ingest_incrementally, profiles_after
from riskflow.plans.runs import PerRunIngest
from riskflow.schemas import CLEAN_COLUMNS, PROFILE_COLUMNS, RAW_COLUMNS, RAW_RECORD
from riskflow.session import fresh_path, land, work_dir
from riskflow.sources import published
from riskflow.streaming.common import read_batches
from riskflow.streaming.records import current_kept

_WITHDRAWN = "run_id long"
_REJECTS = f"run_id long, seq long, origin string, {', '.join(f'{f} string' for f in RAW_RECORD.names)}, rejection_reason string"


def publish_cumulative(job: IngestJob, state_root: str, out_root: str) -> str:
    """Write the results of an incremental ingest as a published version; no run is withdrawn yet."""
    spark = job.spark
    version = published.new_version_path(out_root)
    current_kept(spark, f"{state_root}/clean", job.valid.schema).select(*CLEAN_COLUMNS).write.parquet(f"{version}/clean_events")
    published.write_rejects(read_batches(spark, f"{state_root}/rejects", _REJECTS, fmt="json").drop("batch"), version)
    published.write_profiles(profiles_after(spark, state_root), version)
    spark.createDataFrame([], _WITHDRAWN).write.parquet(f"{version}/withdrawn_runs")
    published.point_current(spark, out_root, version)
    return version


def withdraw(job: IngestJob, version: str, runs: DataFrame, out_root: str) -> str:
    """Publish a new version without the records of ``runs`` (a column ``run_id``) and return its folder.

    Profiles are computed anew only for companies that lose or gain an event.
    Runs that were withdrawn before stay so, and withdrawing them again or
    withdrawing no run changes nothing.
    """
    spark = job.spark
    gone = land(runs.select(F.col("run_id").cast("long")).union(spark.read.schema(_WITHDRAWN).parquet(f"{version}/withdrawn_runs")).distinct(), "withdrawn-runs")
    clean = D.with_duplicate_key(published.read_clean_events(spark, version))
    displaced = land(clean.join(gone, "run_id", "left_semi").select(*D.KEY, "company_name"), "displaced-events")
    others = D.with_duplicate_key(job.valid.join(gone, "run_id", "left_anti")).join(displaced, list(D.KEY), "left_semi")
    moved_up = land(D.deduplicate(others).select(*CLEAN_COLUMNS), "events-moved-up")

    new = published.new_version_path(out_root)
    clean.join(gone, "run_id", "left_anti").select(*CLEAN_COLUMNS).unionByName(moved_up).write.parquet(f"{new}/clean_events")
    rejects = spark.read.schema(_REJECTS).json(f"{version}/rejected_events")
    published.write_rejects(rejects.join(gone, "run_id", "left_anti").select(*RAW_COLUMNS, "rejection_reason"), new)
    touched = displaced.select("company_name").union(moved_up.select("company_name")).distinct()
    events = published.read_clean_events(spark, new).join(touched, "company_name", "left_semi")
    profiles = build_profiles(score_events(events, job.as_of, job.rules.scoring), job.rules.scoring).select(*PROFILE_COLUMNS)
    published.write_profiles(published.reload_profiles(spark, version).join(touched, "company_name", "left_anti").select(*PROFILE_COLUMNS).unionByName(profiles), new)
    gone.write.parquet(f"{new}/withdrawn_runs")
    published.point_current(spark, out_root, new)
    return new


def withdraw_runs(spark: SparkSession, root: str) -> DataFrame:
    """Company profiles after all runs that did not get their feed are withdrawn from the cumulative results."""
    job = IngestJob.from_root(spark, root)
    state_root = f"{work_dir(spark)}/riskflow/incremental/{job.fingerprint}-{uuid.uuid4().hex[:8]}"
    ingest_incrementally(job, state_root)
    out_root = fresh_path(spark, "cumulative")
    version = publish_cumulative(job, state_root, out_root)
    faulty = PerRunIngest(job).source_used().filter("source_used != 'feed'")
    return published.reload_profiles(spark, withdraw(job, version, faulty, out_root))
