"""Incremental ingest: runs processed one after another into cumulative
results that survive a stop and a restart.

State lives in a folder:
  progress/run-<n>-<run_id>   marker written when run n is complete
  clean/batch=<n>             the kept rows that run n added or replaced
  rejects/batch=<n>           run n's quarantined records
  profile_changes/batch=<n>   the profiles that run n added, changed or removed

The clean table after a run is the latest row per duplicate key up to its
batch, and the profiles are the latest ones per company.  A run's rows
replace a kept row only when they rank higher.

Runs that wait are worked out together, a few times per call, so that the
clean table is not read again for each of them.  What each run changes is
still written to its own batches and completed in the order of the runs.  It
depends on no later run, so a restart after any stop resumes at the first run
without a marker, leaves the batches that are there, and counts no record twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.operators import dedup as D
from riskflow.operators.run_states import FIGURES, profile_changes, standing_records
from riskflow.operators.scoring import score_events
from riskflow.plans.context import IngestJob
from riskflow.schemas import PROFILE, PROFILE_COLUMNS, RAW_COLUMNS
from riskflow.session import land, work_dir
from riskflow.streaming.common import publish_batch, read_batches, write_attempt
from riskflow.streaming.records import current_kept

#: In how many parts at most the runs that wait are worked out; a stop loses at most one part's work.
PARTS = 4
#: Runs that are worked out together before there is another part: each part reads the kept records again.
PART_RUNS = 500
_CHANGES = "run_id long, company_name string, change string, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in PROFILE.fields if f.name != "company_name")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def run_order(job: IngestJob) -> list[tuple[int, int]]:
    """(position, run_id) of every run, by request time then run id.

    This is one small row per run, the schedule of the ingest, not its data.
    """
    rows = job.tables.runs.select("run_id", "requested_at").orderBy("requested_at", "run_id").collect()
    return [(i, r.run_id) for i, r in enumerate(rows)]


def profiles_after(spark: SparkSession, state_root: str, upto: int | None = None) -> DataFrame:
    """The company profiles as published after the last run, or after the run at position ``upto``."""
    changes = read_batches(spark, f"{state_root}/profile_changes", _CHANGES)
    if upto is not None:
        changes = changes.filter(F.col("batch") <= upto)
    latest = changes.groupBy("company_name").agg(F.max_by(F.struct("change", *[c for c in PROFILE_COLUMNS if c != "company_name"]), "batch").alias("_last"))
    return latest.filter("_last.change != 'removed'").select("company_name", "_last.*").select(*PROFILE_COLUMNS)


def _ingest_runs(job: IngestJob, state_root: str, runs: list[tuple[int, int]]) -> None:
    """Work out what each of ``runs`` changes, and publish it run by run."""
    spark, first = job.spark, runs[0][0]
    schema = job.valid.schema
    schedule = F.broadcast(spark.createDataFrame([(pos - first + 1, run_id) for pos, run_id in runs], "position int, run_id long"))
    batch = (F.col("position") + F.lit(first - 1)).alias("batch")

    compared = T.StructType([T.StructField(k, T.StringType()) for k in D.KEY] + [schema[c] for c in FIGURES])
    before = current_kept(spark, f"{state_root}/clean", compared, upto=first - 1)
    records = land(standing_records(before, job.valid.join(schedule, "run_id")), "standing-records")
    scored = score_events(records.drop("record"), job.as_of, job.rules.scoring)
    changes = profile_changes(scored, profiles_after(spark, state_root, first - 1), len(runs), job.rules.scoring)
    parts = {
        "clean": (records.filter("since > 0").select((F.col("since") + F.lit(first - 1)).alias("batch"), "company_key", "desc_key", "record.*"), "parquet"),
        "rejects": (job.rejects.join(schedule, "run_id").select(batch, *RAW_COLUMNS, "rejection_reason"), "json"),
        "profile_changes": (changes.join(schedule, "position").select(batch, "run_id", "company_name", "change", *[c for c in PROFILE_COLUMNS if c != "company_name"]), "parquet"),
    }
    attempts = {name: write_attempt(rows, f"{state_root}/{name}", fmt) for name, (rows, fmt) in parts.items()}
    for pos, run_id in runs:
        for name, attempt in attempts.items():
            publish_batch(spark, attempt, f"{state_root}/{name}", pos)
        marker, fs = _fs(spark, f"{state_root}/progress/run-{pos:08d}-{run_id}")
        fs.create(marker, True).close()


def ingest_incrementally(job: IngestJob, state_root: str, stop_after: int | None = None) -> DataFrame:
    """Process the runs not yet marked complete, in order; return the current profiles.

    ``stop_after`` stops after that many runs of this call, as an operator
    stopping the job would.
    """
    progress, fs = _fs(job.spark, f"{state_root}/progress")
    complete = {st.getPath().getName() for st in fs.listStatus(progress)} if fs.exists(progress) else set()
    waiting = [(pos, run_id) for pos, run_id in run_order(job) if f"run-{pos:08d}-{run_id}" not in complete][:stop_after]
    size = max(PART_RUNS, -(-len(waiting) // PARTS))
    for start in range(0, len(waiting), size):
        _ingest_runs(job, state_root, waiting[start : start + size])
    return profiles_after(job.spark, state_root)


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Final profiles of an incremental ingest of all runs, in a fresh state folder."""
    job = IngestJob.from_root(spark, root)
    state_root = f"{work_dir(spark)}/riskflow/incremental/{job.fingerprint}-{uuid.uuid4().hex[:8]}"
    return ingest_incrementally(job, state_root)


def published_changes(spark: SparkSession, state_root: str) -> DataFrame:
    """The profiles that each ingested run added, changed or removed."""
    return read_batches(spark, f"{state_root}/profile_changes", _CHANGES).drop("batch")


def publish_profile_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each run changed in the company profiles, for systems that follow them without reloading all."""
    job = IngestJob.from_root(spark, root)
    state_root = f"{work_dir(spark)}/riskflow/incremental/{job.fingerprint}-{uuid.uuid4().hex[:8]}"
    ingest_incrementally(job, state_root)
    return published_changes(spark, state_root)
