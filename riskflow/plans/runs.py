"""Every ingest request run on its own records, as the service does per request.

All runs are processed together in one set of Spark jobs: the run id is part
of every deduplication and profile key, and each run is scored as of its own
as-of date.  No loop over runs is needed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators.dedup import deduplicate
from riskflow.operators.profiles import build_profiles
from riskflow.operators.scoring import score_events
from riskflow.plans.context import IngestJob
from riskflow.rules import DEFAULT_AS_OF
from riskflow.schemas import CLEAN_COLUMNS, PROFILE_COLUMNS, RAW_COLUMNS, SCORED_COLUMNS
from riskflow.session import land, work_dir
from riskflow.sources import published
from riskflow.sources.feed import first_usable_pages, run_feed_decisions
from riskflow.sources.snapshots import latest_snapshots, parse_bodies

SCOPE = ("run_id",)


class PerRunIngest:
    """Independent ingests of each run's own records."""

    def __init__(self, job: IngestJob, default_as_of: str = DEFAULT_AS_OF):
        self.job = job
        self.default_as_of = default_as_of

    @cached_property
    def run_as_of(self) -> DataFrame:
        """run_id and as_of_date: the run's as-of argument, or the default when not given; one that is no date is an error."""
        return self.job.tables.runs.select(
            "run_id",
            F.coalesce(F.col("as_of").cast("date"), F.lit(self.default_as_of).cast("date")).alias("as_of_date"),
        )

    @cached_property
    def kept(self) -> DataFrame:
        """Each run's deduplicated events (landed, since every output branches from it)."""
        return self.job.landed(lambda: deduplicate(self.job.valid, scope=SCOPE), "clean_events_by_run")

    @cached_property
    def scored(self) -> DataFrame:
        dated = self.kept.join(self.run_as_of, "run_id")
        return score_events(dated, F.col("as_of_date"), self.job.rules.scoring)

    @cached_property
    def profiles(self) -> DataFrame:
        return build_profiles(self.scored, self.job.rules.scoring, scope=SCOPE)

    def source_used(self) -> DataFrame:
        """run_id and source_used: 'feed', 'snapshot' (a parseable fallback body) or 'none'."""
        t = self.job.tables
        decisions = land(run_feed_decisions(t.runs, first_usable_pages(t.pages)), "feed-decisions")
        fallback = F.broadcast(decisions.filter(~F.col("feed_used")).select("run_id"))
        snaps = parse_bodies(latest_snapshots(t.snapshots.join(fallback, "run_id", "left_semi"))).select(
            "run_id", F.col("records").isNotNull().alias("_parsed"))
        return decisions.join(snaps, "run_id", "left").select(
            "run_id",
            F.when(F.col("feed_used"), F.lit("feed"))
            .when(F.coalesce(F.col("_parsed"), F.lit(False)), F.lit("snapshot"))
            .otherwise(F.lit("none")).alias("source_used"),
        )

    def summaries(self) -> DataFrame:
        """One row per run: as-of date, source used, status and the five counts."""
        std = self.job.standardized.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("received"), F.count("rejection_reason").alias("rejected"))
        kept = self.kept.groupBy("run_id").agg(F.count(F.lit(1)).alias("kept"))
        comp = self.profiles.groupBy("run_id").agg(F.count(F.lit(1)).alias("companies"))
        zero = F.lit(0).cast("long")
        rows = (
            self.run_as_of.join(self.source_used(), "run_id", "left")
            .join(std, "run_id", "left").join(kept, "run_id", "left").join(comp, "run_id", "left")
        )
        received = F.coalesce(F.col("received"), zero)
        rejected = F.coalesce(F.col("rejected"), zero)
        valid = F.coalesce(F.col("kept"), zero)
        return rows.select(
            "run_id", "as_of_date", "source_used", F.lit("completed").alias("status"),
            received.cast("long").alias("received_records"),
            valid.cast("long").alias("valid_records"),
            rejected.cast("long").alias("rejected_records"),
            (received - rejected - valid).cast("long").alias("duplicate_records"),
            F.coalesce(F.col("companies"), zero).cast("long").alias("companies_processed"),
        )

    def publish(self, out_root: str) -> str:
        """Write each run's clean events, rejects, scored events and profiles, partitioned by run."""
        version = published.new_version_path(out_root)

        def by_run(rows: DataFrame):
            # Dealt out by run, so a run has few files; Spark splits a run that is too large for one task.
            return rows.hint("rebalance", "run_id").write.partitionBy("run_id")

        by_run(self.kept.select(*CLEAN_COLUMNS)).parquet(f"{version}/clean_events")
        by_run(self.job.rejects.select(*RAW_COLUMNS, "rejection_reason")).option("ignoreNullFields", "false").json(f"{version}/rejected_events")
        by_run(self.scored.select(*SCORED_COLUMNS)).parquet(f"{version}/scored_events")
        by_run(self.profiles.select("run_id", *PROFILE_COLUMNS)).json(f"{version}/company_profiles")
        published.point_current(self.job.spark, out_root, version)
        return version


def run_ingest_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Each run ingested on its own records; publishes per-run outputs and returns the counts."""
    per_run = PerRunIngest(IngestJob.from_root(spark, root))
    per_run.publish(f"{work_dir(spark)}/riskflow/published_per_run")
    return per_run.summaries()


def run_company_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each run's own company profiles, as published after every ingest request."""
    per_run = PerRunIngest(IngestJob.from_root(spark, root))
    return per_run.profiles.select("run_id", *PROFILE_COLUMNS)
