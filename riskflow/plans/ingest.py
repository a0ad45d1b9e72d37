"""The end-to-end ingest: collect, validate, quarantine, deduplicate, score,
publish every output and report the run summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators.profiles import build_profiles, score_statistics
from riskflow.operators.scoring import as_of_date, score_events
from riskflow.plans.context import IngestJob
from riskflow.rules import DEFAULT_RULES, Rules
from riskflow.schemas import CLEAN_COLUMNS, PROFILE_COLUMNS, RAW_COLUMNS, SCORED_COLUMNS
from riskflow.session import fresh_path, work_dir
from riskflow.sources import published


def summary(job: IngestJob, profiles: DataFrame | None = None) -> DataFrame:
    """One row: status and the received, valid, rejected, duplicate and company counts.

    received = valid + rejected + duplicate always holds; empty input gives zeros.
    """
    profiles = job.profiles if profiles is None else profiles
    zero = F.lit(0).cast("long")
    std = job.standardized.agg(
        F.count(F.lit(1)).alias("received"), F.count("rejection_reason").alias("rejected"),
    ).select("received", "rejected", zero.alias("kept"), zero.alias("companies"))
    kept = job.kept.agg(F.count(F.lit(1)).alias("kept")).select(
        zero.alias("received"), zero.alias("rejected"), "kept", zero.alias("companies"))
    comp = profiles.agg(F.count(F.lit(1)).alias("companies")).select(
        zero.alias("received"), zero.alias("rejected"), zero.alias("kept"), "companies")
    total = std.unionByName(kept).unionByName(comp).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("received", "rejected", "kept", "companies")]
    )
    return total.select(
        F.lit("completed").alias("status"),
        F.col("received").alias("received_records"),
        F.col("kept").alias("valid_records"),
        F.col("rejected").alias("rejected_records"),
        (F.col("received") - F.col("rejected") - F.col("kept")).alias("duplicate_records"),
        F.col("companies").alias("companies_processed"),
    )


def publish(job: IngestJob, out_root: str) -> str:
    """Write every output of ``job`` as a new version under ``out_root`` and make it current."""
    version = published.new_version_path(out_root)

    def profiles_from(scored: DataFrame) -> DataFrame:
        cents = scored.withColumn("score_cents", F.round(F.col("event_risk_score") * 100).cast("long"))
        return build_profiles(cents, job.rules.scoring).select(*PROFILE_COLUMNS)

    published.write_outputs(
        version,
        clean=job.kept.select(*CLEAN_COLUMNS),
        rejects=job.rejects.select(*RAW_COLUMNS, "rejection_reason"),
        scored=job.scored.select(*SCORED_COLUMNS),
        build_profiles=profiles_from,
        build_statistics=score_statistics,
        build_summary=lambda profiles: summary(job, profiles),
    )
    published.point_current(job.spark, out_root, version)
    return version


def default_output_root(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/riskflow/published"


def risk_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all runs as one batch as of 2026-07-24, publish every output, return the summary."""
    job = IngestJob.from_root(spark, root)
    version = publish(job, default_output_root(spark))
    return spark.read.schema(
        "status string, received_records long, valid_records long, rejected_records long, "
        "duplicate_records long, companies_processed long"
    ).json(f"{version}/summary")


def reload_published_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The profiles that this ingest publishes, read back."""
    return published.reload_profiles(spark, publish(IngestJob.from_root(spark, root), default_output_root(spark)))


def reload_scored_events(spark: SparkSession, root: str) -> DataFrame:
    """The scored events that this ingest publishes, read back."""
    version = publish(IngestJob.from_root(spark, root), default_output_root(spark))
    return published.reload_scored_events(spark, version).select(*SCORED_COLUMNS)


def company_profiles_csv(spark: SparkSession, root: str) -> DataFrame:
    """The profiles as the text fields of the CSV file that is written."""
    version = fresh_path(spark, "outputs")
    profiles = published.write_profiles(IngestJob.from_root(spark, root).profiles.select(*PROFILE_COLUMNS), version)
    return published.write_profiles_csv(profiles, version)


def rescore(spark: SparkSession, version: str, as_of: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score the clean events stored in ``version`` as of another date and publish them anew.

    Writes the scored events and the profiles, as JSON and as CSV, to a new
    folder and returns the profiles.  A version without clean events is an error.
    """
    out = fresh_path(spark, "outputs")
    scored = score_events(published.read_clean_events(spark, version), as_of_date(as_of), rules.scoring)
    published.write_scored_events(scored.select(*SCORED_COLUMNS), out)
    profiles = published.write_profiles(build_profiles(scored, rules.scoring).select(*PROFILE_COLUMNS), out)
    published.write_profiles_csv(profiles, out)
    return profiles


def rescore_clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Company profiles as of 2026-07-31, from the clean events that this ingest stores."""
    return rescore(spark, publish(IngestJob.from_root(spark, root), default_output_root(spark)), "2026-07-31")


def publish_event_pages(spark: SparkSession, root: str) -> DataFrame:
    """All scored events, newest first, in numbered pages of 50 as written for serving."""
    pages = published.write_event_pages(IngestJob.from_root(spark, root).scored.select(*SCORED_COLUMNS), fresh_path(spark, "outputs"), 50)
    return pages.select("page", F.posexplode("results").alias("_at", "_event"), "total", "total_pages", "has_more").select(
        "page", (F.col("_at") + 1).alias("position"), "total", "total_pages", "has_more",
        *[F.col(f"_event.{c}") for c in ("run_id", "seq", "company_name", "published_at", "event_risk_score")])
