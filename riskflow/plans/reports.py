"""Reports over the ingest's outputs: data quality, duplicates, sources, runs,
companies, countries, categories and time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.functions import fill_optional_text, utc_date, utc_monday
from riskflow.operators import dedup as D
from riskflow.operators.search import company_country_index
from riskflow.plans.context import IngestJob
from riskflow.plans.scans import feed_fetch_outcomes
from riskflow.rules import DEFAULT_AS_OF, RAW_FIELDS
from riskflow.sources.tables import load_tables

HIGH_SCORE = 70.0


def exact_mean_score(cents_col: str = "score_cents"):
    """Mean of 2-decimal scores from their integer hundredths: the sum is exact
    and the one division is correctly rounded, so the result does not depend
    on how rows are partitioned or ordered."""
    return F.sum(cents_col) / (F.count(cents_col) * F.lit(100.0))


def _job(spark: SparkSession, root: str) -> IngestJob:
    return IngestJob.from_root(spark, root)


# ---- data quality -------------------------------------------------------

def rejection_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records per origin and kind of failure (message before ': ')."""
    rejects = _job(spark, root).rejects
    kind = F.when(F.instr("rejection_reason", ": ") > 0,
                  F.substring_index("rejection_reason", ": ", 1)).otherwise(F.col("rejection_reason"))
    return rejects.groupBy("origin", kind.alias("reason_kind")).agg(F.count(F.lit(1)).cast("long").alias("records"))


def source_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per (origin, source): received, rejected, valid and kept records, mean confidence."""
    job = _job(spark, root)
    kept = job.kept.groupBy("origin", "source").agg(F.count(F.lit(1)).alias("_kept"))
    rows = job.standardized.select(
        "origin",
        fill_optional_text(F.col("source")).alias("source"),
        F.col("rejection_reason").isNull().alias("_valid"),
        F.col("_confidence"),
    )
    received = rows.groupBy("origin", "source").agg(
        F.count(F.lit(1)).cast("long").alias("received"),
        F.sum(F.when(F.col("_valid"), 0).otherwise(1)).cast("long").alias("rejected"),
        F.sum(F.when(F.col("_valid"), 1).otherwise(0)).cast("long").alias("valid"),
        F.avg(F.when(F.col("_valid"), F.col("_confidence"))).alias("mean_confidence"),
    )
    return received.join(kept, ["origin", "source"], "left").select(
        "origin", "source", "received", "rejected", "valid", F.coalesce("_kept", F.lit(0)).cast("long").alias("kept"), "mean_confidence")


def repeated_raw_records(spark: SparkSession, root: str) -> DataFrame:
    """Per run: records, distinct verbatim records and repeats."""
    raw = _job(spark, root).raw
    per_copy = raw.groupBy("run_id", "origin", *RAW_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    per_run = per_copy.groupBy("run_id").agg(
        F.sum("n").cast("long").alias("records"), F.count(F.lit(1)).cast("long").alias("distinct_records")
    )
    return per_run.withColumn("repeated", F.col("records") - F.col("distinct_records"))


def late_arrivals_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run: valid events that arrive more than 30 days late or dated after the run."""
    valid = _job(spark, root).valid
    lag = F.unix_micros("run_requested_at") - F.unix_micros("published_at")
    return valid.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("valid"),
        F.sum(F.when(lag > F.lit(30 * 86_400 * 1_000_000), 1).otherwise(0)).cast("long").alias("late"),
        F.sum(F.when(lag < 0, 1).otherwise(0)).cast("long").alias("future"),
        F.min("published_at").alias("oldest_published"),
        F.max("published_at").alias("newest_published"),
    )


def daily_ingest_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of run requests: runs, fallback runs, records by origin, rejects."""
    job = _job(spark, root)
    outcomes = feed_fetch_outcomes(spark, root).select("run_id", "fallback")
    per_run_raw = job.raw.groupBy("run_id").agg(
        F.sum(F.when(F.col("origin") == "API", 1).otherwise(0)).alias("api_records"),
        F.sum(F.when(F.col("origin") == "CSV", 1).otherwise(0)).alias("csv_records"),
    )
    per_run_rej = job.rejects.groupBy("run_id").agg(F.count(F.lit(1)).alias("rejected"))
    runs = (
        job.tables.runs.select("run_id", utc_date(F.col("requested_at")).alias("day"))
        .join(outcomes, "run_id", "left")
        .join(per_run_raw, "run_id", "left")
        .join(per_run_rej, "run_id", "left")
    )
    return runs.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.sum(F.when(F.col("fallback"), 1).otherwise(0)).cast("long").alias("fallback_runs"),
        F.coalesce(F.sum("api_records"), F.lit(0)).cast("long").alias("api_records"),
        F.coalesce(F.sum("csv_records"), F.lit(0)).cast("long").alias("csv_records"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("long").alias("rejected"),
    )


# ---- duplicates and identifiers ----------------------------------------

def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each duplicate key with copies: size, kept row and how its copies differ."""
    return D.duplicate_groups(_job(spark, root).valid)


def record_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whether each received record was kept, rejected or dropped as a duplicate of a kept one."""
    job = _job(spark, root)
    return D.record_outcomes(job.valid, job.rejects)


def dedup_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Which rule decided between each key's kept row and its runner-up."""
    return D.dedup_decisions(_job(spark, root).valid)


def _with_ids(spark: SparkSession, root: str) -> DataFrame:
    return D.with_duplicate_key(_job(spark, root).valid).filter(F.col("event_id") != "")


def event_id_cross_source(spark: SparkSession, root: str) -> DataFrame:
    """Event identifiers that arrive through both the API feed and the CSV drop."""
    rows = _with_ids(spark, root)
    per_key = rows.groupBy("event_id", *D.KEY).agg(
        F.sum(F.when(F.col("origin") == "API", 1).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("origin") == "CSV", 1).otherwise(0)).alias("c"),
    )
    per_id = per_key.groupBy("event_id").agg(
        F.sum("a").cast("long").alias("api_records"),
        F.sum("c").cast("long").alias("csv_records"),
        (F.count(F.lit(1)) == 1).alias("same_key"),
    )
    return per_id.filter((F.col("api_records") > 0) & (F.col("csv_records") > 0))


def event_id_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Event identifiers carried by records of two or more duplicate keys."""
    rows = _with_ids(spark, root)
    per_key = rows.groupBy("event_id", *D.KEY, "company_name").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_key.groupBy("event_id").agg(
        F.sum("n").cast("long").alias("records"),
        F.count_distinct(*D.KEY).cast("long").alias("keys"),
        F.count_distinct("company_name").cast("long").alias("companies"),
    )
    return per_id.filter(F.col("keys") >= 2)


def new_companies_by_run(spark: SparkSession, root: str) -> DataFrame:
    """The run in which each company was first seen, and how many runs mention it."""
    valid = _job(spark, root).valid
    per_run = valid.groupBy("company_name", "run_id", "run_requested_at").agg(F.count(F.lit(1)).alias("n"))
    agg = per_run.groupBy("company_name").agg(
        F.min_by(F.struct("run_id", "run_requested_at"), F.struct("run_requested_at", "run_id")).alias("_f"),
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.sum("n").cast("long").alias("records"),
    )
    return agg.select(
        "company_name", F.col("_f.run_id").alias("first_run_id"), F.col("_f.run_requested_at").alias("first_seen"),
        "runs", "records",
    )


# ---- companies, countries, categories, time ----------------------------

def risk_level_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Companies, events and mean score in each risk level."""
    profiles = _job(spark, root).profiles.withColumn("_cents", F.round(F.col("risk_score") * 100).cast("long"))
    return profiles.groupBy("risk_level").agg(
        F.count(F.lit(1)).cast("long").alias("companies"),
        F.sum("event_count").cast("long").alias("events"),
        exact_mean_score("_cents").alias("mean_score"),
    )


def country_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Scored events by canonical country: events, companies, mean and top score."""
    return _job(spark, root).scored.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("company_name").cast("long").alias("companies"),
        exact_mean_score().alias("mean_score"),
        F.max("event_risk_score").alias("max_score"),
    )


def monthly_category_trend(spark: SparkSession, root: str) -> DataFrame:
    """Kept events per publication month and category, with their mean score."""
    scored = _job(spark, root).scored
    month = F.trunc(utc_date(F.col("published_at")), "month")
    return scored.groupBy(month.alias("month"), "category").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("company_name").cast("long").alias("companies"),
        exact_mean_score().alias("mean_score"),
    )


def category_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Kept events by country and category, with the category's share of the country."""
    cells = _job(spark, root).scored.groupBy("country", "category").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.sum(F.when(F.col("event_risk_score") >= HIGH_SCORE, 1).otherwise(0)).cast("long").alias("high_events"),
    )
    per_country = Window.partitionBy("country")
    return cells.select(
        "country", "category", "events",
        (F.col("events") / F.sum("events").over(per_country)).alias("share"),
        "high_events",
    )


def company_event_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each company's weekly kept events, highest score and high-score events."""
    scored = _job(spark, root).scored
    week = utc_monday(utc_date(F.col("published_at")))
    return scored.groupBy("company_name", week.alias("week")).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.max("event_risk_score").alias("max_score"),
        F.sum(F.when(F.col("event_risk_score") >= HIGH_SCORE, 1).otherwise(0)).cast("long").alias("high_events"),
    )


def company_countries(spark: SparkSession, root: str) -> DataFrame:
    """Each company's distinct lower-cased countries, the index behind the country filter."""
    return company_country_index(_job(spark, root).scored)


def stale_companies(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Profiled companies whose latest kept event is more than ``days`` before the as-of date."""
    job = _job(spark, root)
    cutoff = (_dt.date.fromisoformat(as_of) - _dt.timedelta(days=days)).isoformat()
    last = job.scored.groupBy("company_name").agg(F.max("published_at").alias("last_published"))
    return (
        last.filter(utc_date(F.col("last_published")) < F.lit(cutoff).cast("date"))
        .join(job.profiles, "company_name")
        .select("company_name", "last_published", "risk_score", "risk_level")
    )


def request_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Query requests per UTC day and route, with distinct company names asked about."""
    req = load_tables(spark, root).requests
    return req.groupBy(utc_date(F.col("requested_at")).alias("day"), "route").agg(
        F.count(F.lit(1)).cast("long").alias("requests"),
        F.count_distinct(F.coalesce(F.col("name"), F.col("company"))).cast("long").alias("named"),
    )
