"""Per-record standardisation jobs: one output row per collected raw record.

Each shows one standardisation rule applied to every record received, so the
rule can be audited on the real inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import functions as RF
from riskflow.functions.categories import canonical_from_clean, category_match_kind, clean_category_text
from riskflow.plans.context import IngestJob


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return IngestJob.from_root(spark, root).raw


def standardize_company(spark: SparkSession, root: str) -> DataFrame:
    """Standard company name of every record (null for a null raw name)."""
    return _raw(spark, root).select(
        "run_id", "seq", "company_name", RF.standardize_company(F.col("company_name")).alias("company")
    )


def description_key(spark: SparkSession, root: str) -> DataFrame:
    """Description match key of every record."""
    return _raw(spark, root).select("run_id", "seq", RF.description_key(F.col("description")).alias("desc_key"))


def standardize_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Parsed UTC publication time of every record (null when unparseable)."""
    return _raw(spark, root).select(
        "run_id", "seq", RF.standardize_timestamp(F.col("published_at")).alias("published_ts")
    )


def coerce_severity(spark: SparkSession, root: str) -> DataFrame:
    """Integer severity 1-5 of every record (null when invalid)."""
    return _raw(spark, root).select("run_id", "seq", RF.coerce_severity(F.col("severity")).alias("severity_int"))


def coerce_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Confidence 0-1 of every record (null when invalid)."""
    return _raw(spark, root).select(
        "run_id", "seq", RF.coerce_confidence(F.col("confidence")).alias("confidence_num")
    )


def canonical_category(spark: SparkSession, root: str) -> DataFrame:
    """Canonical category of every record (null when unmatched)."""
    return _raw(spark, root).select(
        "run_id", "seq", RF.canonical_category(F.col("category")).alias("category_canon")
    )


def canonical_country(spark: SparkSession, root: str) -> DataFrame:
    """Canonical country of every record ('' when missing)."""
    return _raw(spark, root).select("run_id", "seq", RF.canonical_country(F.col("country")).alias("country_clean"))


def fill_optional_text(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed event_id, source and description of every record, '' when missing."""
    return _raw(spark, root).select(
        "run_id", "seq",
        *[RF.fill_optional_text(F.col(c)).alias(c) for c in ("event_id", "source", "description")],
    )


def category_spelling_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every raw category spelling, how it resolves and how often it occurs."""
    counts = _raw(spark, root).groupBy(F.col("category").alias("raw_category")).agg(
        F.count(F.lit(1)).alias("records")
    )
    # The cleaned text is projected once and referenced by name, so the
    # alias rules do not repeat its regular expressions.
    cleaned = counts.withColumn("_clean", clean_category_text(F.col("raw_category")))
    return cleaned.select(
        "raw_category",
        canonical_from_clean(F.col("_clean")).alias("category_canon"),
        category_match_kind(F.col("_clean")).alias("via"),
        F.col("records").cast("long"),
    )


def company_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """How many raw spellings and records collapse into each standard name."""
    std = _raw(spark, root).select(
        "company_name", RF.standardize_company(F.col("company_name")).alias("company")
    ).filter(F.col("company").isNotNull() & (F.col("company") != ""))
    per_spelling = std.groupBy("company", "company_name").agg(F.count(F.lit(1)).alias("n"))
    per_company = per_spelling.groupBy("company").agg(
        F.count(F.lit(1)).cast("long").alias("spellings"), F.sum("n").cast("long").alias("records")
    )
    lower_groups = per_company.groupBy(F.lower("company").alias("_lk")).agg(
        F.count(F.lit(1)).cast("long").alias("lower_key_companies")
    )
    return per_company.join(lower_groups, F.lower(per_company["company"]) == lower_groups["_lk"]).select(
        "company", "spellings", "records", "lower_key_companies"
    )
