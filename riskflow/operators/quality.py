"""Validation and quarantine of raw records.

Five required-field checks run in order and the first failure names the
record's rejection reason.  Passing records are standardised and typed;
failing records keep their raw values.  Every record lands in exactly one of
the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow import rules as R
from riskflow.functions import (
    canonical_country,
    coerce_confidence,
    coerce_severity,
    fill_optional_text,
    collapse_space,
    standardize_company,
    strip_space,
)
from riskflow.functions.timestamps import parse_timestamp_text
from riskflow.functions.categories import canonical_from_clean, clean_category_text
from riskflow.rules import RAW_FIELDS

_STD = ("_company", "_category", "_severity", "_confidence", "_published")


def _quoted(prefix_msg: str, raw: str):
    head, tail = prefix_msg.split("{}")
    return F.concat(F.lit(head), F.col(raw), F.lit(tail))


def standardize_records(raw: DataFrame, convert_offsets: bool = False) -> DataFrame:
    """Add the standardised values and ``rejection_reason`` (null when valid).

    Each cleaned value is projected once as its own column so that the
    reason and the typed output reuse it instead of re-running the regular
    expressions.
    """
    cleaned = raw.select(
        "*",
        clean_category_text(F.col("category")).alias("_category_text"),
        collapse_space(F.col("published_at")).alias("_published_text"),
    ).select(
        "*",
        standardize_company(F.col("company_name")).alias("_company"),
        canonical_from_clean(F.col("_category_text")).alias("_category"),
        coerce_severity(F.col("severity")).alias("_severity"),
        coerce_confidence(F.col("confidence")).alias("_confidence"),
        parse_timestamp_text(F.col("_published_text"), convert_offsets).alias("_published"),
    )
    company = F.col("company_name")
    blank_company = company.isNull() | (strip_space(company) == "") | (F.col("_company") == "")
    reason = (
        F.when(blank_company, F.lit(R.MSG_COMPANY_BLANK))
        .when(F.col("category").isNull() | (F.col("category") == ""), F.lit(R.MSG_CATEGORY_MISSING))
        .when(F.col("_category").isNull(), _quoted(R.MSG_CATEGORY_UNKNOWN, "category"))
        .when(F.col("severity").isNull(), F.lit(R.MSG_SEVERITY_MISSING))
        .when(F.col("_severity").isNull(), _quoted(R.MSG_SEVERITY_INVALID, "severity"))
        .when(F.col("confidence").isNull(), F.lit(R.MSG_CONFIDENCE_MISSING))
        .when(F.col("_confidence").isNull(), _quoted(R.MSG_CONFIDENCE_INVALID, "confidence"))
        .when(F.col("published_at").isNull() | (F.col("published_at") == ""), F.lit(R.MSG_DATE_MISSING))
        .when(F.col("_published").isNull(), _quoted(R.MSG_DATE_UNSUPPORTED, "published_at"))
    )
    return cleaned.withColumn("rejection_reason", reason).drop("_category_text", "_published_text")


def valid_records(standardized: DataFrame, extra=("run_requested_at",)) -> DataFrame:
    """Records that pass every check, standardised and typed."""
    keep = [c for c in extra if c in standardized.columns]
    return standardized.filter(F.col("rejection_reason").isNull()).select(
        "run_id", "seq", "origin",
        fill_optional_text(F.col("event_id")).alias("event_id"),
        F.col("_company").alias("company_name"),
        F.col("_category").alias("category"),
        F.col("_severity").alias("severity"),
        F.col("_confidence").alias("confidence"),
        F.col("_published").alias("published_at"),
        canonical_country(F.col("country")).alias("country"),
        fill_optional_text(F.col("source")).alias("source"),
        fill_optional_text(F.col("description")).alias("description"),
        *keep,
    )


def rejected_records(standardized: DataFrame, extra=("run_requested_at",)) -> DataFrame:
    """Records that fail a check: raw values and the first failure's message."""
    keep = [c for c in extra if c in standardized.columns]
    return standardized.filter(F.col("rejection_reason").isNotNull()).select(
        "run_id", "seq", "origin", *RAW_FIELDS, "rejection_reason", *keep
    )
