"""Column expressions that standardise raw text values.

Every function takes and returns a ``Column`` built only from Spark's native
expressions, so the work stays in the JVM inside whole-stage code generation
(higher-order ``transform`` runs interpreted, but still in the JVM).
"""

from riskflow.functions.text import (
    collapse_space,
    description_key,
    fill_optional_text,
    standardize_company,
    strip_space,
)
from riskflow.functions.numbers import coerce_confidence, coerce_severity, decimal_literal
from riskflow.functions.timestamps import standardize_timestamp, utc_date, utc_monday, parse_bound
from riskflow.functions.categories import canonical_category, category_match_kind, clean_category_text
from riskflow.functions.countries import canonical_country

__all__ = [
    "canonical_category",
    "canonical_country",
    "category_match_kind",
    "clean_category_text",
    "coerce_confidence",
    "coerce_severity",
    "collapse_space",
    "decimal_literal",
    "description_key",
    "fill_optional_text",
    "parse_bound",
    "standardize_company",
    "standardize_timestamp",
    "strip_space",
    "utc_date",
    "utc_monday",
]
