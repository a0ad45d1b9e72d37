"""Severity and confidence parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskflow.functions.text import strip_space

# A plain decimal literal: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.  Words, 'inf', 'nan', hexadecimal, '4d'
# and thousands separators are refused (Spark's own cast would take some).
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_literal(c: Column) -> Column:
    """The value of a trimmed plain decimal literal as a double, else null."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast("double"))


def coerce_severity(c: Column) -> Column:
    """Integer severity 1-5: the value is truncated before the range check."""
    v = decimal_literal(c)
    return F.when((v >= 1) & (v < 6), F.floor(v).cast("int"))


def coerce_confidence(c: Column) -> Column:
    """Confidence between 0 and 1, both ends included."""
    v = decimal_literal(c)
    return F.when((v >= 0) & (v <= 1), v)
