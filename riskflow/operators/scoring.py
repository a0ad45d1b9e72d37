"""Event scoring: recency weight and event risk score.

score = min(100, severity x 20 x confidence x weight), rounded half up to two
decimals.  The arithmetic runs on decimals so that half-cent cases round the
same way everywhere; the score is also kept in integer hundredths
(``score_cents``) for exact company means.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions import utc_date
from riskflow.rules import DEFAULT_RULES, ScoringRules


def as_of_date(value: str | None) -> Column:
    """A date literal for an as-of argument; an empty value means today in UTC."""
    if value is None or value == "":
        value = _dt.datetime.now(_dt.timezone.utc).date().isoformat()
    try:
        _dt.date.fromisoformat(value)
    except ValueError as err:
        raise ValueError(f"as-of date must be yyyy-mm-dd, got {value!r}") from err
    return F.lit(value).cast("date")


def event_age(published_at: Column, as_of: Column) -> Column:
    """Calendar days from the UTC date of publication to the as-of date."""
    return F.datediff(as_of, utc_date(published_at))


def recency_weight(age: Column, rules: ScoringRules = DEFAULT_RULES.scoring) -> Column:
    """1.0 up to fresh_days (future dates included), 0.8 up to recent_days, else 0.6."""
    return (
        F.when(age <= rules.fresh_days, F.lit(rules.fresh_weight))
        .when(age <= rules.recent_days, F.lit(rules.recent_weight))
        .otherwise(F.lit(rules.old_weight))
        .cast("decimal(2,1)")
    )


def score_events(kept: DataFrame, as_of: Column, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    """Add recency_weight and event_risk_score (doubles) and score_cents (long)."""
    weight = recency_weight(event_age(F.col("published_at"), as_of), rules)
    product = (
        F.col("severity").cast("decimal(10,0)")
        * F.lit(20).cast("decimal(3,0)")
        * F.col("confidence").cast("decimal(20,17)")
        * weight
    )
    capped = F.least(product, F.lit(rules.score_cap).cast("decimal(5,0)"))
    score = F.round(capped, 2)
    return (
        kept.withColumn("_weight", weight)
        .withColumn("_score", score)
        .withColumn("recency_weight", F.col("_weight").cast("double"))
        .withColumn("event_risk_score", F.col("_score").cast("double"))
        .withColumn("score_cents", (F.col("_score") * 100).cast("long"))
        .drop("_weight", "_score")
    )
