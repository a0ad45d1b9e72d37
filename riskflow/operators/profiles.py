"""Company profiles: risk score, level, event count and top categories.

Companies are distinct ``company_name`` values, case-sensitive.  A company's
risk score is the mean of its ``top_k`` highest event scores, computed in
integer hundredths and rounded half up; its level bands the rounded score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.rules import DEFAULT_RULES, ScoringRules


def risk_level(cents: Column, rules: ScoringRules = DEFAULT_RULES.scoring) -> Column:
    """LOW below 40, MEDIUM below 70, otherwise HIGH (on the rounded score)."""
    return (
        F.when(cents < rules.medium_from_cents, F.lit("LOW"))
        .when(cents < rules.high_from_cents, F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def top_events(scored: DataFrame, k: int = DEFAULT_RULES.scoring.top_k, scope: Sequence[str] = ()) -> DataFrame:
    """Each company's k highest-scoring events with their rank (1 = highest).

    Equal scores are ordered by run_id and seq so the result is repeatable.
    The rank filter lets Spark limit each group before the shuffle.
    """
    w = Window.partitionBy(*scope, "company_name").orderBy(
        F.col("event_risk_score").desc(), F.col("run_id"), F.col("seq")
    )
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def company_scores(scored: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring,
                   scope: Sequence[str] = ()) -> DataFrame:
    """company_name, risk_score, risk_level and risk_cents per company."""
    cols = list(dict.fromkeys([*scope, "company_name", "event_risk_score", "score_cents", "run_id", "seq"]))
    top = top_events(scored.select(*cols), rules.top_k, scope)
    sums = top.groupBy(*scope, "company_name").agg(
        F.sum("score_cents").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return mean_scores(sums, rules, scope)


def mean_scores(sums: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring, scope: Sequence[str] = ()) -> DataFrame:
    """Risk score and level of each company from the sum ``_s`` and number ``_n`` of its highest scores in hundredths."""
    # round half up of s / n for non-negative s: floor((2s + n) / 2n)
    cents = F.floor((2 * F.col("_s") + F.col("_n")) / (2 * F.col("_n"))).cast("long")
    return sums.select(
        *scope, "company_name",
        (cents / F.lit(100.0)).alias("risk_score"),
        risk_level(cents, rules).alias("risk_level"),
        cents.alias("risk_cents"),
    )


def category_counts(scored: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Events per (company_name, category)."""
    return scored.groupBy(*scope, "company_name", "category").agg(F.count(F.lit(1)).cast("long").alias("events"))


def ranked_categories(counts: DataFrame, n: int = DEFAULT_RULES.scoring.top_categories,
                      scope: Sequence[str] = ()) -> DataFrame:
    """Each company's n most frequent categories: count descending, then name."""
    w = Window.partitionBy(*scope, "company_name").orderBy(F.col("events").desc(), F.col("category").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        *scope, "company_name", F.col("rank").cast("int"), "category", "events"
    )


def categories_and_total(counts: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring, scope: Sequence[str] = ()) -> DataFrame:
    """event_count and top_categories of each company from its events per category."""
    keys = [*scope, "company_name"]
    # One pass over the (company, category) counts - at most six rows per
    # company - gives both the event total and the ranked categories.
    per_company = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys, "category", "events",
        F.row_number().over(per_company.orderBy(F.col("events").desc(), F.col("category").asc())).alias("rank"),
        F.sum("events").over(per_company).alias("_total"),
    )
    n = rules.top_categories
    return ranked.groupBy(*keys).agg(
        F.max("_total").cast("long").alias("event_count"),
        F.array_sort(F.collect_list(F.when(F.col("rank") <= n, F.struct("rank", "category")))).alias("_tc"),
    ).select(*keys, "event_count", F.transform("_tc", lambda x: x["category"]).alias("top_categories"))


def build_profiles(scored: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring,
                   keep_cents: bool = False, scope: Sequence[str] = ()) -> DataFrame:
    """One profile per company: company_name, risk_score, risk_level, event_count, top_categories.

    ``scope`` names extra columns that separate independent ingests; the
    profile is then one per (scope, company_name).
    """
    keys = [*scope, "company_name"]
    counts = category_counts(scored.select(*keys, "category"), scope)
    summary = categories_and_total(counts, rules, scope)
    scores = company_scores(scored, rules, scope)
    cols = [*keys, "risk_score", "risk_level", "event_count", "top_categories"]
    if keep_cents:
        cols.append("risk_cents")
    return scores.join(summary, keys, "left").select(*cols)


def merge_name_case(scored: DataFrame) -> DataFrame:
    """Give names that differ only in case one display name: the least of them.

    The name map has one row per lower-cased name and is built with a partial
    aggregation, so a company with very many events costs no single task.
    """
    names = scored.groupBy(F.lower("company_name").alias("_lk")).agg(F.min("company_name").alias("_display"))
    return scored.join(names, F.lower(scored["company_name"]) == names["_lk"]).withColumn(
        "company_name", F.col("_display")).drop("_lk", "_display")


def score_statistics(profiles: DataFrame) -> DataFrame:
    """Mean, median, population deviation and 90th percentile of risk scores.

    The exact percentiles hold one entry per distinct score, and scores are
    hundredths between 0 and 100, so the aggregation state stays small.
    No profiles give no row.
    """
    s = F.col("risk_score")
    stats = profiles.agg(
        F.count(s).alias("_n"),
        F.avg(s).alias("mean"),
        F.percentile(s, 0.5).alias("median"),
        F.stddev_pop(s).alias("std_dev"),
        F.percentile(s, 0.9).alias("percentile_90"),
    )
    return stats.filter(F.col("_n") > 0).select(
        *[F.round(F.col(c), 2).alias(c) for c in ("mean", "median", "std_dev", "percentile_90")]
    )


def top_companies(profiles: DataFrame, n: int = 10) -> DataFrame:
    """The n riskiest companies: score descending, then name."""
    top = profiles.orderBy(F.col("risk_score").desc(), F.col("company_name").asc()).limit(n)
    w = Window.orderBy(F.col("risk_score").desc(), F.col("company_name").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "company_name", "risk_score", "risk_level"
    )
