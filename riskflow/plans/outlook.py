"""When companies' risk levels will fall as their events age.

Without new events a company's score changes only on days when one of its
events passes an age limit.  Events of one publication day age together, so
only the best few of each day can ever count towards the score; that leaves a
bounded number of events and dates per company, however many events it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.functions import utc_date
from riskflow.operators.profiles import company_scores
from riskflow.operators.scoring import score_events
from riskflow.plans.context import IngestJob
from riskflow.rules import DEFAULT_RULES, ScoringRules
from riskflow.session import land


def level_outlook(events: DataFrame, as_of: Column, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    """Each company's score and level on ``as_of``, its next level with the date, and its final score.

    ``change_date`` and ``next_level`` are null when the level never changes.
    """
    published = utc_date(F.col("published_at"))
    limits = [rules.fresh_days + 1, rules.recent_days + 1]  # ages at which an event loses weight
    # Events that are old already never change again and count as one day.
    day = F.greatest(published, F.date_sub(as_of, limits[1]))
    strength = F.col("severity") * F.col("confidence").cast("decimal(20,17)")
    best = Window.partitionBy("company_name", "_day").orderBy(strength.desc(), "run_id", "seq")
    counting = events.select("company_name", "published_at", "severity", "confidence", "run_id", "seq", day.alias("_day"))
    counting = land(counting.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") <= rules.top_k).drop("_rank"), "counting-events")

    now = company_scores(score_events(counting, as_of, rules), rules)
    settled = company_scores(score_events(counting, F.date_add(published, limits[1]), rules), rules)
    dates = counting.select("company_name", F.explode(F.array(*[F.date_add("_day", n) for n in limits])).alias("as_of_date"))
    dates = dates.filter(F.col("as_of_date") > as_of).distinct()
    later = company_scores(score_events(counting.join(dates, "company_name"), F.col("as_of_date"), rules), rules, ["as_of_date"])
    changes = later.select("company_name", "as_of_date", F.col("risk_level").alias("_later")).join(
        now.select("company_name", "risk_level"), "company_name").filter(F.col("_later") != F.col("risk_level"))
    first = changes.groupBy("company_name").agg(F.min("as_of_date").alias("change_date"), F.min_by("_later", "as_of_date").alias("next_level"))
    return now.drop("risk_cents").join(first, "company_name", "left").join(
        settled.select("company_name", F.col("risk_score").alias("settled_score")), "company_name")


def risk_level_outlook(spark: SparkSession, root: str) -> DataFrame:
    """The next fall of every company's risk level after 2026-07-24, if no new events arrive."""
    job = IngestJob.from_root(spark, root)
    return level_outlook(job.scored, job.as_of, job.rules.scoring)
