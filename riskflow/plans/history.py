"""Company scores as known on past dates: weekly snapshots and level changes.

For a snapshot date d the input is the records of runs requested before d.
Instead of re-deduplicating every record once per date, each record is given
the first snapshot date that can see it (the Monday after its run), records
are deduplicated within that arrival week, and the best-so-far row of every
duplicate key is carried forward over the later dates.  Only the kept rows
(one per key and date) are expanded across dates, and only for the dates on
which they are the key's best row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.functions import utc_date
from riskflow.operators import dedup as D
from riskflow.operators.profiles import build_profiles, category_counts, ranked_categories
from riskflow.operators.scoring import score_events
from riskflow.plans.context import IngestJob

FIRST_MONDAY = "2026-01-05"
LAST_MONDAY = "2026-07-20"
#: The last Monday whose following four weeks are over.
LAST_TESTED_MONDAY = "2026-06-22"


def _next_monday_after(d):
    # the Monday strictly after date d
    return F.date_add(d, (7 - ((F.dayofweek(d) + 5) % 7)).cast("int"))


def kept_as_of_dates(valid: DataFrame, first: str = FIRST_MONDAY, last: str = LAST_MONDAY) -> DataFrame:
    """The deduplicated rows as known on every Monday from ``first`` to ``last``.

    Columns: the valid-record columns plus as_of_date.
    """
    for day in (first, last):
        if _dt.date.fromisoformat(day).weekday() != 0:
            raise ValueError(f"{day} is not a Monday")
    first_d, last_d = F.lit(first).cast("date"), F.lit(last).cast("date")
    arrival = F.greatest(_next_monday_after(utc_date(F.col("run_requested_at"))), first_d)
    dated = valid.withColumn("_arrival", arrival).filter(F.col("_arrival") <= last_d)
    # Best row of each key within each arrival week.
    week_best = D.rank_within_key(D.with_duplicate_key(dated), 1, scope=["_arrival"]).drop("dup_rank")
    # Best row so far over the arrival weeks, per key.
    order = F.struct(
        (-F.col("confidence")).alias("c"), (-F.col("severity")).alias("s"),
        (-F.unix_micros("published_at")).alias("p"), F.unix_micros("run_requested_at").alias("r"),
        F.col("run_id").alias("i"), F.col("seq").alias("q"),
    )
    # Descriptions only serve the key; they are not copied to every Monday.
    payload = [c for c in valid.columns if c != "description"]
    so_far = Window.partitionBy(*D.KEY).orderBy("_arrival").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy(*D.KEY).orderBy("_arrival")
    carried = week_best.select(
        *D.KEY, "_arrival",
        F.min_by(F.struct(*payload), order).over(so_far).alias("_row"),
        F.lead("_arrival").over(nxt).alias("_until"),
    )
    until = F.coalesce(F.date_sub(F.col("_until"), 7), last_d)
    expanded = carried.select(
        F.explode(F.sequence(F.col("_arrival"), until, F.expr("INTERVAL 7 DAYS"))).alias("as_of_date"), "_row"
    )
    return expanded.select("as_of_date", "_row.*")


def weekly_profiles(job: IngestJob, first: str = FIRST_MONDAY, last: str = LAST_MONDAY) -> DataFrame:
    """(as_of_date, company_name) profiles recomputed as known on each Monday."""
    kept = kept_as_of_dates(job.valid, first, last)
    scored = score_events(kept, F.col("as_of_date"), job.rules.scoring)
    return build_profiles(scored, job.rules.scoring, scope=["as_of_date"])


def weekly_risk_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Company scores recomputed as known on every Monday of the span."""
    prof = weekly_profiles(IngestJob.from_root(spark, root))
    return prof.select("as_of_date", "company_name", "risk_score", "risk_level", "event_count")


def level_changes(snapshots: DataFrame, step_days: int = 7, first: str = FIRST_MONDAY) -> DataFrame:
    """Companies whose level differs from the previous snapshot, or that newly appear."""
    prev = snapshots.select(
        F.date_add("as_of_date", step_days).alias("as_of_date"), "company_name",
        F.col("risk_level").alias("previous_level"),
    )
    joined = snapshots.filter(F.col("as_of_date") > F.lit(first).cast("date")).join(
        prev, ["as_of_date", "company_name"], "left")
    return joined.filter(F.col("previous_level").isNull() | (F.col("previous_level") != F.col("risk_level"))).select(
        "as_of_date", "company_name", "previous_level", "risk_level", "risk_score"
    )


def risk_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose risk level changed from one weekly snapshot to the next, or newly appear."""
    return level_changes(weekly_risk_snapshots(spark, root))


def category_drift(kept: DataFrame, step_days: int = 7) -> DataFrame:
    """Changes of each company's most frequent category from one date to the next.

    ``kept`` holds the events known on every ``as_of_date``.  Dates on which a
    company has no events interrupt its history: the date after has no row.
    """
    top = ranked_categories(category_counts(kept, ["as_of_date"]), 1, ["as_of_date"])
    history = Window.partitionBy("company_name").orderBy("as_of_date")  # a row per date
    before = top.select(
        "as_of_date", "company_name", F.lag("category").over(history).alias("previous_category"), "category", "events",
        F.lag("as_of_date").over(history).alias("_previous_date"))
    return before.filter(
        (F.date_add("_previous_date", step_days) == F.col("as_of_date")) & (F.col("previous_category") != F.col("category"))
    ).drop("_previous_date")


def company_category_drift(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose top category changed from one weekly snapshot to the next."""
    return category_drift(kept_as_of_dates(IngestJob.from_root(spark, root).valid))


def level_hits(levels: DataFrame, events: DataFrame, days: int = 28, severity: int = 4) -> DataFrame:
    """Per date and risk level, how many companies had a severe event in the days that followed.

    ``levels`` has ``as_of_date``, ``company_name`` and ``risk_level`` on
    Mondays.  An event of at least ``severity`` counts for the dates up to
    ``days`` - 1 days before it, its own included.  Names are compared in
    lower case.
    """
    day = utc_date(F.col("published_at"))
    # The Mondays that an event follows: the one of its week and those before it.
    monday = F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))
    severe = events.filter(F.col("severity") >= severity).select(F.lower("company_name").alias("_name"), day.alias("_day"), monday.alias("_monday")).distinct()
    earlier = F.sequence(F.lit(0), F.lit(days - 1), F.lit(7))
    hits = severe.select("_name", "_day", F.explode(F.transform(earlier, lambda n: F.date_sub("_monday", n))).alias("as_of_date")).filter(
        F.date_diff("_day", "as_of_date") < days).select("_name", "as_of_date", F.lit(1).alias("_hit")).distinct()
    named = levels.select("as_of_date", "risk_level", F.lower("company_name").alias("_name"))
    return named.join(hits, ["as_of_date", "_name"], "left").groupBy("as_of_date", "risk_level").agg(
        F.count(F.lit(1)).alias("companies"), F.count("_hit").alias("hit_companies")).withColumn("hit_rate", F.col("hit_companies") / F.col("companies"))


def backtest_risk_levels(spark: SparkSession, root: str) -> DataFrame:
    """Whether risk levels foretell trouble: companies of each level with a severe event in the four weeks after.

    Only dates are taken whose four weeks lie within the recorded events.
    """
    job = IngestJob.from_root(spark, root)
    return level_hits(weekly_profiles(job, last=LAST_TESTED_MONDAY), job.kept)
