"""The paged feed as landed page fetches: usable attempts, records and run outcomes.

Each row of the pages table is one fetch attempt of one page of one run.  An
attempt is usable when it returned HTTP 200 and its body parsed (``results``
is not null).  The records of a page are those of its first usable attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.rules import DEFAULT_RULES, FeedRules
from riskflow.rules import RAW_FIELDS


def is_usable(rules: FeedRules = DEFAULT_RULES.feed):
    return (F.col("http_status") == rules.usable_status) & F.col("results").isNotNull()


def first_usable_pages(pages: DataFrame, rules: FeedRules = DEFAULT_RULES.feed) -> DataFrame:
    """One row per (run_id, page) that has a usable attempt: the first such attempt.

    Columns: run_id, page, attempt, has_more, results, n_records.  A page has
    at most a few attempts, so the window groups are small.  Pages are dealt
    out before they are sorted, so no task sorts the records of a whole file.
    Records are counted before that, so a caller that needs no ``results`` moves none.
    """
    first = Window.partitionBy("run_id", "page").orderBy("attempt", "fetch_id")
    return (
        pages.filter(is_usable(rules))
        .select("run_id", "page", "attempt", "fetch_id", "has_more", "results", F.size("results").cast("long").alias("n_records"))
        .repartition("run_id", "page")
        .withColumn("_rn", F.row_number().over(first))
        .filter(F.col("_rn") == 1)
        .select("run_id", "page", "attempt", "has_more", "results", "n_records")
    )


def flatten_pages(first_pages: DataFrame) -> DataFrame:
    """One row per record of each page's first usable attempt.

    Columns: run_id, page, position (from 1, in array order) and the nine raw
    fields, copied unchanged.
    """
    exploded = first_pages.select("run_id", "page", F.posexplode("results").alias("_pos", "_r"))
    return exploded.select(
        "run_id", "page", (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col("_r")[f].alias(f) for f in RAW_FIELDS],
    )


def feed_completion(first_pages: DataFrame) -> DataFrame:
    """Per run with usable pages: whether pages 1..N all have a usable attempt.

    N (``last_page``) is the first usable page whose ``has_more`` is not true.
    Columns: run_id, last_page, complete, feed_records (records on pages 1..N).
    """
    last = first_pages.groupBy("run_id").agg(
        F.min(F.when(~F.coalesce(F.col("has_more"), F.lit(False)), F.col("page"))).alias("last_page")
    )
    upto = (
        first_pages.join(last, "run_id")
        .filter((F.col("page") >= 1) & (F.col("page") <= F.col("last_page")))
        .groupBy("run_id", "last_page")
        .agg(F.count(F.lit(1)).alias("_ok"), F.sum("n_records").alias("feed_records"))
    )
    return upto.select(
        "run_id", "last_page", (F.col("_ok") == F.col("last_page")).alias("complete"), "feed_records"
    )


def run_feed_decisions(runs: DataFrame, first_pages: DataFrame,
                       rules: FeedRules = DEFAULT_RULES.feed) -> DataFrame:
    """Per ingest run: is the paged feed used, or does the run fall back?

    The feed is used when the health probe returned 200 and pages 1..N are
    complete.  Columns: run_id, requested_at, health_ok, feed_used, last_page.
    """
    done = feed_completion(first_pages)
    health_ok = F.coalesce(F.col("health_status") == rules.healthy_status, F.lit(False))
    return runs.select("run_id", "requested_at", "health_status").join(done, "run_id", "left").select(
        "run_id", "requested_at", health_ok.alias("health_ok"),
        (health_ok & F.coalesce(F.col("complete"), F.lit(False))).alias("feed_used"),
        "last_page",
    )


def fetch_outcomes(runs: DataFrame, pages: DataFrame, snapshot_counts: DataFrame,
                   rules: FeedRules = DEFAULT_RULES.feed) -> DataFrame:
    """Per ingest run: how the paged feed behaved and where its records came from.

    ``snapshot_counts`` has run_id and snapshot_records (records of the run's
    latest snapshot when it parses, else 0).  Runs without pages report zero
    counts.
    """
    usable = is_usable(rules)
    per_page = pages.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(usable, 0).otherwise(1)).alias("failed"),
        F.max(F.when(usable, 1).otherwise(0)).alias("ok"),
    )
    first_ok = first_usable_pages(pages, rules).select("run_id", "page", "n_records")
    per_page = per_page.join(first_ok, ["run_id", "page"], "left")
    per_run = per_page.groupBy("run_id").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failed").alias("failed_attempts"),
        F.sum("ok").alias("pages_ok"),
        F.sum(F.when(F.col("attempts") > 1, 1).otherwise(0)).alias("retried_pages"),
        F.sum(F.when(F.col("failed") >= rules.max_attempts, 1).otherwise(0)).alias("dead_pages"),
        F.sum(F.coalesce(F.col("n_records"), F.lit(0))).alias("page_records"),
    )
    health_ok = F.coalesce(F.col("health_status") == rules.healthy_status, F.lit(False))
    zero = F.lit(0).cast("long")
    joined = (
        runs.select("run_id", "health_status")
        .join(per_run, "run_id", "left")
        .join(snapshot_counts, "run_id", "left")
    )
    dead = F.coalesce(F.col("dead_pages"), zero)
    fallback = (~health_ok) | (dead > 0)
    return joined.select(
        "run_id",
        health_ok.alias("health_ok"),
        F.coalesce(F.col("attempts"), zero).cast("long").alias("attempts"),
        F.coalesce(F.col("failed_attempts"), zero).cast("long").alias("failed_attempts"),
        F.coalesce(F.col("pages_ok"), zero).cast("long").alias("pages_ok"),
        F.coalesce(F.col("retried_pages"), zero).cast("long").alias("retried_pages"),
        dead.cast("long").alias("dead_pages"),
        fallback.alias("fallback"),
        F.when(fallback, zero).otherwise(F.coalesce(F.col("page_records"), zero)).cast("long").alias("feed_records"),
        F.when(fallback, F.coalesce(F.col("snapshot_records"), zero)).otherwise(zero).cast("long")
        .alias("snapshot_records"),
    )
