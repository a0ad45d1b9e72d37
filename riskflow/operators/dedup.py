"""Deduplication of valid records by duplicate key.

The duplicate key is (lower-cased company name, category, description key).
Within a key the best record wins: highest confidence, then severity, then
latest publication time; remaining ties go to the record received first
(runs by request time, then run id; records by seq).  The kept row is whole.

The rank filter (``row_number() == 1``) lets Spark apply a partial group
limit before the shuffle, so even a key holding a large share of all rows
sends at most one row per map task to the reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions import description_key

KEY = ("company_key", "category", "desc_key")


def with_duplicate_key(valid: DataFrame) -> DataFrame:
    """Add company_key and desc_key to validated records."""
    return valid.withColumn("company_key", F.lower(F.col("company_name"))).withColumn(
        "desc_key", description_key(F.col("description"))
    )


def best_first() -> list[Column]:
    """The deduplication order, best record first."""
    return [
        F.col("confidence").desc(),
        F.col("severity").desc(),
        F.col("published_at").desc(),
        F.col("run_requested_at").asc(),
        F.col("run_id").asc(),
        F.col("seq").asc(),
    ]


def rank_within_key(keyed: DataFrame, keep: int, scope: Sequence[str] = ()) -> DataFrame:
    """Rows ranked 1..keep within their duplicate key, with ``dup_rank``.

    ``scope`` names extra columns that separate independent ingests (for
    example run_id when every run is deduplicated on its own).
    """
    w = Window.partitionBy(*scope, *KEY).orderBy(*best_first())
    return keyed.withColumn("dup_rank", F.row_number().over(w)).filter(F.col("dup_rank") <= keep)


def deduplicate(valid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The kept record of every duplicate key (all input columns kept)."""
    keyed = with_duplicate_key(valid)
    return rank_within_key(keyed, 1, scope).drop("dup_rank", "company_key", "desc_key")


def duplicate_totals(valid: DataFrame) -> DataFrame:
    """One row: duplicate_records (rows removed) and duplicate_groups (keys with copies)."""
    sizes = with_duplicate_key(valid).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_records"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)), F.lit(0)).cast("long").alias("duplicate_groups"),
    )


def best_first_key() -> Column:
    """The deduplication order as one value, smaller for better records; ``i`` and ``q`` in it name the record.

    Used with min_by, so that the aggregation can combine partial results on
    the map side.
    """
    return F.struct(
        (-F.col("confidence")).alias("c"),
        (-F.col("severity")).alias("s"),
        (-F.unix_micros("published_at")).alias("p"),
        F.unix_micros("run_requested_at").alias("r"),
        F.col("run_id").alias("i"),
        F.col("seq").alias("q"),
    )


def duplicate_groups(valid: DataFrame) -> DataFrame:
    """Each duplicate key with two or more valid rows, its kept row and spread."""
    keyed = with_duplicate_key(valid)
    agg = keyed.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min_by(F.struct("run_id", "seq"), best_first_key()).alias("_kept"),
        F.size(F.collect_set("origin")).alias("origins"),
        F.count_distinct(F.when(F.col("event_id") != "", F.col("event_id"))).alias("event_ids"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )
    return agg.filter(F.col("group_size") >= 2).select(
        *KEY,
        F.col("group_size").cast("long"),
        F.col("_kept.run_id").alias("kept_run_id"),
        F.col("_kept.seq").alias("kept_seq"),
        F.col("origins").cast("long"),
        F.col("event_ids").cast("long"),
        "first_published",
        "last_published",
    )


def dedup_decisions(valid: DataFrame) -> DataFrame:
    """Per key with copies: kept row, runner-up and the rule that decided."""
    top2 = rank_within_key(with_duplicate_key(valid), 2)
    kept = top2.filter("dup_rank = 1").select(
        *KEY, F.col("run_id").alias("kept_run_id"), F.col("seq").alias("kept_seq"),
        F.col("confidence").alias("_c1"), F.col("severity").alias("_s1"), F.col("published_at").alias("_p1"),
    )
    runner = top2.filter("dup_rank = 2").select(
        *KEY, F.col("run_id").alias("runner_run_id"), F.col("seq").alias("runner_seq"),
        F.col("confidence").alias("_c2"), F.col("severity").alias("_s2"), F.col("published_at").alias("_p2"),
    )
    decided = (
        F.when(F.col("_c1") != F.col("_c2"), F.lit("confidence"))
        .when(F.col("_s1") != F.col("_s2"), F.lit("severity"))
        .when(F.col("_p1") != F.col("_p2"), F.lit("time"))
        .otherwise(F.lit("order"))
    )
    return kept.join(runner, list(KEY)).select(
        *KEY, "kept_run_id", "kept_seq", "runner_run_id", "runner_seq", decided.alias("decided_by")
    )


def record_outcomes(valid: DataFrame, rejects: DataFrame) -> DataFrame:
    """What became of every record: kept, rejected, or a duplicate of a named kept record.

    The kept row of each key is found with a partial aggregation, so the join
    back has one row per key on one side and Spark can split a frequent key.
    """
    keyed = with_duplicate_key(valid).select(*KEY, "run_id", "seq", best_first_key().alias("_order"))
    kept = keyed.groupBy(*KEY).agg(F.min("_order").alias("_kept")).select(
        *KEY, F.col("_kept.i").alias("kept_run_id"), F.col("_kept.q").alias("kept_seq"))
    itself = (F.col("run_id") == F.col("kept_run_id")) & (F.col("seq") == F.col("kept_seq"))
    accepted = keyed.join(kept, list(KEY)).select(
        "run_id", "seq", F.when(itself, F.lit("kept")).otherwise(F.lit("duplicate")).alias("outcome"),
        "kept_run_id", "kept_seq", F.lit(None).cast("string").alias("rejection_reason"))
    nothing = F.lit(None).cast("long")
    return accepted.unionByName(rejects.select(
        "run_id", "seq", F.lit("rejected").alias("outcome"), nothing.alias("kept_run_id"), nothing.alias("kept_seq"), "rejection_reason"))
