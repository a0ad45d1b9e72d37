"""Clean events and company profiles as they stand after each of many runs.

A record that becomes the best of its duplicate key stands from its run on,
until a later run brings a better one.  Positions number the runs from 1;
what stood before them has position 0.

A company's best scores after a run come from spans of runs whose length is a
power of two.  A record is entered in the few spans that make up its time, of
which each keeps only the best scores; a run lies in one span of each length.
So a run costs what it changes, however many events its companies have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.operators import dedup as D
from riskflow.operators.profiles import categories_and_total, mean_scores
from riskflow.rules import DEFAULT_RULES, ScoringRules
from riskflow.schemas import PROFILE_COLUMNS

#: What a standing record needs besides its key to be compared and scored.
FIGURES = ("company_name", "severity", "confidence", "published_at", "run_requested_at", "run_id", "seq")


def standing_records(before: DataFrame, arrived: DataFrame) -> DataFrame:
    """Every record that is the best of its key after some run.

    ``before`` has the key and ``FIGURES`` of the records kept until now;
    ``arrived`` has valid records with their ``position``.  Returns the key,
    ``FIGURES``, ``since`` and ``until`` (positions; null: it still stands),
    and ``record``, the whole record (null for those kept until now).
    """
    keyed = D.with_duplicate_key(arrived)
    best = keyed.groupBy("position", *D.KEY).agg(F.min_by(F.struct(*arrived.drop("position").columns), D.best_first_key()).alias("record"))
    new = best.select(*D.KEY, *[F.col("record")[c].alias(c) for c in FIGURES], F.col("position").alias("since"), "record")
    old = before.select(*D.KEY, *FIGURES, F.lit(0).alias("since"), F.lit(None).cast(new.schema["record"].dataType).alias("record"))
    in_order = Window.partitionBy(*D.KEY).orderBy("since")  # at most a row per run
    ranked = old.unionByName(new).withColumn("_order", D.best_first_key())
    ranked = ranked.withColumn("_best", F.min("_order").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    stood = ranked.filter(F.col("_best").isNull() | (F.col("_order") < F.col("_best"))).drop("_order", "_best")
    return stood.withColumn("until", F.lead("since").over(in_order))


def _spans(since: Column, until: Column, levels: int) -> Column:
    """The fewest spans (``level``, ``span``) that make up the positions from ``since`` to before ``until``."""

    def of_level(level: Column) -> Column:
        length = F.call_function("shiftleft", F.lit(1), level)
        first, end = F.ceil(since / length).cast("int"), F.floor(until / length).cast("int")
        ends = F.array(F.when(first % 2 == 1, first), F.when(end % 2 == 1, end - 1))
        spans = F.when(first < end, F.array_compact(ends)).otherwise(F.array().cast("array<int>"))
        return F.transform(spans, lambda span: F.struct(level.alias("level"), span.alias("span")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), of_level))


def _best_scores(scored: DataFrame, touched: DataFrame, runs: int, k: int) -> DataFrame:
    """Sum ``_s`` and number ``_n`` of the ``k`` best scores of each touched company after each run."""
    levels = runs.bit_length()  # a span of the highest level holds all positions
    until = F.coalesce("until", F.lit(1 << levels))
    entered = scored.select("company_name", "score_cents", F.explode(_spans(F.col("since"), until, levels)).alias("_at")).select("company_name", "score_cents", "_at.*")
    best = Window.partitionBy("company_name", "level", "span").orderBy(F.desc("score_cents"))
    kept = entered.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") <= k)
    of_span = kept.groupBy("company_name", "level", "span").agg(F.collect_list("score_cents").alias("_cents"))
    around = F.transform(F.sequence(F.lit(0), F.lit(levels)), lambda level: F.struct(
        level.alias("level"), F.floor(F.col("position") / F.call_function("shiftleft", F.lit(1), level)).cast("int").alias("span")))
    looked_up = touched.select("company_name", "position", F.explode(around).alias("_at")).select("company_name", "position", "_at.*")
    found = looked_up.join(of_span, ["company_name", "level", "span"]).groupBy("position", "company_name").agg(F.flatten(F.collect_list("_cents")).alias("_all"))
    top = found.select("position", "company_name", F.slice(F.sort_array("_all", asc=False), 1, k).alias("_top"))
    return top.select("position", "company_name", F.aggregate("_top", F.lit(0).cast("long"), lambda s, x: s + x).alias("_s"), F.size("_top").alias("_n"))


def _category_counts(scored: DataFrame, touched: DataFrame) -> DataFrame:
    """Events per category of each touched company after each run."""
    keys = ["company_name", "category", "position"]
    came = scored.select("company_name", "category", F.col("since").alias("position"), F.lit(1).alias("n"))
    went = scored.filter("until IS NOT NULL").select("company_name", "category", F.col("until").alias("position"), F.lit(-1).alias("n"))
    moves = came.unionByName(went).groupBy(*keys).agg(F.sum("n").alias("n"))
    unmoved = touched.join(moves.select("company_name", "category").distinct(), "company_name").withColumn("n", F.lit(0).cast("long"))
    so_far = Window.partitionBy("company_name", "category").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    totals = moves.unionByName(unmoved).groupBy(*keys).agg(F.sum("n").alias("n")).withColumn("events", F.sum("n").over(so_far))
    return totals.filter("position > 0 AND events > 0").select("position", "company_name", "category", "events")


def profile_changes(scored: DataFrame, before: DataFrame, runs: int, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    """The profiles that each of ``runs`` runs changes: ``position``, ``company_name``, ``change`` and the profile afterwards.

    ``scored`` has the standing records with their scores, ``before`` the
    profiles until now.  ``change`` is 'added', 'removed' (all values but the
    name are null) or 'changed'.  A different order of categories is a change.
    """
    came = scored.filter("since > 0").select("company_name", F.col("since").alias("position"))
    touched = came.union(scored.filter("until IS NOT NULL").select("company_name", "until")).distinct()
    scope = ["position"]
    scores = mean_scores(_best_scores(scored, touched, runs, rules.top_k), rules, scope)
    profiles = scores.join(categories_and_total(_category_counts(scored, touched), rules, scope), ["position", "company_name"])
    values = F.struct(*[c for c in PROFILE_COLUMNS if c != "company_name"])
    after = touched.join(profiles.select("position", "company_name", values.alias("_new")), ["position", "company_name"], "left")
    states = after.unionByName(before.select(F.lit(0).alias("position"), "company_name", values.alias("_new")))
    states = states.withColumn("_old", F.lag("_new").over(Window.partitionBy("company_name").orderBy("position")))
    kind = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return states.filter((F.col("position") > 0) & ~F.col("_old").eqNullSafe(F.col("_new"))).select("position", "company_name", kind.alias("change"), "_new.*")
