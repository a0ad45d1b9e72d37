"""Company names that are probably misspellings of a more frequent name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one_less(word: Column) -> Column:
    """The word without each of its characters in turn."""
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def _shortened(word: Column) -> Column:
    """Hashes of the word and of all that is left of it without one or two characters."""
    empty = F.array().cast("array<string>")
    once = F.when(F.length(word) > 0, F.array_distinct(_one_less(word))).otherwise(empty)
    twice = F.flatten(F.transform(once, lambda w: F.when(F.length(w) > 0, _one_less(w)).otherwise(empty)))
    return F.array_distinct(F.transform(F.concat(F.array(word), once, twice), lambda w: F.xxhash64(w)))


def misspelt_names(counts: DataFrame) -> DataFrame:
    """Names within two edits of a name with more events, with the nearest such name.

    ``counts`` has ``name`` and ``events``.  An edit inserts, deletes or
    replaces one character.  Names within two edits have a common rest when
    up to two characters are deleted from each, so only names that share one
    are compared, by an equality join.  Equal distances go to the name with
    more events, then to the first in binary order.
    """
    shared = counts.select("name", "events", F.explode(_shortened(F.col("name"))).alias("_rest"))
    others = shared.select(F.col("name").alias("suggestion"), F.col("events").alias("suggestion_events"), "_rest")
    pairs = shared.join(others, "_rest").filter(F.col("suggestion_events") > F.col("events")).select(
        "name", "events", "suggestion", "suggestion_events").distinct()
    near = pairs.withColumn("distance", F.levenshtein("name", "suggestion")).filter("distance <= 2")
    best = F.min(F.struct("distance", (-F.col("suggestion_events")).alias("_fewer"), "suggestion"))
    return near.groupBy("name", "events").agg(best.alias("_best")).select(
        "name", "events", "_best.suggestion", (-F.col("_best._fewer")).alias("suggestion_events"), F.col("_best.distance").cast("int").alias("distance"))
