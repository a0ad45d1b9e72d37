"""Approximate summaries with stated error bounds, for monitoring at scale.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Quantiles use Spark's Greenwald-Khanna based ``percentile_approx``, whose
  rank error is at most 1 / accuracy.
* Quantiles of any span of days come from one KLL sketch per day, stored once
  and merged on demand.
* Heavy hitters use Spark's ``approx_top_k``, a mergeable sketch of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group_col: str, value_col: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value_col`` values per ``group_col`` (relative standard deviation ``rsd``)."""
    return df.groupBy(group_col).agg(F.approx_count_distinct(value_col, rsd).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, value_col: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per q with an observed value whose rank is within 1/accuracy of q. No rows for no input."""
    got = df.agg(F.percentile_approx(value_col, qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return got.filter(F.col("_v").isNotNull()).select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.value").cast("double").alias("value")
    )


def heavy_hitters(df: DataFrame, item_col: str, share: float, error: float = 0.001) -> DataFrame:
    """Items that make up at least ``share`` of the rows: item, estimate and total rows.

    One aggregation with a mergeable sketch of bounded size.  Estimates are
    within ``error`` of the total; items just below the share may appear.
    """
    top = F.call_function("approx_top_k", F.col(item_col), F.lit(int(1 / (share - error)) + 1), F.lit(int(4 / error)))
    got = df.filter(F.col(item_col).isNotNull()).agg(top.alias("_top"), F.count(F.lit(1)).alias("total"))
    items = got.select(F.explode("_top").alias("_i"), "total")
    return items.select(F.col("_i.item").alias("item"), F.col("_i.count").alias("estimate"), "total").filter(
        F.col("estimate") >= F.col("total") * (share - error))


#: Values that a day's KLL sketch holds on its lowest level: up to so many are exact, of more the rank error stays below 0.2 %.
SKETCH_SIZE = 2048


def daily_sketches(df: DataFrame, day_col: str, value_col: str) -> DataFrame:
    """One row per day: ``day``, ``n`` values and their ``sketch``, a few kilobytes however many they are.

    Rows without a day or a value don't count.
    """
    return df.filter(F.col(day_col).isNotNull() & F.col(value_col).isNotNull()).groupBy(F.col(day_col).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(F.col(value_col).cast("double"), SKETCH_SIZE).alias("sketch"))


def rolling_quantiles(sketches: DataFrame, days: int, quantiles: dict[str, float]) -> DataFrame:
    """Quantiles over each stored day and the ``days`` - 1 calendar days before it.

    Returns ``day``, ``n`` (values in the span) and a column per entry of
    ``quantiles``, each an observed value.  Days without a sketch have no row
    but count as empty days of the spans they lie in.
    """
    spans = sketches.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "n", "sketch")
    merged = spans.join(sketches.select("day"), "day", "left_semi").groupBy("day").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_all"))
    return merged.select("day", "n", *[F.kll_sketch_get_quantile_double("_all", F.lit(q)).alias(name) for name, q in quantiles.items()])
