"""The latest version that was there at a given time, for many times at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_before(rows: DataFrame, versions: DataFrame, time_col: str, id_col: str, out_col: str) -> DataFrame:
    """Add to each row the id of the latest version not after it; ties go to the greatest id, none gives null.

    Both tables have ``time_col``.  Rows and versions are merged within each
    hour; what an hour begins with is the latest version of the hours before
    it.  So no task holds more than one hour, and no time is compared with all
    versions.  Rows without a time get null.
    """
    hour = F.floor(F.unix_micros(time_col) / 3_600_000_000)
    timed = versions.filter(F.col(time_col).isNotNull()).select(hour.alias("_hour"), F.col(time_col).alias("_at"), F.col(id_col).alias("_id"))
    kept = rows.withColumn("_hour", hour)
    # One row per hour that has rows or versions.
    hours = timed.groupBy("_hour").agg(F.max(F.struct("_at", "_id")).alias("_last")).unionByName(
        kept.select("_hour").distinct(), allowMissingColumns=True).groupBy("_hour").agg(F.max("_last").alias("_last"))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    begins = hours.select("_hour", F.last("_last", ignorenulls=True).over(earlier)["_id"].alias("_before"))
    merged = kept.withColumn("_row", F.lit(True)).withColumn("_at", F.col(time_col)).unionByName(timed, allowMissingColumns=True)
    so_far = Window.partitionBy("_hour").orderBy("_at", F.col("_row").asc_nulls_first(), "_id").rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("_id", F.last("_id", ignorenulls=True).over(so_far)).filter("_row")
    return found.join(begins, "_hour", "left").select(*rows.columns, F.coalesce("_id", "_before").alias(out_col)).unionByName(
        rows.filter(F.col(time_col).isNull()).withColumn(out_col, F.lit(None).cast(versions.schema[id_col].dataType)))
