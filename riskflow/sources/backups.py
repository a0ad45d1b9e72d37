"""Feed backups compared with the feed they would replace.

A run that can't read its feed takes the records of its latest backup.  The
comparison is made while the feed still works, so that a backup that lacks
records is noticed before it is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions import decimal_literal
from riskflow.rules import RAW_FIELDS
from riskflow.session import land
from riskflow.sources.collect import pages_in_use
from riskflow.sources.feed import first_usable_pages, flatten_pages, run_feed_decisions
from riskflow.sources.snapshots import latest_snapshots, parse_bodies
from riskflow.sources.tables import InputTables

#: Fields whose values are equal when their numbers are, however they are written.
NUMBERS = ("severity", "confidence")


def _comparable(field: str):
    text = F.col(field)
    if field not in NUMBERS:
        return text
    number = decimal_literal(text) + F.lit(0.0)  # makes -0 equal to 0
    return F.struct(number.alias("number"), F.when(number.isNull(), text).alias("text"))


def compare_records(feed: DataFrame, backup: DataFrame) -> DataFrame:
    """Distinct records per run, with how often each stands in the feed and in the backup.

    Both inputs have ``run_id`` and the nine raw fields.  Returns ``run_id``,
    the fields as one of the equal records spells them (the feed's, if it has
    one), ``in_feed`` and ``in_backup``.  Copies are counted before the
    shuffle, so a record that is repeated very often is no burden.
    """
    sides = feed.select("run_id", *RAW_FIELDS, F.lit(1).alias("_feed")).unionByName(
        backup.select("run_id", *RAW_FIELDS, F.lit(0).alias("_feed")))
    keys = [_comparable(f).alias(f"_{f}") for f in RAW_FIELDS]
    spelt = F.max(F.struct("_feed", *RAW_FIELDS)).alias("_record")
    counted = sides.groupBy("run_id", *keys).agg(
        spelt, F.sum("_feed").alias("in_feed"), F.sum(1 - F.col("_feed")).alias("in_backup"))
    return counted.select("run_id", *[F.col("_record")[f].alias(f) for f in RAW_FIELDS], "in_feed", "in_backup")


def backup_comparison(tables: InputTables) -> tuple[DataFrame, DataFrame]:
    """How each run's latest backup compares with its feed, and the feed records that backups lack.

    The first table has a row per run with a complete feed: ``backup_ok`` (a
    backup exists and parses), ``feed_records``, ``backup_records``,
    ``matched``, ``missing`` and ``surplus``.  A record matches at most one on
    the other side.  The second has ``run_id``, the nine fields and
    ``copies``, the number of such records that the backup lacks.
    """
    pages = first_usable_pages(tables.pages).checkpoint(eager=True)
    decisions = run_feed_decisions(tables.runs, pages)
    runs = decisions.filter("feed_used").select("run_id")
    feed = flatten_pages(pages_in_use(pages, decisions))
    latest = parse_bodies(latest_snapshots(tables.snapshots).join(runs, "run_id", "left_semi")).select("run_id", "records").checkpoint(eager=True)
    backup = latest.select("run_id", F.explode("records").alias("_r")).select("run_id", "_r.*")

    records = land(compare_records(feed, backup), "backup-comparison")
    both = F.least("in_feed", "in_backup")
    sums = {"feed_records": F.col("in_feed"), "backup_records": F.col("in_backup"), "matched": both,
            "missing": F.col("in_feed") - both, "surplus": F.col("in_backup") - both}
    totals = records.groupBy("run_id").agg(*[F.sum(n).alias(name) for name, n in sums.items()])
    usable = latest.select("run_id", F.col("records").isNotNull().alias("_ok"))
    report = runs.join(usable, "run_id", "left").join(totals, "run_id", "left").select(
        "run_id", F.coalesce("_ok", F.lit(False)).alias("backup_ok"), *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in sums])
    lacking = records.filter("in_feed > in_backup").select("run_id", *RAW_FIELDS, (F.col("in_feed") - F.col("in_backup")).alias("copies"))
    return report, lacking
