"""Collection of every run's raw records, in receipt order.

Per run the records are: the paged feed's records when the feed is used
(pages 1..N in page and array order), otherwise the records of the run's
latest snapshot; then the run's CSV records in line order.  ``seq`` numbers a
run's records from 1 in that order.  A null or '' source becomes the origin
('API' for feed and snapshot records, 'CSV' for file records).

Tables with one small row per run, page or file are broadcast, so that the
records themselves stay where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.operators.sequence import exclusive_prefix_sum
from riskflow.rules import RAW_FIELDS
from riskflow.session import land
from riskflow.sources.csv_drop import parse_record_lines, record_lines
from riskflow.sources.feed import first_usable_pages, flatten_pages, run_feed_decisions
from riskflow.sources.snapshots import latest_snapshots, parse_bodies
from riskflow.sources.tables import InputTables

API = "API"
CSV = "CSV"


def _with_origin_default(df: DataFrame, origin: str) -> DataFrame:
    src = F.when(F.col("source").isNull() | (F.col("source") == ""), F.lit(origin)).otherwise(F.col("source"))
    return df.withColumn("origin", F.lit(origin)).withColumn("source", src)


def pages_in_use(pages: DataFrame, decisions: DataFrame) -> DataFrame:
    """The first usable attempts that runs with a complete feed take their records from."""
    complete = decisions.filter("feed_used").select("run_id", "last_page")
    return pages.join(F.broadcast(complete), "run_id").filter(F.col("page") <= F.col("last_page")).drop("last_page")


def api_records(pages: DataFrame, decisions: DataFrame, snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feed or snapshot records of the decided runs, numbered from 1 per run.

    ``pages`` holds the first usable attempt per page (``first_usable_pages``),
    ``decisions`` one row per run with feed_used and last_page.  Returns the
    records (run_id, seq, origin and the nine fields, source defaulted) and
    the number of such records per run (run_id, api_count).
    """
    # Feed records of runs whose feed is complete: seq = records on earlier pages + position.
    used_pages = pages_in_use(pages, decisions)
    page_offsets = exclusive_prefix_sum(
        used_pages.select("run_id", "page", "n_records"), ["run_id"], "page", "n_records", "page_offset"
    ).select("run_id", "page", "page_offset")
    feed = flatten_pages(used_pages).join(F.broadcast(page_offsets), ["run_id", "page"]).select(
        "run_id", (F.col("page_offset") + F.col("position")).alias("seq"), *RAW_FIELDS
    )

    # Snapshot records of runs that fall back: seq = position in the array.  Other runs' bodies are neither
    # moved nor parsed, and the parsed ones are landed: exploding and counting would parse them anew.
    fallback_runs = F.broadcast(decisions.filter(~F.col("feed_used")).select("run_id"))
    latest = latest_snapshots(snapshots.join(fallback_runs, "run_id", "left_semi")).join(fallback_runs, "run_id")
    latest = land(parse_bodies(latest).select("run_id", "records"), "fallback-records")
    snap = latest.select("run_id", F.posexplode("records").alias("_pos", "_r")).select(
        "run_id", (F.col("_pos") + 1).cast("long").alias("seq"), *[F.col("_r")[f].alias(f) for f in RAW_FIELDS]
    )

    api = _with_origin_default(feed.unionByName(snap), API)
    counts = (
        used_pages.groupBy("run_id").agg(F.sum("n_records").alias("n"))
        .unionByName(latest.select("run_id", F.coalesce(F.size("records"), F.lit(0)).cast("long").alias("n")))
        .groupBy("run_id").agg(F.sum("n").alias("api_count"))
    )
    return api, counts


def collect_records(tables: InputTables) -> DataFrame:
    """All raw records of all runs.

    Columns: run_id, seq, origin, the nine raw fields and run_requested_at
    (the run's request time, used to order runs by receipt).
    """
    # The first usable attempt of every page is referenced by several branches
    # (completion, offsets, records, counts).  Landed, the page selection is
    # computed once, and a branch reads only the columns that it needs.
    pages = land(first_usable_pages(tables.pages), "usable-pages")
    decisions = land(run_feed_decisions(tables.runs, pages), "feed-decisions")
    api, feed_counts = api_records(pages, decisions, tables.snapshots)

    # Files of a run are taken in name order (a run normally has one file).
    # Lines are numbered first, on their keys only, and parsed once afterwards.
    lines = record_lines(tables.csv_lines).withColumn("_one", F.lit(1))
    numbered = parse_record_lines(
        exclusive_prefix_sum(lines, ["run_id", "file_name"], "line_no", "_one", "line_offset"),
        tables.csv_lines,
        keep=("line_offset",),
    )
    earlier_files = Window.partitionBy("run_id").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    file_offsets = lines.groupBy("run_id", "file_name").agg(F.count(F.lit(1)).alias("_n")).select(
        "run_id", "file_name", F.coalesce(F.sum("_n").over(earlier_files), F.lit(0)).alias("file_offset")
    )
    csv = (
        numbered.join(F.broadcast(file_offsets), ["run_id", "file_name"])
        .join(F.broadcast(feed_counts), "run_id", "left")
        .select("run_id",
                (F.coalesce(F.col("api_count"), F.lit(0)) + F.col("file_offset") + F.col("line_offset") + 1)
                .cast("long").alias("seq"),
                *RAW_FIELDS)
    )
    csv = _with_origin_default(csv, CSV)

    runs = tables.runs.select("run_id", F.col("requested_at").alias("run_requested_at"))
    return (
        api.unionByName(csv)
        .join(F.broadcast(runs), "run_id")
        .select("run_id", F.col("seq").cast("long"), "origin", *RAW_FIELDS, "run_requested_at")
    )
