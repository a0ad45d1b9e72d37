"""Streams over landed page fetches: per-run fetch tracking, run decisions and
the feed records they release.

Page fetches arrive in time order.  A stateful operator keyed by run keeps,
for each page of the run, only its envelope: attempts, failures and the first
usable attempt's has_more flag and record count - never the records.  A run
is decided when every page up to its last (has_more not true) has a usable
attempt, or when the next page that it needs has failed for the third time.
Pages may arrive in any order.  When a run is decided, its records are read
from the landed pages (or its snapshot, on fallback) and appended to the
output once.  Runs still open when no more pages will come fall back in a
closing step.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskflow.rules import DEFAULT_RULES, RAW_FIELDS
from riskflow.session import ship_package
from riskflow.sources.collect import api_records
from riskflow.sources.feed import fetch_outcomes, first_usable_pages, is_usable
from riskflow.sources.snapshots import latest_snapshots, parse_bodies
from riskflow.streaming.common import idempotent_batches, read_arrivals, read_batches, run_available

TRACK_SCHEMA = (
    "run_id long, attempts long, failed_attempts long, pages_ok long, retried_pages long, dead_pages long, "
    "page_records long, decided boolean, complete boolean, last_page int, newly_decided boolean"
)
STATE_SCHEMA = "pages string, emitted boolean"
MAX_ATTEMPTS = DEFAULT_RULES.feed.max_attempts
#: Number of the closing step's output; micro-batches count from 0.
CLOSING_BATCH = -1


def _decision(pages: dict[int, list[int]]) -> tuple[bool, int | None]:
    """Whether a run's pages decide it, and its last page if its feed is complete."""
    page = 1
    while page in pages and pages[page][2] != -1:
        if pages[page][3] != 1:
            return True, page
        page += 1
    return page in pages and pages[page][1] >= MAX_ATTEMPTS, None


def _track_run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    run_id = int(key[0])
    if state.exists:
        pages_json, emitted = state.get
        pages = {int(k): v for k, v in json.loads(pages_json).items()}
    else:
        pages, emitted = {}, False
    for batch in batches:
        batch = batch.sort_values(["fetched_at", "fetch_id"])
        for page, attempt, usable, has_more, n in zip(batch["page"], batch["attempt"], batch["usable"],
                                                      batch["has_more"], batch["n_records"]):
            # [attempts, failed, first usable attempt, its has_more (1, 0 or -1 for null), its records]
            entry = pages.setdefault(int(page), [0, 0, -1, -1, 0])
            entry[0] += 1
            if bool(usable):
                if entry[2] == -1 or int(attempt) < entry[2]:
                    entry[2] = int(attempt)
                    entry[3] = -1 if pd.isna(has_more) else int(bool(has_more))
                    entry[4] = int(n)
            else:
                entry[1] += 1
    ok = {p: e for p, e in pages.items() if e[2] != -1}
    decided, last_page = _decision(pages)
    dead = sum(1 for e in pages.values() if e[1] >= MAX_ATTEMPTS)
    newly = decided and not emitted
    state.update((json.dumps(pages), emitted or decided))
    yield pd.DataFrame({
        "run_id": [run_id],
        "attempts": [sum(e[0] for e in pages.values())],
        "failed_attempts": [sum(e[1] for e in pages.values())],
        "pages_ok": [len(ok)],
        "retried_pages": [sum(1 for e in pages.values() if e[0] > 1)],
        "dead_pages": [dead],
        "page_records": [sum(e[4] for e in ok.values())],
        "decided": [decided],
        "complete": [last_page is not None],
        "last_page": pd.array([last_page], dtype="Int32"),
        "newly_decided": [newly],
    })


def track_runs(pages_stream: DataFrame) -> DataFrame:
    """Per-run fetch tracking rows, emitted for every run touched by a micro-batch."""
    ship_package(pages_stream.sparkSession)
    envelopes = pages_stream.select(
        "run_id", "fetch_id", "page", "attempt", "fetched_at",
        is_usable().alias("usable"), "has_more",
        F.coalesce(F.size("results"), F.lit(0)).cast("long").alias("n_records"),
    )
    return envelopes.groupBy("run_id").applyInPandasWithState(
        _track_run, TRACK_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def monitor_stream(spark: SparkSession, pages_folder: str, pages_schema, tracking_out: str, checkpoint: str) -> None:
    """Write every micro-batch's updated run tracking rows."""
    stream = read_arrivals(spark, pages_folder, pages_schema)
    run_available(track_runs(stream).writeStream.outputMode("update")
                  .foreachBatch(idempotent_batches(tracking_out)).option("checkpointLocation", checkpoint))


def latest_tracking(spark: SparkSession, tracking_out: str) -> DataFrame:
    rows = read_batches(spark, tracking_out, TRACK_SCHEMA)
    return rows.groupBy("run_id").agg(F.max_by(F.struct(*[c.split()[0] for c in TRACK_SCHEMA.split(", ")]),
                                               F.col("batch")).alias("_t")).select("_t.*")


def outcomes_from_tracking(runs: DataFrame, tracking: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The fetch outcome of every run from its latest tracking row (runs without pages: zeros)."""
    counts = parse_bodies(latest_snapshots(snapshots)).select(
        "run_id", F.coalesce(F.size("records"), F.lit(0)).cast("long").alias("snapshot_records"))
    health_ok = F.coalesce(F.col("health_status") == DEFAULT_RULES.feed.healthy_status, F.lit(False))
    zero = F.lit(0).cast("long")
    t = runs.select("run_id", "health_status").join(tracking, "run_id", "left").join(counts, "run_id", "left")
    dead = F.coalesce(F.col("dead_pages"), zero)
    fallback = (~health_ok) | (dead > 0)
    return t.select(
        "run_id", health_ok.alias("health_ok"),
        *[F.coalesce(F.col(c), zero).cast("long").alias(c)
          for c in ("attempts", "failed_attempts", "pages_ok", "retried_pages")],
        dead.cast("long").alias("dead_pages"),
        fallback.alias("fallback"),
        F.when(fallback, zero).otherwise(F.coalesce(F.col("page_records"), zero)).alias("feed_records"),
        F.when(fallback, F.coalesce(F.col("snapshot_records"), zero)).otherwise(zero).alias("snapshot_records"),
    )


DECISION_SCHEMA = "run_id long, feed_used boolean, last_page int"


def _healthy(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", F.coalesce(F.col("health_status") == DEFAULT_RULES.feed.healthy_status, F.lit(False)).alias("_ok"))


def _release(decisions: DataFrame, pages: DataFrame, snapshots: DataFrame, out: str, batch_id: int) -> None:
    """Write the records of the decided runs, after the decisions themselves."""
    idempotent_batches(f"{out}/decisions")(decisions, batch_id)
    # Read back in the caller's session: the stream's own one does not adapt its plans, and would track the runs again.
    decided = pages.sparkSession.read.schema(DECISION_SCHEMA).parquet(f"{out}/decisions/batch={batch_id}")
    records, _ = api_records(first_usable_pages(pages.join(decided.select("run_id"), "run_id", "left_semi")), decided, snapshots)
    idempotent_batches(f"{out}/records")(records.select("run_id", "seq", "origin", *RAW_FIELDS), batch_id)


def feed_records_stream(spark: SparkSession, pages_folder: str, pages_schema, runs: DataFrame,
                        snapshots: DataFrame, out: str, checkpoint: str) -> None:
    """Append each run's feed or snapshot records to ``out`` once the run is decided.

    Runs whose health probe failed are decided at once, in the first batch.
    Started again with the same folders, the stream goes on where it stopped.
    """
    stream = read_arrivals(spark, pages_folder, pages_schema)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        probe = _healthy(runs)
        decisions = batch.filter("newly_decided").join(probe.filter("_ok"), "run_id").select("run_id", F.col("complete").alias("feed_used"), "last_page")
        if batch_id == 0:
            decisions = decisions.unionByName(probe.filter("NOT _ok").select("run_id", F.lit(False).alias("feed_used"), F.lit(None).cast("int").alias("last_page")))
        _release(decisions, spark.read.schema(pages_schema).parquet(pages_folder), snapshots, out, batch_id)

    run_available(track_runs(stream).writeStream.outputMode("update").foreachBatch(each_batch)
                  .option("checkpointLocation", checkpoint))


def close_feed_records(spark: SparkSession, pages_schema, runs: DataFrame, snapshots: DataFrame, out: str) -> None:
    """Let all runs that are still undecided fall back to their snapshots.

    For the time when no more pages will come, not for a mere stop of the
    stream: pages that arrive later can't change what is released here.
    """
    decided = read_batches(spark, f"{out}/decisions", DECISION_SCHEMA).select("run_id")
    still_open = runs.select("run_id").join(decided, "run_id", "left_anti").select(
        "run_id", F.lit(False).alias("feed_used"), F.lit(None).cast("int").alias("last_page"))
    _release(still_open, spark.createDataFrame([], pages_schema), snapshots, out, CLOSING_BATCH)


def released_records(spark: SparkSession, out: str, schema) -> DataFrame:
    """All records that the stream and its closing step have written to ``out``."""
    return read_batches(spark, f"{out}/records", schema).drop("batch")


__all__ = ["fetch_outcomes", "close_feed_records", "feed_records_stream", "latest_tracking", "monitor_stream", "outcomes_from_tracking", "released_records"]
