"""How the quality filters of a corpus interact, whatever order they run in.

Each text fails some of five filters: ``A`` few words, ``B`` repeated words,
``C`` capitals, ``D`` markup signs, ``E`` a copy of a document with a smaller
id.  The first four depend on the text alone.  The last one depends on the
whole table, which arrives as a stream of files in any order: the state of a
text is the smallest id seen so far, and when a smaller one arrives, the
counts of its former holder are taken back and entered again as a copy.  The
counters per part of the corpus and set of failed filters then give the
outcome of every order of the filters.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.streaming.common import MICRO_BATCHES, idempotent_batches, read_batches, run_available, stream_folder

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKUP_SIGNS = "[#$%&*|]"
FILTERS = "ABCDE"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CLASS = ["part", "fails", "good", "toxic"]
_COUNTERS = "part string, fails string, good boolean, toxic boolean, n long"
_HOLDERS = f"key string, doc_id long, {_COUNTERS}"
_ARRIVED = "key string, doc_id long, known boolean, part string, fails string, good boolean, toxic boolean"


def _own_failures(docs: DataFrame) -> DataFrame:
    """Per document: the digest of its text and the filters that the text fails by itself."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    sized = docs.select(
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.col("doc_id").isNotNull().alias("known"),
        F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text.cast("binary"), 256).alias("key"),
        F.size(words).alias("_words"), F.size(F.array_distinct(words)).alias("_distinct"),
        F.length(text).alias("_length"), F.length(F.translate(text, _CAPITALS, "")).alias("_others"),
        text.rlike(MARKUP_SIGNS).alias("_markup"))
    words, capitals = F.col("_words").cast("long"), (F.col("_length") - F.col("_others")).cast("long")
    failures = {
        "A": words < MIN_WORDS,
        "B": F.col("_distinct") * 100 < words * MIN_DISTINCT_PERCENT,
        "C": capitals * 100 > F.col("_length").cast("long") * MAX_CAPITALS_PERCENT,
        "D": F.col("_markup"),
    }
    fails = F.concat(*[F.when(fails, name).otherwise("") for name, fails in failures.items()])
    return sized.select("key", "doc_id", "known", "part", fails.alias("fails"))


def _settle_copies(arrived: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New holders of texts and the changes of the counters when documents arrive.

    A text is held by its rows with the smallest id.  All documents with an id
    count as copies at first; new holders are taken out of the copies, and the
    former holders of a text that a smaller id takes over are put back.
    """
    rows = arrived.filter("known").groupBy("key", "doc_id", *_CLASS).agg(F.count("*").alias("n"))
    first = rows.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    before = held.join(first.select("key"), "key", "left_semi")
    least = before.groupBy("key").agg(F.min("doc_id").alias("_before"))
    settled = first.join(least, "key", "left").filter("_before IS NULL OR doc_id <= _before")
    holders = rows.join(settled.select("key", "doc_id"), ["key", "doc_id"])
    lost = settled.filter("doc_id < _before").select("key", F.col("_before").alias("doc_id"))
    former = before.join(lost, ["key", "doc_id"])
    copy = F.concat("fails", F.lit("E")).alias("fails")

    def counted(rows: DataFrame, fails, sign: int) -> DataFrame:
        return rows.select("part", fails, "good", "toxic", (F.col("n") * sign).alias("n"))

    own = F.col("fails")
    changes = arrived.select("part", F.when(F.col("known"), copy).otherwise(own).alias("fails"), "good", "toxic", F.lit(1).cast("long").alias("n"))
    for rows, sign in ((holders, 1), (former, -1)):
        changes = changes.unionByName(counted(rows, own, sign)).unionByName(counted(rows, copy, -sign))
    return holders, changes.groupBy(*_CLASS).agg(F.sum("n").alias("n"))


def count_failures(stream: DataFrame, labels: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Process what the stream of documents has now; return the counters so far.

    Counters: ``part`` (the language, '' if null), ``fails`` (letters of the
    failed filters), ``good`` and ``toxic`` (labelled quality 1 and toxic 1 by
    any row of ``labels``), and the number ``n`` of such documents.  The folder
    ``out`` keeps the state of all texts and the changes of the counters; each
    micro-batch adds to it once, and a restart from ``checkpoint`` goes on
    where the stream stopped.  A document without an id is no copy and makes
    no other one a copy; rows with the same text and the same id are no copies
    of each other.
    """
    marks = labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"), F.lit(True).alias("known"))
    write = {name: idempotent_batches(f"{out}/{name}") for name in ("arrived", "holders", "counters")}

    def settle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write["arrived"](_own_failures(batch).join(marks, ["doc_id", "known"], "left").select(
            "key", "doc_id", "known", "part", "fails", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")), batch_id)
        arrived = spark.read.schema(_ARRIVED).parquet(f"{out}/arrived/batch={batch_id}")
        held = read_batches(spark, f"{out}/holders", _HOLDERS).filter(F.col("batch") < batch_id)
        holders, changes = _settle_copies(arrived, held)
        write["holders"](holders.select("key", "doc_id", *_CLASS, "n"), batch_id)
        write["counters"](changes, batch_id)

    run_available(stream.writeStream.foreachBatch(settle).option("checkpointLocation", checkpoint))
    counters = read_batches(stream.sparkSession, f"{out}/counters", _COUNTERS)
    return counters.groupBy(*_CLASS).agg(F.sum("n").alias("n")).filter("n != 0")


def order_outcomes(counters: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, per part of the corpus.

    One row per part, ``filter_order`` (all 120) and ``step`` from 1, whose
    filter is the letter at that place: documents ``kept`` after it,
    ``removed`` by it, ``redundant`` (fail it, but were removed before),
    ``unique_fails`` (fail nothing else), ``good_lost`` and ``toxic_lost``
    among the removed, and ``shapley``, what the filter removes summed over
    all orders.  Without documents there are no rows.
    """
    orders = F.split(F.lit(",".join(map("".join, permutations(FILTERS)))), ",")
    steps = counters.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    steps = steps.withColumn("_filter", F.substring("filter_order", F.col("step"), F.lit(1))).withColumn(
        "_before", F.substring("filter_order", F.lit(1), F.col("step") - 1))
    fails = F.col("fails").contains(F.col("_filter"))
    there = F.call_function("translate", F.col("_before"), F.col("fails"), F.lit("")) == F.col("_before")

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step", "_filter").agg(
        total(there & ~fails).alias("kept"), total(there & fails).alias("removed"), total(~there & fails).alias("redundant"),
        total(F.col("fails") == F.col("_filter")).alias("unique_fails"), total(there & fails & F.col("good")).alias("good_lost"),
        total(there & fails & F.col("toxic")).alias("toxic_lost"),
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "_filter"))).drop("_filter")


def audit_filters(spark: SparkSession, documents: str, labels: DataFrame) -> DataFrame:
    """``order_outcomes`` of a Parquet file or folder of documents, its files taken in about ``MICRO_BATCHES`` micro-batches."""
    table = spark.read.parquet(documents)
    folder, _, name = documents.rstrip("/").rpartition("/")
    per_batch = max(1, -(-len(table.inputFiles()) // MICRO_BATCHES))
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", per_batch).parquet(
        f"{folder}/{{{name}}}")  # a pattern, since a stream refuses the plain path of a single file
    return order_outcomes(count_failures(stream, labels, stream_folder(spark, "filter-counters"), stream_folder(spark, "filter-checkpoint")))
