"""Benchmark passages in a corpus, found with SimHash fingerprints of item-sized windows.

A window of a text as long as a benchmark item can only be similar to it if
the two share a shingle, so windows are laid where they do, and compared with
the items that they were laid for.  Every window and item gets a 64-bit SimHash of its shingles, each weighted by how often it
occurs.  Fingerprints are joined on blocks of bits: with one block more than
the radius, two fingerprints within the radius agree in a block at least.
The pairs are then verified with the exact weighted similarity of the shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.texts import let
from riskflow.session import land

#: Differing bits up to which a pair is verified.  Windows of similarity 0.8 differ in 10 of 64 bits on average, and in more than 20 next to never.
RADIUS = 20
#: Most item shingles that are sent to every executor.
BROADCAST_SHINGLES = 1_000_000

_WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"


def _words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, in lower case."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), F.lit(1))


def _shingles(text: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words of a text in order; of fewer words, one hash of them all."""
    def hashes(words: Column) -> Column:
        # Single words are looked up because a slice costs as much as the whole array; beyond its end they are null.
        runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0))), lambda k: F.xxhash64(*[F.get(words, k + i) for i in range(size)]))
        return F.when(F.size(words) > 0, runs).otherwise(F.array().cast("array<long>"))

    return let(_words(text), hashes)


def simhash(shingles: str) -> Column:
    """64-bit SimHash of a column of hash arrays; repeated hashes weigh more."""
    return F.expr(f"""transform(array(`{shingles}`), own -> aggregate(sequence(0, 63), 0L, (found, k) ->
        found | if(aggregate(own, 0, (votes, h) -> votes + 2 * getbit(h, k) - 1) > 0, shiftleft(1L, k), 0L)))[0]""")


def _blocks(fingerprint: str) -> Column:
    """The fingerprint's blocks of three bits, one more than the radius."""
    return F.expr(f"transform(array({fingerprint}), x -> transform(sequence(0, {RADIUS}), k -> cast(shiftrightunsigned(x, 3 * k) & 7 AS int)))[0]")


def _similarity(a: Column, b: Column) -> Column:
    """Shared weight of two arrays of hashes over their joint weight."""
    def times(x: Column, h: Column) -> Column:
        return F.size(F.filter(x, lambda y: y == h))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, h: total + F.least(times(a, h), times(b, h)))
    return let(shared, lambda n: n / (F.size(a) + F.size(b) - n))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, size: int = 5, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a passage similar to a benchmark item.

    Returns the id column, the item column, ``start_word`` and ``n_words`` of
    the most similar window, and its ``similarity``: one row for each document
    and item with a window of at least ``threshold``.  Items and texts without
    words, null ones among them, match nothing.  Items shorter than a shingle
    match where all their words stand in a row in a text of that length.
    Rows that repeat an id share their findings.
    """
    text = F.col(item_text_col)
    items = benchmark.select(F.col(item_col).alias("item"), F.size(_words(text)).alias("length"), _shingles(text, size).alias("own")).filter("length > 0")
    # Items of equal words share a passage, whatever their ids.
    items = land(items.withColumn("print", simhash("own")).withColumn("passage", F.xxhash64("own")), "benchmark-items")
    anchors = land(items.select("passage", "length", F.posexplode("own").alias("offset", "shingle")).distinct(), "benchmark-shingles")
    if anchors.count() <= BROADCAST_SHINGLES:
        anchors = F.broadcast(anchors)

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("_text"))
    places = texts.select("doc", F.xxhash64("_text").alias("version"), F.posexplode(_shingles(F.col("_text"), size)).alias("at", "shingle"))
    starts = places.join(anchors, "shingle").groupBy("doc", "version", "length", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")).agg(
        F.collect_set("passage").alias("passages"))
    starts = land(starts, "window-starts")

    per_text = starts.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "length", "passages")).alias("_windows"))
    found = land(per_text, "window-lists")
    holders = texts.withColumn("version", F.xxhash64("_text")).join(found, ["doc", "version"]).dropDuplicates(["doc", "version"])
    cut = holders.select("doc", _shingles(F.col("_text"), size).alias("_all"), "_windows").select("doc", "_all", F.explode("_windows").alias("w"))
    windows = cut.select("doc", "w.start", "w.length", "w.passages", F.slice("_all", F.col("w.start") + 1, F.greatest(F.col("w.length") - (size - 1), F.lit(1))).alias("_shingles"))
    windows = land(windows.withColumn("print", simhash("_shingles")), "windows")

    blocks = [F.posexplode(_blocks("print")).alias("block", "bits")]
    theirs = items.select("item", "passage", F.col("print").alias("_print"), "own", *blocks)
    laid = windows.withColumn("passage", F.explode("passages")).drop("passages")
    near = laid.select("*", *blocks).join(theirs, ["passage", "block", "bits"]).filter(F.bit_count(F.col("print").bitwiseXOR(F.col("_print"))) <= RADIUS)
    # A pair may agree in several blocks; the first of them speaks for it.
    agreeing = F.array_position(_blocks("print ^ _print"), 0) - 1
    verified = near.filter(F.col("block") == agreeing).withColumn("similarity", _similarity(F.col("_shingles"), F.col("own"))).filter(F.col("similarity") >= threshold)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("_back"), "length"))
    return verified.groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col)).agg(best.alias("_best")).select(
        id_col, item_col, (-F.col("_best._back")).cast("long").alias("start_word"), F.col("_best.length").cast("long").alias("n_words"), "_best.similarity")
